"""Judging URLs by host and path rules and by a list of any size, with built-in functions alone."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwarden.functions.logic import all_true, make_struct
from eventwarden.operators.keyed import lookup
from eventwarden.sources.scratch import materialize

HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"
TRACKING_PARAMETER = r"^(?:utm_[a-z]+|fbclid|gclid|ref)(?:=|$)|^$"

WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 32
MAX_BLOCKS = 1 << 20


@dataclass(frozen=True)
class UrlRule:
    """``allow`` or ``block`` a host and its subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @classmethod
    def parse(cls, verdict: str, name: str) -> UrlRule:
        """The rule written as ``host`` or ``host/path``."""
        host, _, path = name.partition("/")
        return cls(verdict, host.lower(), f"/{path}")

    @property
    def name(self) -> str:
        """The rule as it is usually written."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Whether the rule applies to a URL of this host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowered; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH, 2)


def canonical_url(url: Column | str) -> Column:
    """One spelling for the addresses of a page; null for a URL without a host.

    It has no scheme, credentials, ``www.``, default port, closing slash, fragment or tracking
    parameters, and its other parameters are sorted.
    """
    host = F.regexp_replace(
        extract_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::(?:80|443))?$", ""
    )
    path = F.rtrim(extract_path(url), F.lit("/"))
    parameters = F.split(F.regexp_extract(url, HOST_AND_PATH + r"\??([^#]*+)", 3), "&")
    kept = F.sort_array(
        F.filter(parameters, lambda one: ~one.rlike(TRACKING_PARAMETER))
    )
    query = F.nullif(F.array_join(kept, "&"), F.lit(""))
    return F.when(
        extract_host(url) != "", F.concat_ws("?", F.concat(host, path), query)
    )


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter as a table of 512-bit blocks (Putze, Sanders and Singler, 2007).

    A key picks one block and one bit in each of its eight words, so a probe is a single lookup.
    ``MAX_BLOCKS`` bounds the filter at 64 MB, which makes it safe to broadcast. Past 33 million
    keys it lets more false positives through, but it never misses a key.
    """

    blocks: DataFrame
    block_count: int

    @staticmethod
    def _block(key: str, block_count: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(block_count))

    @staticmethod
    def _masks(key: str) -> dict[str, Column]:
        bits = F.xxhash64(F.lit("bits"), key)
        one = F.lit(1).cast("long")
        places = (
            F.shiftright(bits, 6 * word).bitwiseAND(63)
            for word in range(WORDS_PER_BLOCK)
        )
        masks = (
            F.call_function("shiftleft", one, place.cast("int")) for place in places
        )
        return {f"word_{word}": mask for word, mask in enumerate(masks)}

    @classmethod
    def of(
        cls, keys: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
    ) -> BlockedBloomFilter:
        """Build the filter of a column on the cluster."""
        block_count = min(keys.count() // KEYS_PER_BLOCK + 1, max_blocks)
        words = [F.bit_or(mask).alias(name) for name, mask in cls._masks(key).items()]
        blocks = keys.groupBy(cls._block(key, block_count).alias("block")).agg(*words)
        return cls(blocks, block_count)

    def probe(self, rows: DataFrame, key: str) -> DataFrame:
        """Add ``possible``, which is false only where the key is certainly not in the filter."""
        its_block = self._block(key, self.block_count) == F.col("block")
        bits_set = [
            F.col(name).bitwiseAND(mask) != 0 for name, mask in self._masks(key).items()
        ]
        possible = all_true([F.col(key).isNotNull(), *bits_set]).alias("possible")
        beside_block = rows.join(F.broadcast(self.blocks), its_block, "left")
        return beside_block.select(*rows.columns, possible)


def evaluate_urls(
    pages: DataFrame,
    listed: DataFrame,
    rules: Sequence[UrlRule],
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """One row per page row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``is_listed``.

    The longest rule that fits decides, and of equally long ones the first. Without a rule, a page
    is blocked if its canonical URL is that of a ``url`` in ``listed``. Only the pages that pass
    the list's Bloom filter are shuffled, for an exact join that removes its false positives.

    A null URL or one without ``://`` has an empty host and path and is allowed; in the list it is
    ignored, as are repeats. Null and repeated ids are kept, and other columns are ignored.
    """
    keys = materialize(
        listed.select(canonical_url("url").alias("key")).dropna().distinct()
    )
    parsed = pages.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        canonical_url("url").alias("key"),
    )
    probed = BlockedBloomFilter.of(keys, "key", max_blocks).probe(parsed, "key")
    cleared = probed.filter(~F.col("possible")).withColumn("is_listed", F.lit(False))
    exact = keys.withColumn("is_listed", F.lit(True)).hint("shuffle_hash")
    checked = lookup(probed.filter("possible"), exact, ["key"]).fillna(
        False, "is_listed"
    )

    ruling = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        fits = rule.fits(F.col("host"), F.col("path"))
        ruling = ruling.when(fits, make_struct(rule=rule.name, verdict=rule.verdict))
    by_list = F.when(F.col("is_listed"), "block").otherwise("allow")
    verdict = F.coalesce("ruling.verdict", by_list).alias("verdict")
    judged = cleared.unionByName(checked).withColumn("ruling", ruling)
    return judged.select("page_id", "host", "path", "ruling.rule", verdict, "is_listed")
