"""Detect names, postal addresses and search text in parameters whose keys do not indicate PII.

Each distinct non-empty value is scanned once and immediately replaced with salted hashes and flags,
so raw values are never written to scratch storage or the output.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwarden.functions.events import shard_range_columns
from eventwarden.functions.logic import explode_structs, first_match, holds, make_struct
from eventwarden.functions.params import param
from eventwarden.functions.text import is_not_blank
from eventwarden.operators.dictionary import param_entries
from eventwarden.operators.fences import select_with_barrier
from eventwarden.operators.keyed import lookup, union_by_name
from eventwarden.operators.pii import DENIED_KEYS, has_key, explode_matched_kinds
from eventwarden.sources.scratch import materialize

NAME = "person_name"
ADDRESS = "postal_address"
SEARCH = "search_text"

# Parameter keys whose values serve as known examples of each kind of PII.
PII_KEYS_BY_KIND = {
    NAME: ("name", "full_name"),
    ADDRESS: ("address",),
    SEARCH: ("query", "search_query"),
}

# Every event has these keys, so one of their values often matches the query length by chance.
ENVELOPE_KEYS = ("session_id", "user_id", "platform", "app_version", "environment")

# Approximate device counts at which text is treated as app-generated, and a word as in common use.
WIDESPREAD_DEVICES = 8
CURRENT_DEVICES = 3

# Every quantifier below is possessive or bounded, so matching stays linear on very long values.
_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_GAP = r"[\s\u00a0,+_]{1,3}"
_WORD = r"\p{L}[\p{L}\p{M}'’-]{0,40}+"
_HOUSE_NUMBER = r"[0-9]{1,5}[A-Za-z]?"
_STREET_AFTER_NAME = (
    "street|st|road|rd|avenue|ave|lane|drive|boulevard|square|terrace|crescent|quay"
)
_STREET_BEFORE_NAME = "rue|avenue|boulevard|chemin|allée|impasse|quai|calle|avenida"
_STREET_BEFORE_NUMBER = "via|viale|piazza|calle|avenida|rua"
_STREET_ENDING = r"straße|strasse|str\.|gasse|weg|platz|allee|straat|laan|gatan|vej"
POSTAL_ADDRESS = (
    rf"{_START}(?iu:"
    rf"{_HOUSE_NUMBER}{_GAP}(?:{_WORD}{_GAP}){{1,3}}(?:{_STREET_AFTER_NAME})"
    rf"|{_HOUSE_NUMBER}{_GAP}(?:{_STREET_BEFORE_NAME})(?:{_GAP}{_WORD}){{1,3}}"
    rf"|(?:{_STREET_BEFORE_NUMBER}){_GAP}(?:{_WORD}{_GAP}){{1,3}}{_HOUSE_NUMBER}"
    rf"|\p{{L}}{{2,40}}(?:{_STREET_ENDING}){_GAP}{_HOUSE_NUMBER}"
    rf"){_END}"
)
SEARCH_LINK = r"(?i)[?&](?:q|query|search|search_query)=[^&#\s]"

WORD_AND_GAP = r"([\p{L}\p{M}\p{N}]++)([^\p{L}\p{M}\p{N}]*+)"
PHRASE_BREAK = r"[.!?;:]\s|[#()\[\]=>@]"
NAME_PARTICLES = rf"(?i){_START}(?:de|la|le|da|di|du|van|von|der|den|ter)\s++"
TITLES = ("mr", "mrs", "ms", "mx", "dr", "mme", "herr", "frau")

# Stop words that are never part of a name.
FUNCTION_WORDS = """
    a about after all an and any are as at be but by dear for from had has have hello how i if in is
    it me my no none not null of off on or our please regards s so thanks that the this to undefined
    unknown up was we were what when why with would you your
""".split()

# Words from screen titles, help articles and error messages. They can end a name but not start one.
ORDINARY_WORDS = """
    access account bad bank call car card claim claims connection contact cover credit customer
    damage denied dental details document easy error exception expired failed file fire found
    gateway glass health help home hour insurance internal invalid legal life log login network new
    one page pay payment policy premium privacy property read renewal repair request road roadside
    screen server service session settings sign step storm street team terms theft third three
    timeout travel two unavailable upload user vehicle water
""".split()

VALUE_KEYS = ("event_name", "param", "digest", "fits_query")


def _distinct_values(events: DataFrame) -> DataFrame:
    """Return distinct values per event and key. ``devices`` is a 64-bit bitmap of hashed device ids."""
    text = F.col("string_value")
    query_length = param("query_length", "integer")
    device_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.hash("user_pseudo_id")
    )
    extra_columns = query_length.alias("query_length"), device_bit.alias("device_bit")
    matches_query_length = (F.length(text) == F.col("query_length")).alias("fits_query")
    return (
        param_entries(events, "event_name", "shard_date", *extra_columns)
        .filter(is_not_blank(text))
        .groupBy("event_name", "param", text.alias("text"), matches_query_length)
        .agg(
            F.count("*").alias("entries"),
            F.bit_or("device_bit").alias("devices"),
            *shard_range_columns(),
        )
    )


def _extract_text_features(texts: DataFrame, salt: str) -> DataFrame:
    """Replace ``text`` with pattern flags and salted hashes of the value, its words and its bigrams."""

    def salted_hash(text: Column) -> Column:
        return F.xxhash64(F.lit(salt), F.lower(text))

    def extract_bigram_features(bigram: Column) -> Column:
        first = bigram.words
        second = bigram.following
        separator = bigram.gaps
        return make_struct(
            first=salted_hash(first),
            second=salted_hash(second),
            is_lettered=F.concat(first, second).rlike(r"^[\p{L}\p{M}]++$"),
            is_nameable=~F.arrays_overlap(
                F.array(F.lower(first), F.lower(second)), function_words
            ),
            is_joined=~separator.rlike(PHRASE_BREAK),
            is_reversed=separator.contains(","),
            is_capitalised=first.rlike(r"^\p{Lu}.") & second.rlike(r"^\p{Lu}"),
            is_titled=F.lower(first).isin(*TITLES) & second.rlike(r"^\p{Lu}"),
        )

    def extract_word_features(word: Column) -> Column:
        lowercase_score = first_match(
            {1: word.rlike(r"^\p{Ll}"), -1: word.rlike(r"^\p{Lu}\p{Ll}")}, 0
        )
        return make_struct(word=salted_hash(word), leans_lower=lowercase_score)

    def is_candidate_token(word: Column) -> Column:
        return word.rlike(rf"^(?:[\p{{L}}\p{{M}}]++|{_HOUSE_NUMBER})$")

    function_words = F.lit(FUNCTION_WORDS)
    text = F.col("text")
    words = F.col("words")
    passthrough_columns = texts.drop("text").columns
    cleaned_text = F.regexp_replace(
        F.regexp_replace(text, POSTAL_ADDRESS, "#"), NAME_PARTICLES, ""
    )
    normalised_text = F.array_join(
        F.regexp_extract_all(text, F.lit(WORD_AND_GAP), 1), " "
    )
    tokenised = select_with_barrier(
        texts.withColumn("prose", cleaned_text),
        *passthrough_columns,
        F.xxhash64(F.lit(salt), text).alias("digest"),
        F.when(normalised_text != "", salted_hash(normalised_text)).alias("wording"),
        text.rlike(POSTAL_ADDRESS).alias("has_address"),
        text.rlike(SEARCH_LINK).alias("has_search_link"),
        F.regexp_extract_all("prose", F.lit(WORD_AND_GAP), 1).alias("words"),
        F.regexp_extract_all("prose", F.lit(WORD_AND_GAP), 2).alias("gaps"),
    )
    bigrams = F.arrays_zip(
        words, "gaps", F.slice(words, 2, F.size(words)).alias("following")
    )
    bigrams = F.filter(
        bigrams, lambda x: is_candidate_token(x.words) & is_candidate_token(x.following)
    )
    features = {
        "pairs": F.array_distinct(F.transform(bigrams, extract_bigram_features)),
        "usages": F.transform(
            F.array_distinct(F.filter(words, is_candidate_token)), extract_word_features
        ),
    }
    return tokenised.withColumns(features).drop("words", "gaps")


def _has_min_devices(min_devices: int) -> Column:
    """Return an aggregate that checks whether the approximate device count reaches ``min_devices``."""
    return F.bit_count(F.bit_or("devices")) >= min_devices


def _flag_matches(df: DataFrame, lookup_df: DataFrame, flag_column: str) -> DataFrame:
    """Add ``flag_column``, true when the row matches a row of ``lookup_df`` on all its columns."""
    flagged = lookup_df.distinct().withColumn(flag_column, F.lit(True))
    return lookup(df, flagged, lookup_df.columns).withColumn(
        flag_column, holds(flag_column)
    )


def _ordinary_words(values: DataFrame, salt: str) -> DataFrame:
    """Return hashes of ``ORDINARY_WORDS`` and of mostly lowercase words seen on several devices."""
    learned_words = (
        values.select("entries", "devices", F.inline("usages"))
        .groupBy("word")
        .agg(
            _has_min_devices(CURRENT_DEVICES).alias("is_current"),
            F.sum(F.col("leans_lower") * F.col("entries")).alias("lean"),
        )
        .filter(F.col("is_current") & (F.col("lean") > 0))
    )
    one_row = values.sparkSession.range(0, 1, numPartitions=1)
    static_words = one_row.select(F.explode(F.lit(ORDINARY_WORDS)).alias("word"))
    return learned_words.select("word").union(
        static_words.select(F.xxhash64(F.lit(salt), "word"))
    )


def _detect_pii_in_bigrams(
    values: DataFrame, known_pii: DataFrame, ordinary_words: DataFrame
) -> DataFrame:
    first = F.col("first")
    second = F.col("second")
    is_alphabetic = F.col("is_lettered")
    is_name_candidate = is_alphabetic & F.col("is_nameable") & F.col("is_joined")
    given_name = F.when(F.col("is_reversed"), second).otherwise(first).alias("word")

    known_bigrams = known_pii.select("kind", F.inline("pairs"))
    names = known_bigrams.filter((F.col("kind") == NAME) & is_name_candidate)
    name_bigrams = names.select(first, second).union(names.select(second, first))
    street_bigrams = known_bigrams.filter(
        (F.col("kind") == ADDRESS) & ~is_alphabetic
    ).select(first, second)

    bigrams = (
        values.select("*", F.inline("pairs"))
        .drop("pairs", "usages")
        .select("*", given_name)
    )
    prevalence = bigrams.groupBy(first, second).agg(
        _has_min_devices(WIDESPREAD_DEVICES).alias("is_wide")
    )
    bigrams = _flag_matches(
        bigrams, prevalence.filter("is_wide").drop("is_wide"), "is_widespread"
    )
    bigrams = _flag_matches(
        _flag_matches(bigrams, name_bigrams, "is_known_name"),
        street_bigrams,
        "is_known_street",
    )
    bigrams = _flag_matches(
        _flag_matches(bigrams, names.select(given_name), "is_given_name"),
        ordinary_words,
        "is_ordinary",
    )

    looks_like_name = F.col("is_capitalised") & ~F.col("is_widespread")
    begins_name = (looks_like_name | F.col("is_given_name")) & ~F.col("is_ordinary")
    is_name = is_name_candidate & (F.col("is_known_name") | begins_name) | F.col(
        "is_titled"
    )
    return bigrams.select(
        "*", explode_matched_kinds({NAME: is_name, ADDRESS: F.col("is_known_street")})
    )


def _detect_pii_in_values(values: DataFrame, known_pii: DataFrame) -> DataFrame:
    matches_query_length = F.col("fits_query")
    entries = F.col("entries")
    values = values.drop("pairs", "usages").withColumn(
        "key", F.xxhash64("event_name", "param")
    )
    key_scores = values.groupBy("key").agg(
        F.sum(entries * (2 * matches_query_length.cast("int") - 1)).alias("lead")
    )
    values = _flag_matches(
        values, key_scores.filter("lead > 0").drop("lead"), "key_echoes_query"
    )

    prevalence = values.groupBy("digest").agg(
        _has_min_devices(WIDESPREAD_DEVICES).alias("is_wide")
    )
    values = _flag_matches(
        values, prevalence.filter("is_wide").drop("is_wide"), "is_widespread"
    )
    for kind, flag_column in (
        (SEARCH, "is_known_search"),
        (ADDRESS, "is_known_address"),
    ):
        values = _flag_matches(
            values,
            known_pii.filter(F.col("kind") == kind).select("wording"),
            flag_column,
        )

    is_inferred_query = (
        holds(matches_query_length)
        & F.col("key_echoes_query")
        & ~has_key(ENVELOPE_KEYS)
    )
    is_known_query = F.col("is_known_search") & (
        holds(matches_query_length) | ~F.col("is_widespread")
    )
    conditions = {
        ADDRESS: F.col("has_address") | F.col("is_known_address"),
        SEARCH: F.col("has_search_link") | is_inferred_query | is_known_query,
    }
    return values.select("*", explode_matched_kinds(conditions))


def known_texts(contacts: DataFrame, searches: DataFrame) -> DataFrame:
    """Build ``(kind, text)`` examples of known PII from CRM contacts and the search service's log."""
    name = make_struct(
        kind=NAME, text=F.concat("given_name", F.lit(" "), "family_name")
    )
    contact_texts = contacts.select(
        explode_structs([name, make_struct(kind=ADDRESS, text=F.col("street"))])
    )
    return contact_texts.union(searches.select(F.lit(SEARCH), "query"))


def suspect_values(
    events: DataFrame, known: DataFrame | None = None, *, salt: str
) -> DataFrame:
    """Return suspected PII per event, key and ``kind``, with ``xxhash64(salt, value)`` as ``digest``.

    A name is a bigram, in either order and with any separator, that matches a known name, or whose
    given name is not an ordinary word and is either known or capitalised next to another
    capitalised word. An address is a street with a house number, or a known address. Search text is
    a URL search parameter, a known query, or a value matching its event's ``query_length`` under a
    key whose values usually do. Text sent by many devices is treated as app-generated.

    Known examples come from values logged under keys such as ``full_name``, and from ``known``.
    """
    # Most values are ids with no words; partitioning lets the word-level checks skip them.
    features = _extract_text_features(_distinct_values(events), salt)
    features = materialize(
        features.withColumn("has_words", F.size("usages") > 0), "has_words"
    )
    kind = first_match({kind: has_key(keys) for kind, keys in PII_KEYS_BY_KIND.items()})
    known_pii = features.withColumn("kind", kind).dropna(subset="kind")
    if known is not None:
        examples = known.filter(is_not_blank("text")).select("kind", "text").distinct()
        known_pii = union_by_name([known_pii, _extract_text_features(examples, salt)])
    known_pii = materialize(known_pii.select("kind", "wording", "pairs"))

    values = features.filter(~has_key(DENIED_KEYS))
    values_with_words = values.filter("has_words")
    bigram_findings = _detect_pii_in_bigrams(
        values_with_words, known_pii, _ordinary_words(values_with_words, salt)
    )
    findings = union_by_name(
        [bigram_findings, _detect_pii_in_values(values, known_pii)]
    )
    return findings.select(
        *VALUE_KEYS, "kind", "entries", "first_shard", "last_shard"
    ).distinct()


def pii_in_free_text(events: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Count the findings of :func:`suspect_values` per event, key and kind."""
    return (
        suspect_values(events, known, salt=secrets.token_hex(16))
        .groupBy("event_name", "param", "kind")
        .agg(
            F.sum("entries").alias("entries"),
            F.count_distinct("digest").alias("distinct_values"),
            F.min("first_shard").alias("first_shard"),
            F.max("last_shard").alias("last_shard"),
        )
    )
