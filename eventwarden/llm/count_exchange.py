"""Distributed count aggregation that returns the global totals for each sender's keys.

A message is a row of packed arrays: distinct ``keys``, and one array of counts for each model.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwarden.llm.arrays import (
    Batches,
    counts_to_offsets,
    map_batches,
    mix64,
    pack,
    find_runs,
    unpack_integers,
)
from eventwarden.sources.scratch import materialize

MODELS = ("target", "background")
MESSAGE_SCHEMA = (
    "shard long, sender long, keys binary, target binary, background binary"
)


def encode_message(shard: int, sender: int, key_counts: np.ndarray) -> dict:
    """Encode an array with a row of keys and a row of counts per model as a ``MESSAGE_SCHEMA`` row."""
    packed = zip(("keys", *MODELS), map(pack, key_counts), strict=True)
    return {"shard": shard, "sender": sender, **dict(packed)}


def decode_messages(messages: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Decode messages and concatenate their keys and counts."""
    columns = (messages[name].to_pylist() for name in ("keys", *MODELS))
    return np.stack(
        [
            np.concatenate([unpack_integers(packed) for packed in column])
            for column in columns
        ]
    )


def _split_message(message: pa.RecordBatch, num_shards: int) -> Iterator[dict]:
    """Hash-partition a message by key into the sub-shards of its shard."""
    key_counts = decode_messages(message)
    shard = message["shard"][0].as_py()
    sender = message["sender"][0].as_py()
    buckets = (
        mix64(key_counts[0].view(np.uint64) ^ mix64(np.array([shard], np.uint64)))
        % num_shards
    )
    order = np.argsort(buckets.astype(np.min_scalar_type(num_shards)), kind="stable")
    for indices in np.split(order, find_runs(buckets[order])[0][1:]):
        yield encode_message(
            shard * num_shards + int(buckets[indices[0]]),
            sender,
            key_counts[:, indices],
        )


def _sum_counts(messages: pa.Table) -> np.ndarray:
    keys, *counts = decode_messages(messages)
    key_idx, distinct_keys = pd.factorize(keys)
    return np.stack(
        [distinct_keys, *(np.bincount(key_idx, n).astype(np.int64) for n in counts)]
    )


def _build_responses(requests: pa.Table, totals: np.ndarray) -> pa.Table:
    """Replace the counts in each request with the totals for its keys."""
    keys = [unpack_integers(packed) for packed in requests["keys"].to_pylist()]
    matched_totals = totals[1:, pd.Index(totals[0]).get_indexer(np.concatenate(keys))]
    bounds = list(
        pairwise(
            counts_to_offsets(np.array([len(request_keys) for request_keys in keys]))
        )
    )
    responses = {name: requests[name] for name in ("shard", "sender", "keys")}
    for name, counts in zip(MODELS, matched_totals, strict=True):
        responses[name] = [pack(counts[start:end]) for start, end in bounds]
    return pa.table(responses)


def exchange_totals(messages: DataFrame, num_senders: int, fan_out: int) -> DataFrame:
    """Return the global totals for each sender's keys, split into one response per shard.

    Expects one message per sender, all in shard 1. Keys are hash-partitioned into ``num_senders``
    shards, so each shard is about the size of one message. With more than ``fan_out`` senders,
    this would produce tiny fragments, and a key shared by all senders would become a hot key.
    Tree aggregation avoids this: each branch of about ``fan_out`` senders pre-aggregates its
    counts and acts as a single sender to the next level of sub-shards.
    """
    num_shards = max(min(num_senders, fan_out), 1)

    def partition_messages(batches: Batches) -> Batches:
        for batch in batches:
            for row_idx in range(len(batch)):
                yield pa.RecordBatch.from_pylist(
                    list(_split_message(batch.slice(row_idx, 1), num_shards))
                )

    def aggregate_and_respond(requests: pa.Table) -> pa.Table:
        return _build_responses(requests, _sum_counts(requests))

    def merge_requests(requests: pa.Table) -> pa.Table:
        group_key = requests["shard"][0].as_py(), requests["branch"][0].as_py()
        return pa.Table.from_pylist([encode_message(*group_key, _sum_counts(requests))])

    def propagate_totals(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_responses(requests, decode_messages(responses))

    sharded_messages = map_batches(messages, partition_messages, MESSAGE_SCHEMA)
    if num_senders <= fan_out:
        return sharded_messages.groupBy("shard").applyInArrow(
            aggregate_and_respond, MESSAGE_SCHEMA
        )
    num_branches = -(-num_senders // fan_out)
    branch = F.pmod(F.xxhash64("sender", F.lit(num_branches)), F.lit(num_branches))
    requests_by_branch = materialize(
        sharded_messages.withColumn("branch", branch)
    ).groupBy("shard", "branch")
    responses = exchange_totals(
        requests_by_branch.applyInArrow(merge_requests, MESSAGE_SCHEMA),
        num_branches,
        fan_out,
    )
    parent_shard = F.expr(f"shard div {min(num_branches, fan_out)}")
    responses_by_branch = responses.withColumn("shard", parent_shard).groupBy(
        "shard", "sender"
    )
    return requests_by_branch.cogroup(responses_by_branch).applyInArrow(
        propagate_totals, MESSAGE_SCHEMA
    )
