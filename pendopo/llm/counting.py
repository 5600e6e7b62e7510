"""Distributed lookup of corpus-wide word or shingle counts for the documents that contain them.

A join would shuffle every occurrence twice and skew on hot keys, and the counts grow too large to
broadcast. Instead, documents are hash-partitioned into blocks of a few megabytes. Each block sends
its distinct keys and their local counts to the shards that own them, and each shard responds with
the totals in request order. A key is thus shuffled once per block, in about six bytes, regardless
of its frequency.

With very many shards, a block's requests would shrink to single keys. In that case they are routed
through relays, each of which aggregates the requests of a group of blocks for a range of keys and
forwards the result.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from pendopo.llm.arrays import offsets_from_lengths, compress_array, decompress_array
from pendopo.llm.steps import get_shuffle_partitions, group_by_partition_id

BLOCK_BYTES = 8 << 20
# Maximum number of messages a block or relay sends. Relays are needed from 69 GB of text upward.
FAN_OUT = 8192

_REQUEST_SCHEMA = "asker int, part int, keys binary, counts binary"
_RESPONSE_SCHEMA = "asker int, part int, totals binary"

# Maps a block to its distinct 64-bit hashes, in ascending order, and their local counts.
CountFn = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
# Maps a block and the corpus-wide counts of its keys, in that same order, to its output rows.
FinalizeFn = Callable[[pa.RecordBatch, np.ndarray], pa.Table]
# Maps all keys of a shard and their corpus-wide counts to a 64-bit response value per key.
ResponseFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class _RoutingHop(NamedTuple):
    """A hop that sets one base-`radix` digit of the partition ID to that of the key's owner."""

    parts: int
    radix: int
    place_value: int

    def targets(self, sender: int, keys: np.ndarray) -> np.ndarray:
        """Return the next partition for each key.

        Shards own key ranges and high digits are routed first, so sorted keys stay sorted.
        """
        owners = ((keys >> 32) * np.uint64(self.parts) >> 32).astype(np.int32)
        owner_digits, sender_digit = (
            part_id // self.place_value % self.radix for part_id in (owners, sender)
        )
        return sender + (owner_digits - sender_digit) * self.place_value


def apply_with_counts(
    texts: DataFrame,
    count_fn: CountFn,
    finalize_fn: FinalizeFn,
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
    reply: ResponseFn | None = None,
) -> DataFrame:
    """Apply `finalize_fn` to each block of `texts` (`doc_id`, `text`, and any other columns).

    `finalize_fn` receives the corpus-wide counts of the block's keys or, if `reply` is given, the
    values it computes from them on each shard. Keys with the same high 32 bits share a shard.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    min_partitions = max(
        math.ceil(total_bytes / block_bytes), get_shuffle_partitions(texts)
    )
    num_hops = max(math.ceil(math.log(min_partitions, fan_out)), 1)
    radix = math.ceil(min_partitions ** (1 / num_hops))
    first_hop = _RoutingHop(radix**num_hops, radix, radix ** (num_hops - 1))
    block_id = pmod(xxhash64("doc_id", "text"), lit(first_hop.parts)).cast("int")
    return _exchange_counts(
        texts.withColumn("part", block_id),
        count_fn,
        finalize_fn,
        schema,
        first_hop,
        reply,
    )


def _exchange_counts(
    df: DataFrame,
    count_fn: CountFn,
    finalize_fn: FinalizeFn,
    schema: str,
    hop: _RoutingHop,
    reply: ResponseFn | None,
) -> DataFrame:
    def request_counts(partition: pa.Table) -> pa.Table:
        return _build_requests(
            partition["part"][0].as_py(), *count_fn(_as_batch(partition)), hop
        )

    def handle_requests(questions: pa.Table) -> pa.Table:
        request_batch = _RequestBatch(_as_batch(questions))
        return request_batch.answers(
            reply(request_batch.keys, request_batch.sums)
            if reply
            else request_batch.sums
        )

    def finalize_partition(partition: pa.Table, responses: pa.Table) -> pa.Table:
        totals, _ = _unpack(responses.sort_by("part")["totals"], np.int64)
        return finalize_fn(_as_batch(partition), totals)

    partitions = group_by_partition_id(df, "part", hop.parts)
    requests = partitions.applyInArrow(request_counts, _REQUEST_SCHEMA)
    if hop.place_value == 1:
        responses = group_by_partition_id(requests, "part", hop.parts).applyInArrow(
            handle_requests, _RESPONSE_SCHEMA
        )
    else:
        next_hop = hop._replace(place_value=hop.place_value // hop.radix)
        responses = _exchange_counts(
            requests,
            _count_relay_requests,
            _build_relay_responses,
            _RESPONSE_SCHEMA,
            next_hop,
            reply,
        )
    return partitions.cogroup(
        group_by_partition_id(responses, "asker", hop.parts)
    ).applyInArrow(finalize_partition, schema)


def _build_requests(
    sender: int, keys: np.ndarray, counts: np.ndarray, hop: _RoutingHop
) -> pa.Table:
    targets = hop.targets(sender, keys)
    starts = np.flatnonzero(np.diff(targets, prepend=-1))

    def pack_by_target(values: np.ndarray) -> pa.Array:
        return pa.array(
            [compress_array(chunk) for chunk in np.split(values, starts)[1:]],
            pa.binary(),
        )

    return pa.table(
        {
            "asker": np.full(len(starts), sender, np.int32),
            "part": targets[starts],
            "keys": pack_by_target(keys),
            "counts": pack_by_target(counts.astype(np.int64)),
        }
    )


class _RequestBatch:
    """The requests received by one shard or relay, with their counts summed by key."""

    def __init__(self, questions: pa.RecordBatch) -> None:
        self._addresses = questions.select(["asker", "part"])
        requested_keys, self._bounds = _unpack(questions["keys"], np.uint64)
        self.keys, self._places = np.unique(requested_keys, return_inverse=True)
        self.sums = np.zeros(len(self.keys), np.int64)
        np.add.at(self.sums, self._places, _unpack(questions["counts"], np.int64)[0])

    def answers(self, totals: np.ndarray) -> pa.Table:
        payloads = [
            compress_array(chunk)
            for chunk in np.split(totals[self._places], self._bounds[1:-1])
        ]
        return pa.table(self._addresses.append_column("totals", pa.array(payloads)))


def _count_relay_requests(questions: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    request_batch = _RequestBatch(questions)
    return request_batch.keys, request_batch.sums


def _build_relay_responses(questions: pa.RecordBatch, totals: np.ndarray) -> pa.Table:
    return _RequestBatch(questions).answers(totals)


def _as_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.concat_batches(table.to_batches())


def _unpack(
    blobs: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    chunks = [decompress_array(blob, dtype) for blob in blobs.to_pylist()]
    return np.concatenate([np.empty(0, dtype), *chunks]), offsets_from_lengths(
        [len(chunk) for chunk in chunks]
    )
