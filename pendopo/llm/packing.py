"""Pack tokenised documents into training sequences, splitting only those that exceed the capacity."""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from pendopo.llm.arrays import pack_binary_rows, offsets_from_lengths, row_indices
from pendopo.llm.packing_plan import Slot, plan_runs, assign_slots
from pendopo.llm.steps import with_prefix_sums
from pendopo.llm.texts import select_ids_and_texts, slice_batches
from pendopo.llm.tokenizing import Encoder
from pendopo.operators.projection import unique_column_name
from pendopo.sources.scratch import materialize

SEQUENCE_CAPACITY = 2048

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = 0,
    order: Column | None = None,
) -> DataFrame:
    """Tokenise `documents` (`doc_id`, `text`), append the EOS token `end_id`, and split into pieces.

    Every piece after a document's first has exactly `capacity` tokens. Returns `doc_id`, `piece`
    (0-based), `start` (token offset in the document), `length`, and `ids` as little-endian 32-bit
    integers. If `order` is given, its value is copied to each piece in an `order` column.

    Null or empty text yields one piece containing only EOS. Null ids and duplicate rows are kept,
    other columns are ignored, and empty input yields empty output. The tokenizer file is only
    needed on the driver.
    """
    definition = Path(tokenizer_file or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    texts_df = select_ids_and_texts(
        documents, *([] if order is None else [order.alias("order")])
    )
    return texts_df.mapInArrow(
        partial(_cut, definition=definition, capacity=capacity, end_id=end_id),
        StructType(
            [
                *StructType.fromDDL(_PIECES_SCHEMA),
                *texts_df.drop("doc_id", "text").schema,
            ]
        ),
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    large_fraction: float = 1 / 3,
    groups: int = 256,
    order: str | None = None,
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, using a near-minimal number of sequences.

    Pieces longer than `large_fraction` of the capacity are split into `groups` equal-count groups,
    rounded up to the group maximum and packed optimally. The actual pieces then fill those slots,
    and small pieces are placed by best fit. Only the length histogram is collected and only the
    resulting plan is broadcast; the capacity bounds the size of both.

    Every row is placed, including duplicates. Ties on length are broken by `doc_id` and `piece`.
    Other columns are preserved, but existing `sequence_id` and `offset` columns are overwritten.
    Empty input yields empty output. Raises ValueError if a `length` is null or not between 1 and
    `capacity`.

    `order` names a column that defines the training order, nulls first. It adds no sequences:
    pieces that are close in that order are packed together, more closely for larger corpora, and
    sequences are numbered by the sort position of their longest piece.
    """
    rank_col, row_id_col, slot_col = (
        unique_column_name(pieces, name) for name in ("rank", "row", "slot")
    )
    pieces = materialize(pieces.withColumn(row_id_col, monotonically_increasing_id()))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    slots = assign_slots(
        plan_runs(histogram, capacity, int(large_fraction * capacity), groups)
    )
    columns = np.array(slots, np.int64).reshape(-1, len(Slot._fields)).T
    plan_df = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), names=Slot._fields)
    )
    # Ranking by hash gives each slot a uniform sample of the training order. After re-sorting
    # within each slot, pieces that share a sequence come from the same quantile of that order.
    hash_keys = [xxhash64(order, "doc_id", "piece")] if order else []
    tiebreakers = ["doc_id", "piece", row_id_col]
    ranked_df = _with_row_index(
        pieces, rank_col, desc("length"), *hash_keys, *tiebreakers
    )

    slot = Slot(*(col(slot_col)[name] for name in Slot._fields))
    index_in_slot = col(rank_col) - slot.first_rank
    join_condition = (
        (col("length") == slot.length)
        & (index_in_slot >= 0)
        & (col(rank_col) < slot.end_rank)
    )
    assigned_df = ranked_df.join(
        broadcast(plan_df.select(struct("*").alias(slot_col))), join_condition
    )
    if order:
        assigned_df = _with_row_index(
            assigned_df, rank_col, slot.first_rank, order, *tiebreakers
        )
    position_cols = {
        "sequence_id": slot.first_sequence
        + call_function("div", index_in_slot, slot.repeats),
        "offset": slot.first_offset + index_in_slot % slot.repeats * slot.length,
    }
    packed_df = assigned_df.withColumns(position_cols).drop(
        rank_col, row_id_col, slot_col
    )
    return _renumber_sequences(materialize(packed_df), order) if order else packed_df


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated `ids` and ordered `doc_ids` and `offsets`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _with_row_index(df: DataFrame, index_col: str, *order: Column | str) -> DataFrame:
    return with_prefix_sums(df, order, **{index_col: lit(1)})


def _renumber_sequences(packed_df: DataFrame, order: str) -> DataFrame:
    """Renumber sequences from 0 by the `order` of their longest piece, using the earliest on ties."""
    old_id_col = unique_column_name(packed_df, "old")
    new_id_col = unique_column_name(packed_df, "new")
    sort_key = struct(order, "doc_id", "piece").alias("turn")
    longest_df = packed_df.groupBy("sequence_id").agg(
        F.min(struct(-col("length"), sort_key)).alias("lead")
    )
    id_map_df = (
        _with_row_index(longest_df, new_id_col, "lead.turn", "sequence_id")
        .drop("lead")
        .toDF(old_id_col, new_id_col)
    )
    joined_df = packed_df.join(id_map_df, col("sequence_id") == col(old_id_col))
    return joined_df.withColumn("sequence_id", col(new_id_col)).drop(
        old_id_col, new_id_col
    )


def _cut(
    batches: Iterator[pa.RecordBatch], definition: str, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in slice_batches(batches):
        encoder = encoder or Encoder(definition)
        token_ids, doc_offsets = encoder.encode(batch["text"])
        token_ids = np.insert(token_ids, doc_offsets[1:], end_id)
        doc_lengths = np.diff(doc_offsets) + 1
        piece_offsets = offsets_from_lengths(-(-doc_lengths // capacity))
        doc_idx = row_indices(piece_offsets)
        piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
        ends = ((doc_lengths - 1) % capacity + 1)[doc_idx] + piece_idx * capacity
        lengths = np.minimum(ends, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": pack_binary_rows(token_ids, offsets_from_lengths(lengths)),
                **{name: batch[name].take(doc_idx) for name in batch.column_names[2:]},
            }
        )
