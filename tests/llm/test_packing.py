"""Tests for sequence packing: exact token id round trips and packing plan invariants."""

import json
import math
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc
from tokenizers import Tokenizer

from pendopo.llm import tokenizing
from pendopo.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    default_tokenizer_path,
    pack_pieces,
)
from pendopo.llm.packing_plan import best_fit, plan_runs
from pendopo.llm.queries import build_packing_layout
from pendopo.llm.steps import row_order
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"
FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0 　aé×漢😀7.,!'",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]
HISTOGRAMS = st.dictionaries(st.integers(1, 60), st.integers(1, 10**9))


def count_sequences(runs: list) -> int:
    return sum(run.count for run in runs)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_chunk_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 30_000)
    definition = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = tokenizing.Encoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    rng = random.Random(1)
    for _ in range(10):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(20))) for _ in range(300)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_encoder_ignores_tokenizer_truncation_setting():
    definition = json.loads(Path(default_tokenizer_path()).read_text(encoding="utf-8"))
    definition["truncation"] = {
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    ids, _ = tokenizing.Encoder(json.dumps(definition)).encode(pa.array(["a b c d e"]))
    assert len(ids) == 5


def test_sequences_contain_all_pieces_without_gaps(spark):
    rows = [(n, generate_text(n, n)) for n in range(150)] + EDGE_CASE_ROWS
    capacity = 128
    rows += [(200 + n, " the" * (n * capacity - 1)) for n in (1, 2)]
    pieces = tokenize_and_split(make_documents_df(spark, rows), capacity=capacity)
    packed = pack_pieces(with_clashing_columns(pieces), capacity)

    assembled = assemble_sequences(packed).collect()
    sequences = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in assembled}
    actual = [
        (*row[:3], sequences[row.sequence_id][row.offset :][: row.length].tolist())
        for row in packed.collect()
    ]

    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = []
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            expected.append((doc_id, piece, start, ids[start:end]))
    assert_same_rows(actual, expected)
    sizes = list(map(len, sequences.values()))
    assert max(sizes) <= capacity and len(sizes) <= 1.01 * sum(sizes) / capacity
    assert packed.where(
        'rank != "the caller\'s" OR slot != row OR part != row'
    ).isEmpty()


def test_duplicate_pieces_are_packed_without_overlap(spark):
    rows = [(1, 0, 3)] * 400 + [(n, 0, 1 + n % 10) for n in range(800)]
    packed = pack_pieces(make_df(spark, PIECE_SCHEMA, rows), capacity=10).collect()
    positions = [
        (row.sequence_id, row.offset + n) for row in packed for n in range(row.length)
    ]
    assert (
        len(set(positions)) == len(positions) == 5600
        and max(offset for _, offset in positions) == 9
    )


def test_ordered_packing_follows_order_without_extra_sequences(spark):
    rng = random.Random(2)
    pieces = make_df(
        spark, PIECE_SCHEMA, [(n, 0, rng.randint(1, 20)) for n in range(10_000)]
    )
    timed_pieces = with_clashing_columns(pieces).withColumn(
        "time", 1 - col("doc_id") / 10_000
    )

    packed = pack_pieces(timed_pieces, capacity=20, order="time").toPandas()

    assert list(packed.columns) == [*timed_pieces.columns, "sequence_id", "offset"]
    assert sorted(packed.doc_id) == list(range(10_000))
    sequences = packed.sort_values("offset").groupby("sequence_id")
    end_offsets = sequences["length"].cumsum().sort_index()
    assert (
        end_offsets.max() == 20 and (end_offsets == packed.offset + packed.length).all()
    )
    unordered = pack_pieces(pieces, capacity=20).select("sequence_id").distinct()
    assert list(sequences.groups) == list(range(unordered.count()))
    order_error = (packed.sequence_id / len(sequences) - packed.time).abs()
    assert order_error.mean() < 0.02


def test_sorted_table_preserves_order_when_read_back(spark, tmp_path):
    sorted_df = (
        spark.range(3000)
        .repartitionByRange(5, desc("id"))
        .sortWithinPartitions(desc("id"))
    )
    sorted_df.write.option("maxRecordsPerFile", 250).parquet(f"{tmp_path}/sorted")
    stored_df = spark.read.parquet(f"{tmp_path}/sorted")
    for df in (stored_df, stored_df.join(stored_df, "id").orderBy(desc("id"))):
        actual = [row.id for row in sorted(df.select(row_order(df), "id").collect())]
        assert actual == list(reversed(range(3000)))


def test_full_pieces_of_long_document_get_consecutive_sequence_ids(spark):
    packed = build_packing_layout(
        make_documents_df(spark, EDGE_CASE_ROWS), keep_order=True
    )
    full_pieces = packed.where("doc_id = 905 AND piece > 0").collect()
    assert (
        len(full_pieces) > 10
        and len({row.sequence_id - row.piece for row in full_pieces}) == 1
    )


def test_empty_input_produces_no_pieces(spark):
    assert pack_pieces(tokenize_and_split(make_documents_df(spark, []))).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(make_df(spark, PIECE_SCHEMA, [(1, 0, length)]), capacity=10)


@settings(deadline=None)
@given(HISTOGRAMS, st.integers(0, 30), st.integers(1, 20))
def test_plan_assigns_each_piece_once_within_capacity(
    histogram, small_threshold, num_groups
):
    assigned_counts = Counter()
    for count, lengths in plan_runs(histogram, 60, small_threshold, num_groups):
        assert count > 0 and 0 < sum(lengths) <= 60
        for length in lengths:
            assigned_counts[length] += count
    assert assigned_counts == histogram


def test_plan_is_optimal_where_best_fit_is_suboptimal():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12000}
    assert count_sequences(best_fit([], histogram, 100)) == 11000
    assert count_sequences(plan_runs(histogram, 100, small=10, groups=10)) == 9000


def test_large_corpus_plan_is_compact_with_at_most_one_group_of_rounding_overhead():
    histogram = {
        n: round(1e9 * math.exp(-(math.log(n / 600) ** 2)) / n) + 1
        for n in range(1, 2049)
    }
    runs = plan_runs(histogram, 2048, small=682, groups=256)
    group_size = sum(count for length, count in histogram.items() if length > 682) / 256
    assert len(runs) < 10_000
    assert (
        count_sequences(runs)
        <= count_sequences(best_fit([], histogram, 2048)) + group_size
    )
