"""Tests for language model scoring: the baseline against SQL, and context mixer probabilities."""

import math
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from pendopo.llm import bit_mixer, scoring
from pendopo.llm.duckdb_sql import UNIGRAM_SCORES
from pendopo.llm.scoring import fit_context_mixer, score_documents
from pendopo.llm.texts import in_fold
from pendopo.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows

HASH_BUCKETS = 1 << 18
ROWS = [(n, generate_text(n, 200).title()) for n in range(100)]


@pytest.fixture(scope="module")
def model(spark) -> bit_mixer.Model:
    return fit_context_mixer(make_documents_df(spark, ROWS), HASH_BUCKETS)


@pytest.fixture(scope="module")
def exact_model(spark) -> bit_mixer.Model:
    return fit_context_mixer(make_documents_df(spark, ROWS))


@pytest.mark.parametrize("held_out", ["crc32(binary(string(doc_id))) % 5 = 1", "true"])
def test_counts_and_baseline_match_reference_sql(spark, held_out):
    docs = make_documents_df(spark, ROWS + EDGE_CASE_ROWS)
    scored = score_documents(
        docs, expr(held_out), HASH_BUCKETS, block_bytes=20_000
    ).collect()

    with duckdb.connect() as connection:
        labelled = docs.withColumn("held_out", expr(held_out).eqNullSafe(True))
        connection.register("documents", labelled.toArrow())
        expected = connection.sql(UNIGRAM_SCORES).fetchall()
    assert_same_rows(
        *[[(*row[:5], round(row[5], 4)) for row in x] for x in (scored, expected)]
    )
    assert all(-math.inf < row.score < 0 < row.bits_per_byte for row in scored)


def test_fold_assignment_uses_crc32_of_decimal_id(spark):
    rows = (
        make_documents_df(spark, ROWS + EDGE_CASE_ROWS)
        .select("doc_id", in_fold(1))
        .collect()
    )
    assert all(
        held_out == (n is not None and zlib.crc32(b"%d" % n) % 5 == 1)
        for n, held_out in rows
    )


def test_next_byte_probabilities_sum_to_one(model):
    windows, _ = bit_mixer.extract_windows(pa.array(["kita mu"]))
    for context in windows[[0, 3, 7]] & np.uint64(2**40 - 1):
        next_byte_windows = context | np.arange(256, dtype=np.uint64) << 40
        assert np.exp2(-model.window_bits(next_byte_windows)).sum() == pytest.approx(
            1, abs=1e-4
        )


def test_bits_per_byte_is_lower_for_training_language(model):
    texts = [generate_text(1000, 500), generate_text(1000, 500, "zo")]
    same_lang_bpb, other_lang_bpb = model.bits(pa.array(texts)) / [
        len(text.encode()) for text in texts
    ]
    assert same_lang_bpb < 2.5 and other_lang_bpb > 5


def test_trained_weights_get_closer_to_entropy_than_initial_weights(model):
    unseen = pa.array([generate_text(1000, 2000)])
    untrained = model._replace(parameters=bit_mixer.initial_parameters())
    # Each word has one of 4 lengths and averages 2.5 syllables, drawn from a set of 18.
    entropy = 2000 * (math.log2(4) + 2.5 * math.log2(18))
    assert entropy < model.bits(unseen) < 1.08 * entropy < untrained.bits(unseen)


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [generate_text(1, 30), "", generate_text(2, 30)]
    unbatched_bits = [model.bits(pa.array([text]))[0] for text in texts]
    assert model.bits(pa.array(texts)).tolist() == unbatched_bits


def test_counts_are_independent_of_partitioning(spark, model):
    single_partition_model = fit_context_mixer(
        make_documents_df(spark, ROWS, partitions=1), HASH_BUCKETS
    )
    assert np.array_equal(single_partition_model.log_odds, model.log_odds)


def test_unseen_contexts_do_not_collide_with_seen_contexts(exact_model):
    # The training texts contain no digits, so no context order has counts after a digit.
    windows, _ = bit_mixer.extract_windows(pa.array(["".join(map(str, range(2000)))]))
    untrained = exact_model._replace(parameters=bit_mixer.initial_parameters())
    assert np.allclose(untrained.window_bits(windows[1:]), 8)


def test_exact_counts_get_closer_to_entropy_than_hashed_counts(model, exact_model):
    unseen = pa.array([generate_text(1000, 2000)])
    untrained = exact_model._replace(parameters=bit_mixer.initial_parameters())
    entropy = 2000 * (math.log2(4) + 2.5 * math.log2(18))
    assert (
        entropy
        < exact_model.bits(unseen)
        < min(model.bits(unseen), untrained.bits(unseen))
    )


def test_partition_training_flushes_all_counts_at_ngram_limit(monkeypatch, exact_model):
    monkeypatch.setattr(scoring, "_GRAMS_PER_LEARNER", 10_000)
    batches = [pa.record_batch({"text": [text]}) for _, text in ROWS]
    output_batches = list(scoring._train_partition(batches, None, bit_mixer.ORDERS))
    totals = (
        pa.concat_batches(output_batches)
        .to_pandas()
        .query("key >= 0")
        .groupby("key")
        .amount.sum()
    )
    assert len(output_batches) > 1
    assert totals.to_dict() == dict(zip(*exact_model.counts.entries(bit_mixer.ORDERS)))


def test_bits_match_exact_count_reference_implementation(spark):
    def iter_bit_contexts(text: str):
        padded = b"\xff" * 5 + text.encode().lower() + b"\xff"
        for i in range(5, len(padded)):
            bits = f"{padded[i]:08b}"
            for n in range(8):
                yield [
                    (padded[i - order : i], bits[:n]) for order in bit_mixer.ORDERS
                ], bits[n]

    rows = ROWS[:6]
    unseen = generate_text(1000, 40) + generate_text(1000, 10, "zo")
    expected = 0
    counts = Counter(
        (c, bit) for _, text in rows for cs, bit in iter_bit_contexts(text) for c in cs
    )
    for contexts, bit in iter_bit_contexts(unseen):
        odds = [(counts[c, "1"] + 0.2) / (counts[c, "0"] + 0.2) for c in contexts]
        expected += math.log2(1 + math.prod(odds) ** (-0.3 if bit == "1" else 0.3))

    fitted = fit_context_mixer(make_documents_df(spark, rows))
    untrained = fitted._replace(parameters=bit_mixer.initial_parameters())
    assert untrained.bits(pa.array([unseen]))[0] == pytest.approx(expected, rel=1e-5)


def test_sharded_scores_match_unsharded_model(spark):
    docs = materialize(make_documents_df(spark, ROWS + EDGE_CASE_ROWS))
    held_out = in_fold(1)
    unsharded_model = fit_context_mixer(docs.where(~held_out))
    texts = [
        (text or "").encode().lower().decode() for _, text, *_ in ROWS + EDGE_CASE_ROWS
    ]
    expected = -unsharded_model.bits(pa.array(texts)) * math.log10(2)
    scored = score_documents(docs, held_out, block_bytes=20_000).collect()
    assert sorted(row.score for row in scored) == pytest.approx(
        sorted(expected), rel=1e-5
    )


def test_held_out_texts_are_excluded_from_training(spark):
    (row,) = score_documents(
        make_documents_df(spark, ROWS[:1]), lit(True), HASH_BUCKETS
    ).collect()
    assert row.bits_per_byte == pytest.approx(8)
    assert row.score == pytest.approx((len(ROWS[0][1]) + 1) * math.log10(1 / 256))


def test_empty_input_produces_no_scores(spark):
    assert score_documents(
        make_documents_df(spark, []), lit(False), HASH_BUCKETS
    ).isEmpty()
