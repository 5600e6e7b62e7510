"""Tests for the pipeline stages on a synthetic corpus. The toxic terms are fictional."""

from collections import Counter

import pytest

import corpus_pipeline
from pendopo.llm.packing import assemble_sequences, tokenize_and_split
from pendopo.llm.queries import build_packing_layout
from pendopo.sources.files import store
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, make_df

CLEAN_ROWS = [
    (n, generate_text(n, 120, lang), lang, f"s{n % 3}")
    for n, lang in enumerate(["ka", "zo"] * 30)
]
TOXIC_ROWS = [
    (100 + n, f"blightoss {generate_text(100 + n, 60)} blightoss", "ka", "s0")
    for n in range(12)
]
DUPLICATE_ROWS = [
    (200, CLEAN_ROWS[0][1], "ka", "s1"),
    (201, CLEAN_ROWS[1][1] + " zorvel", "zo", "s2"),
]
ROWS_WITHOUT_WORDS = [(300, "1234 5678", "ka", "s0"), (301, None, None, None)]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n >= 100)) for n, *_ in CLEAN_ROWS[:40] + TOXIC_ROWS[:8]]
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    make_documents_df(
        spark, CLEAN_ROWS + TOXIC_ROWS + DUPLICATE_ROWS + ROWS_WITHOUT_WORDS
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def test_each_stage_receives_previous_stage_output(spark, data_dir, monkeypatch):
    stage_inputs = {}

    def wrap_stage(name, stage):
        def record_and_run(spark, docs, sf_dir):
            stage_inputs[name] = Counter(row.doc_id for row in docs.collect())
            return stage(spark, docs, sf_dir)

        return name, record_and_run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [wrap_stage(*x) for x in corpus_pipeline.STAGES]
    )
    pieces = corpus_pipeline.run(spark, data_dir).collect()

    assert set(stage_inputs["toxicity"] - stage_inputs["language"]) == {
        n for n, *_ in TOXIC_ROWS
    }
    assert set(stage_inputs["language"] - stage_inputs["near_duplicates"]) == {300, 301}
    assert set(stage_inputs["near_duplicates"] - stage_inputs["mixing"]) == {200, 201}
    # Sixty equal-sized documents are mixed in a 5:2:1 ratio, with half documents rounded up.
    assert Counter(n % 3 for n in stage_inputs["packing"].elements()) == {
        0: 38,
        1: 15,
        2: 8,
    }
    assert Counter(row.doc_id for row in pieces) == stage_inputs["packing"]


def test_packing_order_follows_curriculum_schedule(spark, data_dir, tmp_path):
    rows = [(n, " the" * (300 + 200 * (n % 5)), "ka", f"s{n % 3}") for n in range(1500)]
    mixed = corpus_pipeline.mix_sources(spark, make_documents_df(spark, rows), data_dir)
    pieces = corpus_pipeline.pack_sequences(
        spark, store(mixed, f"{tmp_path}/mixed"), data_dir
    )

    packed = pieces.toPandas()
    mean_positions = (
        (packed.sequence_id / packed.sequence_id.max())
        .groupby(packed.doc_id % 3)
        .mean()
    )
    # Expect the centroids of the decreasing, constant and increasing schedules.
    assert list(mean_positions) == pytest.approx([0.45, 0.5, 0.625], abs=0.025)


def test_packed_piece_tokens_match_assembled_sequences(spark, data_dir, tmp_path):
    docs = store(
        make_documents_df(spark, CLEAN_ROWS + CLEAN_ROWS[:5] + EDGE_CASE_ROWS),
        f"{tmp_path}/mixed",
    )
    packed = store(
        corpus_pipeline.pack_sequences(spark, docs, data_dir), f"{tmp_path}/packed"
    )

    tokenized = tokenize_and_split(docs)
    assert Counter(packed.select(tokenized.columns).collect()) == Counter(
        tokenized.collect()
    )
    assert_same_rows(
        packed.drop("ids"), build_packing_layout(docs, keep_order=True).collect()
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    for piece in packed.collect():
        assert (
            sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
            == piece.ids
        )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_and_empty_inputs(spark, data_dir, name, stage, rows):
    docs = make_documents_df(spark, rows)
    result = stage(spark, docs, data_dir)
    output_rows = result.collect()
    assert bool(output_rows) == bool(rows)
    if name != "packing":
        assert result.dtypes == docs.dtypes and set(output_rows) <= set(docs.collect())
