"""End-to-end tests for the corpus queries on the sample tables."""

import subprocess
import sys
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer
from tokenizers import Tokenizer

from pendopo.llm import queries
from pendopo.llm.__main__ import QUERIES, main
from pendopo.llm.duckdb_sql import ARCHIVED_PAYLOADS
from pendopo.llm.packing import default_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.llm.test_neighbours import brute_force_neighbours
from tests.support import assert_same_rows, run_query_concurrently


@pytest.fixture(scope="module", autouse=True)
def tasks_need_no_installed_package(tmp_path_factory):
    """Check that all task code sent to executors deserializes without this package installed."""
    tasks_dir = tmp_path_factory.mktemp("tasks")
    dumps = CloudPickleSerializer.dumps

    def serialize_and_record(serializer, task) -> bytes:
        serialized = dumps(serializer, task)
        if not isinstance(task, Broadcast):
            (tasks_dir / str(zlib.crc32(serialized))).write_bytes(serialized)
        return serialized

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", serialize_and_record)
        yield
    unpickle_script = """
import os, pickle, sys
sys.modules["pendopo"] = None
for name in os.listdir():
    pickle.load(open(name, "rb"))"""
    subprocess.run([sys.executable, "-c", unpickle_script], cwd=tasks_dir, check=True)


@pytest.fixture(scope="module")
def table(larger_sample_dir):
    return lambda name: pd.read_parquet(f"{larger_sample_dir}/{name}.parquet")


@pytest.fixture
def result(spark, larger_sample_dir):
    """Return a query runner that checks the leading columns' schema and collects to pandas."""

    def run_query(query, schema_prefix: str) -> pd.DataFrame:
        df = query(spark, larger_sample_dir)
        assert ", ".join(map(" ".join, df.dtypes)).startswith(schema_prefix)
        return df.toArrow().to_pandas()

    return run_query


@pytest.fixture(scope="module")
def odd_and_empty_dirs(spark, tmp_path_factory) -> list[str]:
    """Create edge-case and empty input directories, each using one wide table for all four inputs."""
    data_dirs = []
    for rows in (EDGE_CASE_ROWS, []):
        data_dirs.append(str(tmp_path_factory.mktemp("tables")))
        wide_df = make_documents_df(spark, rows).drop("toxic")
        wide_df = wide_df.selectExpr(
            "*",
            *["doc_id AS page_id", "source AS url", "text AS html"],
            "int(lang = 'zo') AS toxic",
            *["doc_id AS vec_id", "array(1F, float(doc_id % 7)) AS embedding"],
        )
        for name in ("documents", "labels", "pages", "embeddings"):
            wide_df.write.parquet(f"{data_dirs[-1]}/{name}.parquet")
    return data_dirs


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_handles_edge_case_and_empty_inputs(spark, odd_and_empty_dirs, query):
    edge_case_result, empty_result = run_query_concurrently(
        spark, query, *odd_and_empty_dirs
    )
    ids = [doc_id for doc_id, *_ in EDGE_CASE_ROWS]
    if query is queries.nearest_neighbours:
        assert {row.vec_id for row in edge_case_result} == set(ids) - {None, 900}
    else:
        assert_same_rows(
            [row[0] for row in edge_case_result if not row.asDict().get("piece")], ids
        )
    assert empty_result == []


def test_archive_round_trip_matches_reference_sql(spark, table, tmp_path):
    pages = table("pages")
    pages = pd.concat([pages, pages.assign(page_id=-1 - pages.page_id)])
    pages.to_parquet(tmp_path / "pages.parquet", index=False)
    expected = (
        duckdb.connect().register("pages", pages).sql(ARCHIVED_PAYLOADS).fetchall()
    )
    assert_same_rows(queries.archive_round_trip(spark, str(tmp_path)), expected)


def test_language_model_scores_high_quality_held_out_texts_better(result, table):
    scored = result(
        queries.language_model_scores,
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
        " base_score double, score double",
    )
    by_quality = (
        scored[scored.held_out].merge(table("labels")).groupby("quality").bits_per_byte
    )
    assert by_quality.median()[1] < 2.5 and by_quality.mean()[1] < by_quality.mean()[0]


def test_nearest_neighbours_meet_recall_target(result, table):
    actual = result(
        queries.nearest_neighbours,
        "query_id bigint, rank int, vec_id bigint, score double",
    )
    vectors = np.stack(table("embeddings").sort_values("vec_id").embedding).astype(
        float
    )
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_neighbours(vectors)
    }
    assert len(
        expected & set(zip(actual.query_id, actual.vec_id, actual.score))
    ) >= 0.95 * len(expected)


def test_detects_license_notices_without_false_positives(result, table):
    matches = result(
        queries.license_matches, "doc_id bigint, license string, coverage double"
    )
    docs = table("documents")
    licensed_docs = docs[
        docs.text.str.contains("(?i)licensed under|mit license|rights reserved")
    ]
    assert (
        set(matches.dropna().doc_id) == set(licensed_docs.doc_id)
        and len(licensed_docs) > 10
    )


def test_toxicity_predictions_match_held_out_labels(spark, data_root):
    """Use the largest sample, since the others have only a few examples per language."""
    scored = queries.toxicity_scores(spark, str(data_root / "sf0.1"))
    assert [dtype for _, dtype in scored.dtypes] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    labels = queries.read_table(spark, str(data_root / "sf0.1"), "labels")
    held_out = scored.where("held_out").join(labels, "doc_id")
    positive_rates = dict(held_out.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[0] <= 0.01 and positive_rates[1] >= 0.85


def test_language_predictions_match_held_out_labels(result, table):
    predictions = result(
        queries.predicted_languages,
        "doc_id bigint, held_out boolean, lang_pred string, score double",
    )
    held_out = predictions[predictions.held_out].merge(table("documents"))
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98


def test_piece_checksums_match_tokenizer_output(result, table):
    pieces = result(
        queries.packed_pieces,
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint,"
        " sequence_id bigint, offset bigint",
    )
    docs = table("documents")
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    ids = {
        doc_id: np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [0], "<u4"
        )
        for doc_id, text in zip(docs.doc_id, docs.text)
    }
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    assert pieces.length.sum() == sum(map(len, ids.values()))
    assert pieces.sequence_id.nunique() <= 1.005 * pieces.length.sum() / 2048 + 1


def test_exact_duplicates_share_a_class_and_most_documents_are_unique(result, table):
    classes = result(queries.near_duplicate_classes, "doc_id bigint, class_id bigint")
    by_text = classes.merge(table("documents")).groupby("text").class_id.nunique()
    assert by_text.max() == 1 and 0.8 * len(classes) < classes.class_id.nunique() < len(
        by_text
    )


def test_mix_meets_every_target_within_three_epochs(result, table):
    mix = result(
        queries.curriculum_mix,
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    )
    sources = mix.groupby("source").agg({"target": "first", "taken": "sum"})
    assert len(mix) == len(table("documents")) and (mix.taken <= 3 * mix["size"]).all()
    assert sources.target.sum() == pytest.approx(mix["size"].sum())
    assert (sources.taken - sources.target).abs().max() <= 0.5


def test_cli_writes_same_fingerprint_for_duplicates(
    spark, larger_sample_dir, table, tmp_path
):
    main(
        [
            "document_fingerprints",
            "--inputs",
            larger_sample_dir,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    actual = pd.read_parquet(tmp_path / "result").merge(table("documents"))
    assert len(actual) == len(table("documents"))
    assert actual.groupby("text").fingerprint.nunique().max() == 1
