"""Tests for multiset fingerprints: parity with a reference implementation and algebraic properties."""

import hashlib
import struct

import pytest
from pyspark.sql.functions import lit

from pendopo.llm.fingerprints import (
    LANES,
    collection_fingerprints,
    fingerprint,
    estimate_similarity,
    update_fingerprint,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, evaluate_expression, make_df, group_by_key


def reference_fingerprint(text: str | None) -> bytes:
    lanes = [0] * LANES
    for paragraph in filter(bytes.strip, (text or "").encode().splitlines()):
        vector = struct.unpack(
            f"<{LANES}h", hashlib.shake_128(paragraph).digest(2 * LANES)
        )
        lanes = [(lane + entry) % 2**32 for lane, entry in zip(lanes, vector)]
    return struct.pack(f"<{LANES}I", *lanes)


def test_fingerprint_matches_reference_for_edge_case_rows(spark):
    result_df = make_documents_df(spark, EDGE_CASE_ROWS).select(
        "doc_id", fingerprint("text")
    )
    assert_same_rows(
        result_df,
        [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in EDGE_CASE_ROWS],
    )


def test_fingerprint_ignores_order_and_blank_lines_but_counts_duplicates(spark):
    texts = [
        "a\nb",
        "b\r\n\n a\n".replace(" a", "a"),
        "a\nb\nb",
        "a b",
        "a\n" * 65_536,
        "",
    ]
    original, reordered, *others = map(
        evaluate_expression(spark, fingerprint("text"), texts).get, texts
    )
    assert original == reordered and len({original, *others}) == 5


def test_incremental_update_matches_full_recomputation(spark):
    edits = [
        ("a\nb\nc", "b", "d\nd", "a\nc\nd\nd"),
        ("a", "a", None, ""),
        (None, None, "e", "e"),
    ]
    edits_df = make_df(
        spark, "text string, deleted string, inserted string, result string", edits
    )
    updated_df = edits_df.select(
        "result", update_fingerprint(fingerprint("text"), "deleted", "inserted")
    )
    assert_same_rows(
        updated_df, [(result, reference_fingerprint(result)) for *_, result in edits]
    )


def test_similarity_approximates_paragraph_jaccard(spark):
    lines = generate_text(1, 1600).split("\n")
    expected = {
        "\n".join(lines[n : n + 40]): (40 - n) / (40 + n) for n in (0, 5, 20, 40)
    }
    similarity = estimate_similarity(
        fingerprint("text"), lit(reference_fingerprint(next(iter(expected))))
    )
    assert evaluate_expression(spark, similarity, expected) == pytest.approx(
        expected, abs=0.1
    )


def test_null_fingerprint_matches_only_null_or_empty_text(spark):
    similarity = estimate_similarity(fingerprint("text"), lit(None).cast("binary"))
    assert evaluate_expression(spark, similarity, [None, "", "a"]) == {
        None: 1,
        "": 1,
        "a": 0,
    }


@pytest.mark.parametrize("partitions", [1, 5])
def test_collection_fingerprint_matches_concatenated_texts_regardless_of_partitioning(
    spark, partitions
):
    texts_by_source = group_by_key(
        (source, text or "") for _, text, _, source in EDGE_CASE_ROWS
    )
    expected = [
        (source, reference_fingerprint("\n".join(texts)))
        for source, texts in texts_by_source.items()
    ]
    assert_same_rows(
        collection_fingerprints(make_documents_df(spark, EDGE_CASE_ROWS, partitions)),
        expected,
    )


def test_empty_input_produces_no_fingerprints(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        empty_df.select(fingerprint("text")).isEmpty()
        and collection_fingerprints(empty_df).isEmpty()
    )
