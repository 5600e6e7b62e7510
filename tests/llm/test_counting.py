"""Tests for distributing corpus-wide counts to every block, directly and via multi-hop fan-out."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pendopo.llm.arrays import hash_strings
from pendopo.llm.counting import FAN_OUT, apply_with_counts
from pendopo.llm.texts import Words, select_ids_and_texts
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import executed_plan

ROWS = [(n, generate_text(n, 50)) for n in range(100)] + EDGE_CASE_ROWS


@pytest.mark.parametrize(("fan_out", "hops"), [(FAN_OUT, 1), (5, 2), (3, 3)])
def test_blocks_receive_global_counts_without_redundant_shuffles(spark, fan_out, hops):
    def count_words(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(block["text"])
        return np.unique(
            hash_strings(words.vocabulary)[words.codes], return_counts=True
        )

    def attach_totals(block: pa.RecordBatch, totals: np.ndarray) -> pa.Table:
        words = Words.of(block["text"]).vocabulary
        return pa.table(
            {"word": words.take(np.argsort(hash_strings(words))), "total": totals}
        )

    texts_df = select_ids_and_texts(make_documents_df(spark, ROWS))
    result_df = apply_with_counts(
        texts_df, count_words, attach_totals, "word string, total long", 16_000, fan_out
    )

    expected_counts = Counter(
        word.decode() for _, text, *_ in ROWS for word in (text or "").encode().split()
    )
    assert set(result_df.collect()) == set(expected_counts.items())
    assert (
        executed_plan(result_df).count("- Exchange shufflepartitionid") == 1 + 2 * hops
    )
