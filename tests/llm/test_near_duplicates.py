"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from pendopo.llm.near_duplicates import (
    DedupConfig,
    classify_duplicates,
    without_duplicates,
)
from pendopo.llm.weighted_minhash import PROFILE_DTYPE, minhash_signature
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, group_by_key


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def generate_corpus() -> list[tuple]:
    """Generate a large cluster with outliers, their near-duplicates, an edit chain and texts sharing a prefix."""
    variants = [mutate_text(generate_text(1, 200), n, n % 8) for n in range(80)]
    edit_chain = [generate_text(2, 200)]
    for n in range(25):
        edit_chain.append(mutate_text(edit_chain[-1], 100 + n, 3))
    texts = [
        *variants,
        *[mutate_text(text, 200 + n, 1) for n, text in enumerate(variants[5::4])],
        *edit_chain,
        *[f"{generate_text(3, 100)} {generate_text(300 + n, n)}" for n in range(30)],
        *[generate_text(4, 50)] * 60,
        generate_text(4, 50).upper().replace(" ", " \t"),
        *["la " * n for n in (4, 5, 50, 55, 100)],
        mutate_text(generate_text(905, 40_000), 5, 100),
        *[generate_text(400 + n, 60) for n in range(30)],
    ]
    return [(n, text, None, None) for n, text in enumerate(texts)] + EDGE_CASE_ROWS


def weighted_jaccard(a: dict, b: dict) -> float:
    intersection = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return intersection and intersection / (
        sum(a.values()) + sum(b.values()) - intersection
    )


@pytest.fixture(scope="module")
def true_classes() -> list[list[tuple]]:
    rows = generate_corpus()
    doc_words = [(text or "").lower().encode().split() for _, text, *_ in rows]
    shingle_counts = [
        Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1)))
        for w in doc_words
    ]
    doc_frequencies = Counter(
        shingle for counts in shingle_counts for shingle in counts
    )
    idf = {
        shingle: 2 - math.log(n, len(rows)) for shingle, n in doc_frequencies.items()
    }
    weights = [
        {s: (1 + math.log(n)) * idf[s] for s, n in counts.items()}
        for counts in shingle_counts
    ]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and weighted_jaccard(weights[a], weights[b]) >= 0.8:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    return list(group_by_key(zip(labels, rows)).values())


def first_of(rows: list[tuple]) -> tuple:
    return min(rows, key=lambda row: math.inf if row[0] is None else row[0])


@pytest.mark.parametrize(
    "settings",
    [DedupConfig(), DedupConfig(chunk_bytes=40_000, block_bytes=50_000)],
    ids=["whole", "cut"],
)
def test_clusters_match_brute_force_pairwise_comparison(spark, true_classes, settings):
    expected = [
        (row[0], first_of(rows)[0], len(rows)) for rows in true_classes for row in rows
    ]
    assert_same_rows(
        classify_duplicates(make_documents_df(spark, generate_corpus()), settings),
        expected,
    )


def test_deduplication_keeps_one_complete_row_per_cluster(spark, true_classes):
    documents_df = make_documents_df(spark, generate_corpus())
    deduplicated_df = without_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df.select(*DOCUMENT_SCHEMA), map(first_of, true_classes)
    )


def test_empty_input_produces_no_clusters(spark):
    assert classify_duplicates(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "other", [{1: 1, 2: 2, 3: 30}, {1: 5, 2: 2, 3: 3}, {2: 1.5, 4: 2}, {5: 1}]
)
def test_minhash_collision_rate_approximates_weighted_jaccard(other):
    base = {1: 1, 2: 2, 3: 3}
    base_signature, other_signature = (
        minhash_signature(np.array([*weights.items()], PROFILE_DTYPE), 20_000)
        for weights in (base, other)
    )
    assert np.mean(base_signature == other_signature) == pytest.approx(
        weighted_jaccard(base, other), abs=0.012
    )
