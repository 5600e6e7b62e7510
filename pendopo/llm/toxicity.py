"""Toxicity scoring with a weighted lexicon, and lexicon training on labelled documents."""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    desc,
    explode,
    log,
    posexplode,
    xxhash64,
)

from pendopo.llm.arrays import row_indices, mix64
from pendopo.llm.lexicon import STEM_WILDCARD, Lexicon, normalize_texts, density_per_hit
from pendopo.llm.texts import select_ids_and_texts, slice_batches, map_texts
from pendopo.llm.weighted_minhash import Shingles
from pendopo.sources.scratch import materialize

_MIN_HASHES, _SHINGLE_WORDS = 16, 3

_STEM_LENGTHS = range(3, 10)
# Candidate terms need a minimum toxic document count and a minimum lift (toxic rate / clean rate).
_MIN_TOXIC_DOC_COUNT = 2
_MIN_LIFT = 3

# Search grids for weights and offsets, and each weight's regularization penalty in nats:
# a fixed L0 penalty for including the term, plus a Gaussian prior.
_WEIGHT_GRID = np.append(0, np.geomspace(2, 64, 16))
_WEIGHT_PENALTIES = 10 * (_WEIGHT_GRID > 0) + (_WEIGHT_GRID / 40) ** 2 / 2
_OFFSET_GRID = np.arange(0.25, 8.25, 0.25)
_PASSES = 4

# An exception phrase must occur in at least this many clean documents and in no toxic ones.
_MIN_EXCEPTION_SUPPORT = 3


def toxicity_score(lexicon: Lexicon, text: Column | str = "text") -> Column:
    """Return a score from 0 to 1, where 0.5 or higher is toxic. Null and empty texts score 0.

    The score depends only on the full text, so duplicate rows get the same score, no column names
    can collide, and filtering on it requires no shuffle.
    """
    return map_texts(lambda texts: pa.array(lexicon.scores(texts)), text, "double")


def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    max_entries: int = 2000,
) -> Lexicon:
    """Learn terms, weights, exceptions and the threshold from `labels` (`doc_id`, `toxic`).

    Samples at most `sample_rows` labelled documents by ID hash, and learns at most `max_entries`
    terms and as many exceptions. Candidates are the words and stems overrepresented in toxic
    documents. Their weights are fitted by sparse logistic regression on term densities.

    Null IDs and labels are dropped. Duplicate IDs are merged, keeping the lexicographically
    greatest text, and are toxic if any of their labels is. Texts are deduplicated, and other
    columns are ignored. Without toxic examples, the lexicon is empty and scores every text 0.
    """
    sampled_labels = (
        labels.select(col("doc_id").cast("long"), col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    examples = materialize(
        select_ids_and_texts(documents)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(col("doc_id").alias("example"), "toxic")
        .agg(F.max("text").alias("text"))
    )
    examples = _deduplicate_examples(examples)
    candidates = Lexicon(dict.fromkeys(_candidate_terms(examples, max_entries), 1.0))
    hits = materialize(
        examples.mapInArrow(
            partial(_hits_in_context, lexicon=candidates),
            "example long, toxic boolean, term string, density double, contexts array<string>",
        )
    )
    weights, threshold = _fit_weights_and_threshold(
        examples.select("example", "toxic").toArrow().sort_by("example"),
        hits.groupBy("term", "example")
        .agg(F.sum("density").alias("density"))
        .toArrow(),
    )
    exceptions = _find_exception_phrases(
        hits.filter(col("term").isin(*weights)), max_entries
    )
    return Lexicon(weights, exceptions, threshold)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates, which would make every word of a repeated toxic text appear toxic.

    An example is kept if it has the lowest ID within its label for most of its MinHash values.
    """
    minhashes = posexplode(map_texts(_min_hashes, "text", "array<long>")).alias(
        "seed", "mark"
    )
    canonical_examples = (
        examples.select("example", "toxic", minhashes)
        .groupBy("toxic", "seed", "mark")
        .agg(F.min("example").alias("example"))
        .groupBy("example")
        .count()
        .filter(col("count") > _MIN_HASHES / 2)
    )
    return examples.join(broadcast(materialize(canonical_examples)), "example", "semi")


def _min_hashes(texts: pa.Array) -> pa.Array:
    hashes, codes, _, offsets = Shingles.of(texts, _SHINGLE_WORDS)
    shingles, starts = hashes[codes], offsets[:-1]
    minhashes = [
        np.minimum.reduceat(mix64(shingles + seed), starts)
        for seed in range(_MIN_HASHES)
    ]
    return pa.array(list(np.column_stack(minhashes).view(np.int64)))


def _candidate_terms(examples: DataFrame, max_entries: int) -> list[str]:
    class_counts = Counter(dict(examples.groupBy("toxic").count().collect()))
    toxic_count = col("toxic")
    clean_count = col("holders") - col("toxic")
    lift = (
        toxic_count
        / (class_counts[True] + 1)
        * (class_counts[False] + 1)
        / (clean_count + 1)
    )
    ranked_terms = (
        examples.mapInArrow(_count_terms, "term string, toxic long, holders long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("holders").alias("holders"))
        .filter((toxic_count >= _MIN_TOXIC_DOC_COUNT) & (lift >= _MIN_LIFT))
        .orderBy((toxic_count * log(lift)).desc(), "term")
    )
    return [row.term for row in ranked_terms.limit(max_entries).collect()]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the toxic and total document frequencies of each word and stem, per slice."""
    for batch in slice_batches(batches):
        words = normalize_texts(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        rows = row_indices(words.bounds)
        lengths = pc.utf8_length(words.vocabulary)
        stems = [
            pc.if_else(
                pc.greater_equal(lengths, n),
                pc.utf8_replace_slice(words.vocabulary, n, 2**31, STEM_WILDCARD),
                None,
            )
            for n in _STEM_LENGTHS
        ]
        for terms in (words.vocabulary, *stems):
            encoded = terms.dictionary_encode(null_encoding="encode")
            codes = encoded.indices.to_numpy().astype(np.int64)[words.codes]
            pairs, _ = np.unique(codes * len(is_toxic) + rows, return_counts=True)
            term_codes, doc_rows = np.divmod(pairs, len(is_toxic))
            count = partial(np.bincount, minlength=len(encoded.dictionary))
            counts = {
                "toxic": count(term_codes[is_toxic[doc_rows]]),
                "holders": count(term_codes),
            }
            yield pa.record_batch({"term": encoded.dictionary, **counts}).drop_null()


def _hits_in_context(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    """Yield lexicon hits with their contexts: the full word, and its left and right bigrams."""
    for batch in slice_batches(batches):
        words, rows = normalize_texts(batch["text"]), []
        examples = batch.select(["example", "toxic"]).to_pylist()
        for example, density, (text, hits) in zip(
            examples, density_per_hit(words), lexicon.hits(words)
        ):
            for term, start, stop in hits:
                stop = text.index(" ", stop)
                prev_start = text.rfind(" ", 0, start - 1) + 1
                next_stop = text.find(" ", stop + 1)
                phrases = (
                    text[start:stop],
                    text[prev_start:stop].strip(),
                    text[start:next_stop],
                )
                hit = {"term": term, "density": density, "contexts": list(set(phrases))}
                rows.append(example | hit)
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _fit_weights_and_threshold(
    examples: pa.Table, densities: pa.Table
) -> tuple[dict[str, float], float]:
    """Fit term weights by coordinate descent, then select the decision threshold.

    Log-odds are the weighted densities minus an offset. Each term's loss is evaluated both jointly
    and in isolation, so a strong predictor is retained even if it only co-occurs with other terms.
    Among overlapping terms, the one that reduces the loss most is selected. Ties prefer words over
    stems, then longer terms.
    """
    densities = densities.sort_by([("term", "ascending"), ("example", "ascending")])
    terms = pc.run_end_encode(densities["term"].combine_chunks())
    rows = np.split(
        np.searchsorted(examples["example"], densities["example"]), terms.run_ends
    )
    values = np.split(densities["density"].to_numpy(), terms.run_ends)
    postings = dict(zip(terms.values.to_pylist(), zip(rows, values)))
    signs = np.where(examples["toxic"], 1, -1)
    scores, weights = np.zeros(len(signs)), Counter()

    def compute_losses(term: str) -> np.ndarray:
        doc_rows, density = postings[term]
        term_scores = np.outer(_WEIGHT_GRID, density)
        other_scores = scores[doc_rows] - weights[term] * density
        log_odds = np.stack(
            [term_scores + other_scores - offset, term_scores - base_offset]
        )
        return (
            np.logaddexp(0, -signs[doc_rows] * log_odds).sum(axis=(0, 2))
            + _WEIGHT_PENALTIES
        )

    def sort_key(term: str) -> tuple:
        baseline_loss, *candidate_losses = compute_losses(term)
        return (
            min(candidate_losses) - baseline_loss,
            term.endswith(STEM_WILDCARD),
            -len(term),
        )

    def find_best_offset() -> float:
        loss = np.logaddexp(0, signs * (_OFFSET_GRID[:, None] - scores)).sum(axis=1)
        return float(_OFFSET_GRID[loss.argmin()])

    offset = base_offset = find_best_offset()
    for _ in range(_PASSES):
        for term in sorted(postings, key=sort_key):
            weight, (doc_rows, density) = (
                float(_WEIGHT_GRID[compute_losses(term).argmin()]),
                postings[term],
            )
            if (
                weights[term]
                or weight
                and not any(_has_stem_overlap(term, other) for other in +weights)
            ):
                scores[doc_rows] += (weight - weights[term]) * density
                weights[term] = weight
        offset = find_best_offset()
    return dict(+weights), (
        _find_best_threshold(scores.round(6), signs) if +weights else Lexicon.threshold
    )


def _find_best_threshold(densities: np.ndarray, signs: np.ndarray) -> float:
    """Return the midpoint between adjacent densities that minimizes misclassifications."""
    levels, level_indices = np.unique(np.append(0, densities), return_inverse=True)
    last_clean_index = np.cumsum(np.bincount(level_indices[1:], signs))[:-1].argmin()
    return float(levels[last_clean_index : last_clean_index + 2].mean())


def _has_stem_overlap(*terms: str) -> bool:
    return any(
        a.endswith(STEM_WILDCARD) and b.startswith(a[:-1])
        for a, b in permutations(terms)
    )


def _find_exception_phrases(hits: DataFrame, max_entries: int) -> tuple[str, ...]:
    clean_phrases = (
        hits.select("example", "toxic", explode("contexts").alias("phrase"))
        .groupBy("phrase")
        .agg(count_distinct("example").alias("holders"), F.max("toxic").alias("toxic"))
        .filter(~col("toxic") & (col("holders") >= _MIN_EXCEPTION_SUPPORT))
        .orderBy(desc("holders"), "phrase")
    )
    return tuple(row.phrase for row in clean_phrases.limit(max_entries).collect())
