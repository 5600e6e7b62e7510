"""Score full documents with a context-mixing language model and a unigram baseline.

Word and high-order context counts grow with the corpus, so they stay sharded. Windows are
partitioned by their last three context bytes, which co-locates all their counts from order 3 up.
Each shard combines these with the low-order counts and mixer weights to compute window costs.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log10

from pendopo.llm import bit_mixer
from pendopo.llm.arrays import hash_strings, row_sums
from pendopo.llm.bit_mixer import (
    ORDERS,
    Counts,
    FixedTable,
    OnlineLearner,
    Model,
    WindowIndex,
)
from pendopo.llm.counting import BLOCK_BYTES, apply_with_counts
from pendopo.llm.texts import Words, select_ids_and_texts, slice_batches, sanitize_text
from pendopo.sources.scratch import materialize

# Once a learner holds this many n-grams, its task flushes it and starts a new one.
_GRAMS_PER_LEARNER = 1 << 22
_SMOOTHING = 0.5
# These bits are all zero in window keys; word keys always have at least one of them set.
_WORD_KEY_MASK = 0xFF_0000_00FF
_THREE_BYTE_MASK = (1 << 24) - 1
# Spreads three-byte contexts across shards. The multiplier is odd, so the hash is invertible.
_HASH_MULTIPLIER = 0x9E3779
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 24)


def fit_context_mixer(
    documents: DataFrame, slots: int | None = None, orders: Sequence[int] = ORDERS
) -> Model:
    """Train a context-mixing model on the full, ASCII-lowercased `text` of every document.

    Each task trains online on its own partition. Counts are then summed, and weights are averaged
    in proportion to the bytes each learner saw. The counts are exact; the weights vary slightly
    with the partitioning. Null text is treated as empty, and with no rows every bit has
    probability 0.5.

    Counts for `orders` are collected to the driver, at 16 bytes per distinct n-gram. For high
    orders that only suits a small corpus; `score_documents` keeps those sharded. With `slots`, all
    orders share a fixed table of 8 bytes per slot instead, where collisions add error as it fills.
    """
    totals = (
        documents.select(sanitize_text().alias("text"))
        .mapInArrow(
            partial(_train_partition, slots=slots, orders=orders),
            "key long, amount double",
        )
        .groupBy("key")
        .agg(F.sum("amount").alias("amount"))
        .toArrow()
        .sort_by("key")
    )
    keys = totals["key"].to_numpy()
    amounts = totals["amount"].to_numpy()
    if slots:
        counts = FixedTable.of_size(slots)
        counts.slots.put(keys[keys >= 0], amounts[keys >= 0])
    else:
        counts = Counts.of(
            keys[keys >= 0].astype(np.uint64), amounts[keys >= 0].astype(np.int64)
        )
    weighted_params = amounts[keys < 0]
    parameters = (
        weighted_params[1:] / weighted_params[0]
        if len(weighted_params)
        else bit_mixer.initial_parameters()
    )
    return Model(counts, parameters.astype(np.float32))


def score_documents(
    documents: DataFrame,
    held_out: Column,
    slots: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every row of `documents` (`doc_id`, `text`), training on those not `held_out`.

    `score` is the log10 probability of the text plus EOS under the context-mixing model, and
    `bits_per_byte` is its cost per byte, counting EOS as one byte. `base_score` is the log10
    probability under a unigram model of all training words, with add-0.5 smoothing. Its tokens are
    the words plus EOS: `n_tokens` counts those in the text, `n_known` those also seen in training,
    and `train_tokens` the training set total.

    Context counts are exact at any cardinality, unless `slots` selects a fixed-size table.

    Null text is treated as empty and contains only EOS. A null `held_out` is treated as false, and
    null ids are kept. Duplicate rows are kept in both training and output. Long texts are not
    truncated, other columns are ignored, and empty input yields empty output.
    """
    texts_df = select_ids_and_texts(
        documents, coalesce(held_out, lit(False)).alias("held_out")
    )
    model = fit_context_mixer(
        texts_df.filter(~col("held_out")), slots, bit_mixer.SHORT_ORDERS
    )
    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double,"
        " vocabulary_share double, bits double, symbols long"
    )
    lookup_fn = partial(_counts_and_costs, model=model)
    scored_df = apply_with_counts(
        texts_df,
        _count_words_and_windows,
        _score_block,
        schema,
        block_bytes,
        reply=lookup_fn,
    )
    scored_df = materialize(scored_df)

    train_df = scored_df.filter(~col("held_out"))
    train_tokens, vocab_size = train_df.agg(
        F.sum("n_tokens"), F.sum("vocabulary_share")
    ).first()
    smoothed_total = (train_tokens or 0) + _SMOOTHING * (round(vocab_size or 0) + 1)
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(train_tokens or 0).cast("long").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log10(lit(smoothed_total))).alias(
            "base_score"
        ),
        (-col("bits") * log10(lit(2))).alias("score"),
        (col("bits") / col("symbols")).alias("bits_per_byte"),
    )


def _train_partition(
    batches: Iterator[pa.RecordBatch], slots: int | None, orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    empty_counts = FixedTable.of_size(slots) if slots else Counts()
    learner = OnlineLearner(empty_counts)
    for batch in slice_batches(batches, BLOCK_BYTES):
        learner.learn(pc.ascii_lower(batch["text"]))
        if not slots and len(learner.counts.grams) >= _GRAMS_PER_LEARNER:
            yield _serialize_learner(learner, orders)
            learner = OnlineLearner(empty_counts)
    if learner.seen:
        yield _serialize_learner(learner, orders)


def _serialize_learner(learner: OnlineLearner, orders: Sequence[int]) -> pa.RecordBatch:
    """Serialize bytes seen and byte-weighted parameters under negative keys, followed by counts."""
    weighted_params = learner.seen * np.append(1.0, learner.parameters)
    if isinstance(learner.counts, FixedTable):
        count_keys = np.flatnonzero(learner.counts.slots)
        counts = learner.counts.slots.take(count_keys)
    else:
        count_keys, counts = learner.counts.entries(orders)
    keys = np.append(np.arange(-len(weighted_params), 0), count_keys.astype(np.int64))
    return pa.record_batch({"key": keys, "amount": np.append(weighted_params, counts)})


def _encode_window_keys(windows: np.ndarray) -> np.ndarray:
    """Hash the last three context bytes into a key's high half; pack the rest into the low half."""
    suffix_hash = (windows >> 16) * _HASH_MULTIPLIER & _THREE_BYTE_MASK
    return suffix_hash << 40 | (windows & 0xFFFF) << 16 | windows >> 40 << 8


def _decode_window_keys(keys: np.ndarray) -> np.ndarray:
    context_suffix = (keys >> 40) * _HASH_MULTIPLIER_INVERSE & _THREE_BYTE_MASK
    return (keys >> 8 & 0xFF) << 40 | context_suffix << 16 | keys >> 16 & 0xFFFF


def _counts_and_costs(keys: np.ndarray, counts: np.ndarray, model: Model) -> np.ndarray:
    """Return counts for word keys, and float32 costs reinterpreted as uint32 for window keys."""
    is_window = keys & _WORD_KEY_MASK == 0
    windows = _decode_window_keys(keys[is_window])
    if isinstance(model.counts, Counts):
        shard_counts = model.counts.plus(
            windows, counts[is_window], bit_mixer.LONG_ORDERS
        )
        model = model._replace(counts=shard_counts)
    results = counts.copy()
    results[is_window] = model.window_bits(windows).view(np.uint32)
    return results


def _tokenize_block(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct token hashes, each token's index into them, and document offsets.

    EOS is represented by the empty string, which cannot occur as a word.
    """
    words = Words.of(pc.ascii_lower(block["text"]))
    vocab_with_eos = pa.concat_arrays(
        [words.vocabulary, pa.array([""], words.vocabulary.type)]
    )
    hashes = hash_strings(vocab_with_eos)
    keys, key_idx = np.unique(
        hashes | (hashes & _WORD_KEY_MASK == 0), return_inverse=True
    )
    codes = np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
    return keys, key_idx[codes], words.bounds + np.arange(len(words.bounds))


def _count_words_and_windows(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    word_keys, key_idx, doc_offsets = _tokenize_block(block)
    is_train = ~block["held_out"].to_numpy(zero_copy_only=False)
    counts = np.bincount(
        key_idx[is_train.repeat(np.diff(doc_offsets))], minlength=len(word_keys)
    )
    windows = WindowIndex(pc.ascii_lower(block["text"]))
    keys = np.append(word_keys, _encode_window_keys(windows.distinct))
    sort_idx = np.argsort(keys)
    return keys[sort_idx], np.append(counts, windows.repeats(is_train))[sort_idx]


def _score_block(block: pa.RecordBatch, answers: np.ndarray) -> pa.Table:
    """Compute per-document statistics from the word counts and window costs in `answers`.

    Each token adds 1 / count to `vocabulary_share`, so training rows sum to the vocabulary size.
    """
    word_keys, key_idx, doc_offsets = _tokenize_block(block)
    windows = WindowIndex(pc.ascii_lower(block["text"]))
    unsorted_results = np.empty_like(answers)
    unsorted_results[
        np.argsort(np.append(word_keys, _encode_window_keys(windows.distinct)))
    ] = answers
    counts, costs = np.split(unsorted_results, [len(word_keys)])
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "n_tokens": np.diff(doc_offsets),
            "n_known": row_sums((counts > 0)[key_idx], doc_offsets, np.int64),
            "log_counts": row_sums(np.log10(counts + _SMOOTHING)[key_idx], doc_offsets),
            "vocabulary_share": row_sums(
                (1 / np.maximum(counts, 1))[key_idx], doc_offsets
            ),
            "bits": windows.sums(costs.astype(np.uint32).view(np.float32)),
            "symbols": pc.add(pc.binary_length(block["text"]).cast(pa.int64()), 1),
        }
    )
