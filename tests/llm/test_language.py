"""Tests for language identification against a reference implementation and on held-out texts."""

import math
import re
from collections import Counter

import pytest

from pendopo.llm.language import fit_language_model, identify_language
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import evaluate_expression

TRAINING_TEXTS = {
    "ka": "kita mura kita sunu tora",
    "zo": "zorvel drogho ost ost tora tora",
}


def features(word: str, n: int) -> list[str]:
    padded = f" {word} " if n > 1 else word
    return [padded[i : i + n] for i in range(len(padded) - n + 1)] if n else [word]


def word_score(word: str, lang: str) -> float:
    for n in (0, 5, 4, 3, 2, 1):
        counts = {
            label: Counter(
                feature for token in text.split() for feature in features(token, n)
            )
            for label, text in TRAINING_TEXTS.items()
        }
        if known_features := [
            f
            for f in features(word, n)
            if any(f in lang_counts for lang_counts in counts.values())
        ]:
            probabilities = [
                counts[lang][feature] / counts[lang].total() or 1e-8
                for feature in known_features
            ]
            return sum(map(math.log, probabilities)) / len(known_features)
    return 0


def test_scores_known_words_directly_and_backs_off_to_ngrams(spark):
    model = fit_language_model(
        make_documents_df(spark, [(1, t, lang) for lang, t in TRAINING_TEXTS.items()])
    )
    texts = [
        "Tora!",
        "kita ost",
        "zorvelu",
        "toram",
        "qqitqq",
        "qqoqq",
        "qqq tora",
        "mura, DRO 7",
    ]
    for text, prediction in evaluate_expression(
        spark, identify_language(model), texts
    ).items():
        words = re.findall("[a-z]+", text.lower())
        scores = {
            lang: math.exp(
                sum(word_score(word, lang) for word in words) / math.sqrt(len(words))
            )
            for lang in TRAINING_TEXTS
        }
        best_lang = max(scores, key=scores.get)
        assert prediction == (
            best_lang,
            pytest.approx(scores[best_lang] / sum(scores.values()), rel=1e-5),
        )


def test_learns_rare_language_from_bounded_sample_of_imbalanced_corpus(spark):
    rows = [(n, generate_text(n, 40), "ka") for n in range(500)]
    rows += [(n, generate_text(n, 40, "zo"), "zo") for n in range(5)]
    model = fit_language_model(
        make_documents_df(spark, rows + EDGE_CASE_ROWS),
        sample_rows=20,
        max_entries=1500,
    )
    assert len(model.entry_gains) == 1500

    held_out = {
        generate_text(1000 + n, 4, lang): lang
        for n in range(100)
        for lang in ("ka", "zo")
    }
    predictions = evaluate_expression(spark, identify_language(model), held_out)
    assert {text: result.lang_pred for text, result in predictions.items()} == held_out


@pytest.mark.parametrize("texts", [20, 200])
def test_duplicate_texts_do_not_shrink_training_sample(spark, texts):
    rows = [(n, generate_text(n, 10), "ka") for n in range(texts)]
    baseline_model = fit_language_model(make_documents_df(spark, rows), sample_rows=20)
    model_with_duplicates = fit_language_model(
        make_documents_df(spark, rows + rows[:1] * 2000), sample_rows=20
    )
    assert model_with_duplicates.features.tolist() == baseline_model.features.tolist()
    assert (
        model_with_duplicates.entry_gains.tolist()
        == baseline_model.entry_gains.tolist()
    )


def test_only_texts_without_letters_are_undetermined(spark):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    predictions = documents_df.select(
        "doc_id", identify_language(fit_language_model(documents_df))
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert {doc_id for doc_id, result in predictions if result == ("und", 0)} == {
        900,
        901,
        902,
        903,
    }
    assert all(
        0.5 <= result.score <= 1
        for _, result in predictions
        if result.lang_pred != "und"
    )


def test_breaks_ties_by_language_name(spark):
    model = fit_language_model(
        make_documents_df(spark, [(1, "same", "zo"), (2, "same", "ka")])
    )
    predictions = evaluate_expression(spark, identify_language(model), ["same", "漢字"])
    assert set(predictions.values()) == {("ka", 0.5)}


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_df = make_documents_df(spark, [])
    prediction_col = identify_language(fit_language_model(empty_df))
    assert evaluate_expression(spark, prediction_col, ["kita"]) == {"kita": ("und", 0)}
    assert empty_df.select(prediction_col).isEmpty()
