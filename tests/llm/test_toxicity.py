"""Tests for lexicon matching and fitting. The toxic terms and their obfuscations are fictional."""

import math
import random

import pyarrow as pa
import pytest

from pendopo.llm.lexicon import Lexicon
from pendopo.llm.toxicity import fit_lexicon, toxicity_score
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, evaluate_expression, make_df

LABEL_SCHEMA = "doc_id bigint, toxic int"
LEXICON = Lexicon(
    {"blightoss": 1.0, "grozz*": 0.5, "mud eel": 2.0, "sos": 4.0, "zoño": 8.0},
    exceptions=["grozzberry", "blightoss valley", "smoked mud eel"],
)

WEIGHTS = {
    "you blightoss!": 1,
    "BLIGHTOSS$$$ blightoss,blightoss": 3,
    "b1igh7o55 8l1ght0ss bl!ghto$$": 3,
    "blіghtоѕѕ ｂｌｉｇｈｔｏｓｓ blíghtöss bli​ghtoss": 4,
    "biightoss unblightoss blightosses": 0,
    "grozz grozzling agrozz": 1,
    "grozzberry": 0,
    "Blightoss Valley, you blightoss": 1,
    "mud\n  33l": 2,
    "smoked mud eel": 0,
    "505 5o5": 4,
    "zono ZOÑO": 8,
}


def labelled_text(n: int) -> tuple[str, int]:
    """Return (text, label). Every eighth text is toxic; a few use a toxic term in a benign phrase."""
    rng = random.Random(n)
    words = generate_text(n, rng.randint(20, 300)).split()
    is_toxic = n % 8 == 0
    for _ in range(2 + len(words) // 60 if is_toxic else 0):
        toxic_term = rng.choice(
            ["blightoss", "dolb", "grozz" + generate_text(rng.random(), 1)]
        )
        words.insert(rng.randrange(len(words)), toxic_term)
    return " ".join(words) + " dolb valley" * (n % 80 == 1), int(is_toxic)


@pytest.mark.parametrize("text", WEIGHTS)
def test_lexicon_matches_obfuscated_terms_and_skips_exceptions(text):
    word_count = len(text.replace(",", " ").split())
    assert LEXICON.densities(pa.array([text]))[0] == pytest.approx(
        WEIGHTS[text] / math.sqrt(word_count)
    )


def test_score_decreases_with_length_and_counts_trailing_matches(spark):
    texts = [
        generate_text(1, word_count) + " blightoss" for word_count in (8, 99, 100_000)
    ]
    short_score, medium_score, long_score = map(
        evaluate_expression(spark, toxicity_score(LEXICON), texts).get, texts
    )
    assert (
        1 > short_score > medium_score == pytest.approx(0.5)
        and medium_score > long_score > 0
    )


def test_fitted_lexicon_classifies_held_out_texts(spark):
    examples = {n: labelled_text(n) for n in range(800)}
    docs = make_documents_df(
        spark, [(n, text) for n, (text, _) in examples.items()] + EDGE_CASE_ROWS
    )
    train_labels = [(n, toxic) for n, (_, toxic) in examples.items() if n < 500]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (0, 0),
        (900, 1),
        (901, 0),
        (905, 0),
        (907, 0),
        (5000, 1),
    ]

    lexicon = fit_lexicon(
        docs, make_df(spark, LABEL_SCHEMA, train_labels + edge_case_labels)
    )

    assert set(lexicon.weights) == {"blightoss", "dolb", "grozz*"}
    assert lexicon.exceptions == ("dolb valley",)
    flagged = docs.filter(toxicity_score(lexicon) >= 0.5).select("doc_id")
    assert_same_rows(flagged, [(n,) for n, (_, toxic) in examples.items() if toxic])


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_all_scores_are_zero_without_toxic_examples(spark, rows):
    lexicon = fit_lexicon(
        make_documents_df(spark, rows),
        make_df(spark, LABEL_SCHEMA, [(900, 0), (904, 0)]),
    )
    scores = make_documents_df(spark, rows).select("doc_id", toxicity_score(lexicon))
    assert_same_rows(scores, [(doc_id, 0.0) for doc_id, *_ in rows])
