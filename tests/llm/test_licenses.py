"""Tests for licence scanning on synthetic texts with embedded notices, plus brute-force checks of its helpers."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pendopo.llm.license_texts import TEMPLATES
from pendopo.llm.licenses import align_in_band, scan_licenses, winnow
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, executed_plan

MIT = TEMPLATES["MIT"][0].strip(".\n")
WORDS = st.lists(st.integers(0, 3), min_size=1, max_size=12)


def collect_license_matches(spark, *texts: str, **options) -> list[tuple]:
    matches_df = scan_licenses(
        make_documents_df(spark, enumerate(texts)), **options
    ).dropna()
    return [
        (row.doc_id, row.license, row.coverage, texts[row.doc_id][row.start : row.end])
        for row in matches_df.orderBy("doc_id", "start").collect()
    ]


def test_each_template_matches_only_its_own_license_with_full_coverage(spark):
    notices = [
        (name, text.strip("./\n"))
        for name, texts in TEMPLATES.items()
        for text in texts
    ]
    texts = [
        f"😀 İ {generate_text(1, 50)} {text}. {generate_text(2, 50)}"
        for _, text in notices
    ]
    assert collect_license_matches(spark, *texts) == [
        (n, name, 1, text) for n, (name, text) in enumerate(notices)
    ]


def test_full_license_span_includes_last_word(spark):
    endings = {
        "MIT": "OTHER DEALINGS IN THE SOFTWARE",
        "ISC": "PERFORMANCE OF THIS SOFTWARE",
        "BSD-2-Clause": "POSSIBILITY OF SUCH DAMAGE",
        "BSD-3-Clause": "POSSIBILITY OF SUCH DAMAGE",
        "Unlicense": "unlicense.org",
    }
    full_texts = [" ".join(max(TEMPLATES[name], key=len).split()) for name in endings]
    matches = collect_license_matches(
        spark,
        *[
            f"{generate_text(1, 50)} {text} {generate_text(2, 50)}"
            for text in full_texts
        ],
    )
    assert [(name, coverage) for _, name, coverage, _ in matches] == [
        (name, 1) for name in endings
    ]
    assert all(span.endswith(endings[name]) for _, name, _, span in matches)


def test_changed_word_in_disclaimer_lowers_coverage(spark):
    # BAKER is a deliberate substitution; the original licence says AUTHOR.
    text = f"""{TEMPLATES["ISC"][0].strip()}
    THE SOFTWARE IS PROVIDED "AS IS" AND THE BAKER DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
    SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
    AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
    WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
    NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
    PERFORMANCE OF THIS SOFTWARE"""
    num_words = len(text.replace("/", " ").split())
    assert collect_license_matches(spark, text) == [
        (0, "ISC", (num_words - 1) / num_words, text)
    ]


def test_edited_license_in_code_comment_matches_with_partial_coverage(spark):
    edited = MIT.replace("free of charge", "gratis").replace(
        "any person", "any kind, good person"
    )
    commented = edited.upper().replace("\n", "\n * ")
    (license_match,) = collect_license_matches(spark, f"/* {commented} */")
    num_words = len(MIT.replace("/", " ").split())
    assert license_match == (0, "MIT", (num_words - 3) / num_words, commented)


def test_partial_license_matches_only_when_min_coverage_is_met(spark):
    excerpt = " ".join(MIT.split()[:45])
    assert collect_license_matches(spark, excerpt) == []
    assert collect_license_matches(spark, excerpt, min_coverage=0.4)[0][
        2
    ] == pytest.approx(0.5, abs=0.05)


def test_reports_every_occurrence_at_end_of_long_text(spark):
    matches = collect_license_matches(
        spark, generate_text(3, 200_000) + " All rights reserved." * 3
    )
    assert [text for *_, text in matches] == ["All rights reserved"] * 3


def test_breaks_ties_between_identical_templates_by_name(spark):
    templates = {"b": ["one two three"], "a": ["one two three"]}
    matches = collect_license_matches(spark, "One, two, three!", templates=templates)
    assert matches == [(0, "a", 1, "One, two, three")]


def test_edge_case_rows_produce_null_matches_and_empty_input_produces_no_rows(spark):
    result_df = scan_licenses(make_documents_df(spark, EDGE_CASE_ROWS))
    assert_same_rows(
        result_df, [(doc_id, *[None] * 5) for doc_id, *_ in EDGE_CASE_ROWS]
    )
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_scan_does_not_shuffle(spark):
    documents_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    assert "Exchange" not in executed_plan(scan_licenses(documents_df))


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="too few words"):
        scan_licenses(make_documents_df(spark, []), {"short": ["two words"]})


@given(WORDS, st.integers(1, 5))
def test_winnowing_selects_rightmost_minimum_hash_per_window(hashes, window_size):
    starts = range(max(len(hashes) - window_size, 0) + 1)
    windows = [range(start, min(start + window_size, len(hashes))) for start in starts]
    expected = {min(reversed(indices), key=hashes.__getitem__) for indices in windows}
    assert set(winnow(np.array(hashes), window_size)) == expected


@given(WORDS, WORDS)
def test_wide_band_alignment_matches_full_smith_waterman_score(template, words):
    scores = np.zeros((len(template) + 1, len(words) + 1), int)
    for i, j in np.ndindex(len(template), len(words)):
        diagonal_score = scores[i, j] + (2 if template[i] == words[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    assert (
        align_in_band(np.array(template), np.array(words), 0, 12).score == scores.max()
    )
