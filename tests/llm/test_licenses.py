"""Test license detection on synthetic documents with embedded license text."""

import random
import re

import pytest

from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, random_words
from tidegauge.llm import queries
from tidegauge.llm.license_templates import TEMPLATES, LicenseTemplate
from tidegauge.llm.licenses import EDIT_COST, MATCH_SCORE, align, scan_licenses

# License notices in the sample documents, mapped to their license IDs.
SAMPLE_NOTICES = {
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "licensed under the GNU General Public License, version 3": "GPL-3.0",
    "Released under the MIT License": "MIT",
}

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies"""
ISC = f"""{ISC_GRANT}. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE"""

# The closing phrase of each license or its standard header.
CLOSING_PHRASES = {
    "AGPL-3.0": "www.gnu.org/licenses",
    "Apache-2.0": "limitations under the License",
    "BSD-2-Clause": "SUCH DAMAGE",
    "BSD-3-Clause": "SUCH DAMAGE",
    "GPL-2.0": "02110-1301 USA",
    "GPL-3.0": "www.gnu.org/licenses",
    "ISC": "PERFORMANCE OF THIS SOFTWARE",
    "LGPL-3.0": "www.gnu.org/licenses",
    "MIT": "DEALINGS IN THE SOFTWARE",
    "MPL-2.0": "mozilla.org/MPL/2.0",
    "Unlicense": "unlicense.org",
}


def scan(corpus, texts, **options) -> list[list]:
    matches_by_id = dict(
        scan_licenses(corpus(list(enumerate(texts))), **options).collect()
    )
    return [matches_by_id[doc_id] for doc_id in range(len(texts))]


def test_detects_notices_in_sample_documents(spark, sample, sample_texts):
    expected = []
    for doc_id, text in sample_texts(0.1).items():
        expected += [
            (doc_id, name, 1.0, *match.span())
            for notice, name in SAMPLE_NOTICES.items()
            for match in re.finditer(re.escape(notice), text)
        ] or [(doc_id, None, None, None, None)]
    assert_same_rows(
        queries.license_matches(spark, sample(0.1)).drop("exact_spans"), expected
    )


def test_detects_every_template_regardless_of_case_and_formatting(corpus):
    variants = [
        t.text.upper().replace(" ", "\n * ").replace('"', "”") for t in TEMPLATES
    ]
    for template, (match,) in zip(
        TEMPLATES, scan(corpus, [f"Größe 語 {text} fin" for text in variants])
    ):
        assert (match.license, match.coverage, match.start) == (template.license, 1, 8)


def test_coverage_and_spans_use_full_license_text(corpus):
    texts = [ISC, ISC[: ISC.index(". IN NO EVENT")], ISC_GRANT]
    word_counts = [len(re.findall(r"\w+", text)) for text in texts]
    for text, count, (match,) in zip(texts, word_counts, scan(corpus, texts)):
        assert match[:4] == ("ISC", count / word_counts[0], 0, len(text))


def test_long_license_matches_end_at_closing_phrase(corpus):
    texts = [
        max((t.text for t in TEMPLATES if t.license == name), key=len)
        for name in CLOSING_PHRASES
    ]
    for closing_phrase, text, (match,) in zip(
        CLOSING_PHRASES.values(), texts, scan(corpus, texts)
    ):
        assert " ".join(text[: match.end].split()).endswith(closing_phrase)


def test_detects_license_opening_followed_by_full_license(corpus):
    long_templates = [template for template in TEMPLATES if template.opening]
    pairs = [
        (truncated, full) for truncated in long_templates for full in long_templates
    ]
    results = scan(
        corpus, [f"{truncated.opening}\n{full.text}" for truncated, full in pairs]
    )
    for (truncated, full), matches in zip(pairs, results):
        assert [(m.license, m.coverage == 1) for m in matches] == [
            (truncated.license, False),
            (full.license, True),
        ]


def test_rejects_opening_that_is_not_template_prefix(corpus):
    with pytest.raises(ValueError, match="not the start"):
        scan_licenses(corpus([]), [LicenseTemplate("ISC", ISC_GRANT, opening=ISC)])


def test_edited_license_has_partial_coverage_and_spans(corpus):
    words = random_words(0, 40)
    segments = [words[:10], words[11:20], words[20:30], words[33:]]
    text = "intro {} changed {} two more {} {} outro".format(*map(" ".join, segments))
    templates = [LicenseTemplate("own", " ".join(words))]
    (match,), truncated_matches = scan(
        corpus, [text, " ".join(words[:25])], templates=templates
    )
    assert match.coverage == 36 / 40 and truncated_matches == []
    assert [text[start:end].split() for start, end in match.spans] == segments
    assert (match.start, match.end) == (len("intro "), len(text) - len(" outro"))


def test_ignores_near_misses_and_detects_repeated_notices(corpus):
    near_misses = [
        "Released under the Acme License.",
        "Licensed under CC BY-NC 3.0",
        "all rights",
    ]
    *near_miss_results, repeated_matches = scan(
        corpus, [*near_misses, "All rights reserved. " * 50]
    )
    assert near_miss_results == [[]] * 3 and [
        match.start for match in repeated_matches
    ] == list(range(0, 1050, 21))


def test_detects_each_occurrence_of_license_with_repeated_phrases(corpus):
    bsd_template = next(
        template for template in TEMPLATES if template.license == "BSD-2-Clause"
    )
    (matches,) = scan(corpus, [f"{bsd_template.text}\n" * 3])
    assert [(match.license, match.coverage) for match in matches] == [
        ("BSD-2-Clause", 1)
    ] * 3


def test_handles_edge_cases_and_notice_at_end_of_long_text(corpus):
    rows = [
        *EDGE_CASE_ROWS,
        (7, f"{EDGE_CASE_ROWS[-1][1]} Released under the MIT License"),
    ]
    actual = scan_licenses(corpus(rows)).selectExpr("doc_id", "size(matches)")
    assert_same_rows(actual, [(doc_id, int(doc_id == 7)) for doc_id, _ in rows])
    assert scan_licenses(corpus([])).collect() == []


def test_rejects_template_too_short_to_fingerprint(corpus):
    with pytest.raises(ValueError, match="letters long"):
        scan_licenses(corpus([]), [LicenseTemplate("short", "MIT License")])


@pytest.mark.parametrize("seed", range(5))
def test_wide_band_alignment_matches_full_smith_waterman(seed):
    rng = random.Random(seed)
    template = rng.choices("abcd", k=15)
    text = rng.choices("abcd", k=40)
    scores = [[0] * 41 for _ in range(16)]
    for i, template_word in enumerate(template):
        for j, text_word in enumerate(text):
            diagonal_score = scores[i][j] + (
                MATCH_SCORE if template_word == text_word else -EDIT_COST
            )
            scores[i + 1][j + 1] = max(
                0, diagonal_score, max(scores[i][j + 1], scores[i + 1][j]) - EDIT_COST
            )
    score, pairs = align(template, text, range(-15, 40))
    num_edits = sum(max(k - i, m - j) - 1 for (i, j), (k, m) in zip(pairs, pairs[1:]))
    assert (
        score
        == max(map(max, scores))
        == MATCH_SCORE * len(pairs) - EDIT_COST * num_edits
    )
    assert all(abs(j - i - 9) <= 1 for i, j in align(template, text, range(8, 11))[1])
