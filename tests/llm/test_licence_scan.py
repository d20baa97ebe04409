"""Tests for licence notice detection and SPDX expression parsing, using synthetic text."""

import random
import re

import pytest

from lendlake.llm.licence_expressions import parse_expression
from lendlake.llm.licence_scan import scan_licences
from lendlake.llm.queries import licence_report
from tests.llm.support import write_corpus, make_docs_df
from tests.support import assert_rows, rows_of

BASE_PHRASE_LABELS = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def expected_base_matches(text: str | None) -> tuple:
    lowercase_text = (text or "").encode().lower().decode()
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASE_LABELS.items()
        for start in range(len(tokens))
        if tokens[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return len(tokens), len(matches), *start_bounds, ",".join(labels)


def assert_base_matches(spark, corpus_dir, docs):
    report = licence_report(spark, corpus_dir)
    assert_rows(
        report.drop("labels", "score"),
        [(doc[0], *expected_base_matches(doc[1])) for doc in docs],
    )
    for base_labels, labels, score in rows_of(report, "base_labels", "labels", "score"):
        assert (
            set(base_labels.split(",")) <= {"", *labels.split(",")} and 0 <= score <= 1
        )


def test_base_phrases_match_naive_search(spark, corpus):
    assert_base_matches(spark, *corpus)


def test_handles_adjacent_phrases_and_word_boundaries(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "CC",
        "by",
        "cc_by",
        "-NC",
        "All\nrights, reserved",
        "General Public License",
        "é",
    ]
    fragments += [" "] * 5 + ["SPDX-License-Identifier: "]
    docs = [(n, "".join(rng.choices(fragments, k=25))) for n in range(300)]
    assert_base_matches(spark, write_corpus(spark, tmp_path, docs), docs)


@pytest.mark.parametrize(
    ("expression", "restriction"),
    [
        ("MIT", 0.2),
        ("MIT OR GPL-3.0-or-later", 0.2),
        ("MIT and GPL-2.0+", 0.7),
        ("CC0-1.0 OR MIT AND CC-BY-NC-4.0", 0.0),
        ("(CC0-1.0 OR MIT) AND CC-BY-NC-4.0", 0.9),
        ("ISC AND GPL-2.0 WITH Classpath-exception-2.0 */", 0.5),
        ("MIT. See the file, AND GPL", 0.2),
        ("MIT\nAND GPL-2.0", 0.2),
        ("Mitten-1.0", 0.6),
        pytest.param("(" * 5000 + "MIT" + ")" * 5000, 0.2, id="deep"),
        *(
            (malformed, None)
            for malformed in ("", "MIT OR", "(MIT", "MIT)", "(MIT OR ISC) WITH x")
        ),
    ],
)
def test_parse_expression_returns_expected_restriction(expression, restriction):
    assert parse_expression(expression).restriction == restriction


def test_parse_expression_matches_random_expression_trees():
    rng = random.Random(1)

    def generate_expression(depth: int) -> tuple[str, float, str]:
        if not depth:
            return (
                *rng.choice(
                    [("MIT", 0.2), ("MPL-2.0", 0.5), ("GPL", 0.7), ("0BSD", 0.0)]
                ),
                "",
            )
        operator = rng.choice(["AND", "OR"])
        operands = [generate_expression(rng.randrange(depth)) for _ in "lr"]
        operand_texts = [
            f"({text})" if child_operator == "OR" != operator else text
            for text, _, child_operator in operands
        ]
        restriction = (max if operator == "AND" else min)(
            value for _, value, _ in operands
        )
        return f" {operator} ".join(operand_texts), restriction, operator

    for text, restriction, _ in (generate_expression(6) for _ in range(500)):
        assert parse_expression(text).restriction == restriction


def test_strictest_standalone_match_determines_restriction(spark):
    expected = {
        "Ünder the GNU Lesser General Public License": (["gpl", "lgpl"], 0.5),
        "é // SPDX-License-Identifier: MIT OR CC-BY-NC-4.0": (
            ["cc-by", "cc-by-nc", "mit"],
            0.2,
        ),
        "SPDX-License-Identifier: MIT\nAll rights reserved.": (
            ["mit", "reserved"],
            1.0,
        ),
        "SPDX-License-Identifier: (": ([], 0.6),
        "nothing": ([], 0.0),
    }
    scanned = scan_licences(make_docs_df(spark, enumerate(expected)))
    actual = rows_of(scanned, "text", "labels", "restriction")
    assert {
        text: (labels, restriction) for text, labels, restriction in actual
    } == expected
