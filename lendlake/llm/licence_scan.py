"""Detect licence notices and SPDX identifier tags in documents.

A single Aho-Corasick automaton matches all phrases and tags in one pass over a text's words, so the
cost does not depend on the number of phrases. The scan is row-wise and requires no shuffle.
"""

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_union,
    arrow_udf,
    coalesce,
    col,
    concat,
    create_map,
    flatten,
    lit,
    sort_array,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lendlake.llm.corpus import text_or_empty, with_fields
from lendlake.llm.licence_expressions import RESTRICTION, UNKNOWN, parse_expression

# Common notice phrases mapped to their licence family.
NOTICES = {
    "all rights reserved": "reserved",
    "proprietary and confidential": "proprietary",
    "general public license": "gpl",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "open database license": "odbl",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "attribution noncommercial": "cc-by-nc",
    "attribution noderivatives": "cc-by-nd",
    "attribution sharealike": "cc-by-sa",
    "cc0": "cc0",
    "released into the public domain": "public-domain",
}

_TAG = "spdx license identifier"
_TAG_SEPARATOR = re.compile(r"""["']?[ \t]*[:=]?[ \t]*["']?""")

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALISATION_TABLE = bytes(
    code if _WORD.match(chr(code)) else 0x20 for code in range(256)
).lower()

_FINDINGS_SCHEMA = """
    n_words long,
    notices array<struct<word: long, phrase: string, label: string, subsumed: boolean>>,
    tags array<struct<word: long, expression: string, labels: array<string>, restriction: double>>
"""


def scan_licences(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Add `n_words`, `notices`, `tags`, `labels` and `restriction` to every row.

    A notice is a match of a phrase's consecutive words, ignoring ASCII case and punctuation;
    `word` is the zero-based index of its first word. It is `subsumed` if it is part of a longer
    phrase or of a tag's expression. A tag is `SPDX-License-Identifier` followed by an expression;
    its `restriction` is null if the expression is malformed.

    `labels` holds the sorted licence families of all findings. `restriction` is the maximum over
    tags and non-subsumed notices, with malformed tags and unknown families scored as 0.6. A text
    with no findings, such as an empty one, gets empty arrays and 0. Rows are scanned independently.
    """
    schema = StructType.fromDDL(_FINDINGS_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_automaton(notices)
        for texts in batches:
            yield pa.array(
                [_scan_text(automaton, text.as_py()) for text in texts], arrow_type
            )

    restriction_map = create_map(
        *(lit(part) for item in RESTRICTION.items() for part in item)
    )

    def score_notice(notice: Column) -> Column:
        return when(notice["subsumed"], 0.0).otherwise(restriction_map[notice["label"]])

    scores = concat(transform("notices", score_notice), col("tags.restriction"))
    max_score = array_max(
        transform(scores, lambda score: coalesce(score, lit(UNKNOWN)))
    )
    labels = array_union(col("notices.label"), flatten("tags.labels"))
    return with_fields(docs, scan(text_or_empty())).withColumns(
        {"labels": sort_array(labels), "restriction": zeroifnull(max_score)}
    )


def _normalise_text(text: str) -> str:
    """Return the lowercased words, separated and padded by single spaces, one character per byte."""
    return b" ".join(
        [b"", *text.encode().translate(_NORMALISATION_TABLE).split(), b""]
    ).decode("latin-1")


def _build_automaton(notices: Mapping[str, str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in {**notices, _TAG: None}.items():
        normalised = _normalise_text(phrase)
        automaton.add_word(normalised, (normalised.count(" ") - 1, phrase, label))
    automaton.make_automaton()
    return automaton


def _scan_text(automaton: ahocorasick.Automaton, text: str) -> tuple[int, list, list]:
    normalised = _normalise_text(text)
    matches, word_count, prev_end = [], 0, 0
    for end, (length, phrase, label) in automaton.iter(normalised):
        word_count += normalised.count(" ", prev_end, end)
        prev_end = end
        matches.append((word_count - length, word_count, phrase, label))

    notices = []
    tags = []
    word_end_offsets = []
    max_end_word = 0
    for start_word, end_word, phrase, label in sorted(
        matches, key=lambda m: (m[0], -m[1])
    ):
        if label is not None:
            notices.append((start_word, phrase, label, end_word <= max_end_word))
        else:
            word_end_offsets = word_end_offsets or [
                word.end() for word in _WORD.finditer(text)
            ]
            start = _TAG_SEPARATOR.match(text, word_end_offsets[end_word - 1]).end()
            end, families, restriction = parse_expression(text, start)
            tags.append((start_word, text[start:end], families, restriction))
            if restriction is not None:
                end_word += len(_WORD.findall(text, start, end))
        max_end_word = max(max_end_word, end_word)
    return normalised.count(" ") - 1, notices, tags
