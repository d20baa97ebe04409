"""Helpers for building small test corpora. All text here is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lendlake.session import literal_rows
from tests.support import sample_data_path

type Doc = tuple[int | None, str | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row_key",
        "finding",
        "record",
        "Score",
        "locator",
        "_metadata",
        "batch",
        "digest",
        "size",
    ),
    *(
        "line",
        "host",
        "n_words",
        "labels",
        "secrets",
        "chunk",
        "row",
        "part",
        "ids",
        "a.b",
    ),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, num_words: int) -> str:
    """Generate random text that is distinct for each seed, with ten words per line."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices("abcdefgéж", k=rng.randint(3, 8))) for _ in range(num_words)
    )
    return "".join(
        word + (" " if (n + 1) % 10 else "\n") for n, word in enumerate(words)
    )


def edge_case_docs() -> list[Doc]:
    """Return documents with nulls in each column, blank and long texts, and duplicate IDs and rows."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\v\f", "a"),
        (4, "one", "b"),
        (5, "ONE\n", "b"),
        (6, "no break here 📚 İ \x00 \x1c end", "é"),
        *[(7, generate_text("twice", 60), "b")] * 2,
        (8, generate_text("first of 8", 40), None),
        (8, generate_text("second of 8", 40), "a"),
        (None, generate_text("twice", 60), "a"),
        (None, generate_text("nameless", 30), None),
        (-9, generate_text("long", 60_000), "c"),
        (2**40, "la " * 500, ""),
    ]


def make_docs_df(
    spark: SparkSession, docs: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with `CONFLICTING_COLUMNS` added. `source` defaults to `s`."""
    rows = [(*doc, "s")[:3] for doc in docs]
    docs_df = literal_rows(spark, rows, "doc_id long, text string, source string")
    return docs_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    ).repartition(partitions)


def write_corpus(
    spark: SparkSession, corpus_dir: Path, docs: Iterable[Sequence], labels=()
) -> str:
    """Write the `documents` and `labels` tables as Parquet and return the corpus directory."""
    make_docs_df(spark, docs).write.parquet(str(corpus_dir / "documents.parquet"))
    labels_df = literal_rows(spark, labels, "doc_id long, toxic int")
    labels_df.write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


def sample_docs(scale: str) -> list[Doc]:
    table = pq.read_table(f"{sample_data_path(scale)}/documents.parquet")
    return [(row["doc_id"], row["text"], row["source"]) for row in table.to_pylist()]


def id_sort_key(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0
