"""Tests that exact deduplication is independent of batching, restarts and the hash function."""

import random
from collections import defaultdict
from hashlib import sha256

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from lendlake.llm.exact_dedup import drop_exact_duplicates, stream_exact_duplicates
from lendlake.llm.queries import exact_copy_groups
from lendlake.statements import get_job_statement
from tests.llm.support import make_docs_df, id_sort_key, edge_case_docs, split_words
from tests.support import assert_rows, rows_of


def expected_dedup_rows(docs) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in sorted(
        docs, key=lambda doc: (-len(doc[1] or ""), id_sort_key(doc[0]))
    ):
        groups["".join(split_words(text))].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


def test_duplicate_groups_match_python_and_duckdb_references(spark, corpus):
    corpus_dir, docs = corpus
    groups = exact_copy_groups(spark, corpus_dir)
    assert_rows(groups, expected_dedup_rows(docs))
    connection = duckdb.connect()
    connection.register(
        "documents", make_docs_df(spark, docs).select("doc_id", "text").toArrow()
    )
    assert_rows(
        groups, connection.execute(get_job_statement(exact_copy_groups)).fetchall()
    )


def test_hash_collisions_do_not_merge_groups_across_batches_and_restarts(
    spark, tmp_path, output, stop_before_release
):
    rng = random.Random(0)
    input_dir = str(tmp_path / "new é+ files")
    docs = [(n, "".join(rng.choices("ab \n", k=rng.randint(0, 6)))) for n in range(150)]
    rng.shuffle(docs)

    def run_stream():
        return stream_exact_duplicates(
            spark, input_dir, output, digest=length, files_per_batch=1
        )

    make_docs_df(spark, docs[:100], partitions=2).write.parquet(input_dir)
    stop_before_release(2)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_stream()
    first_ids = set(rows_of(run_stream(), "doc_id", "first_id"))
    make_docs_df(spark, docs[100:], partitions=1).write.parquet(
        input_dir, mode="append"
    )
    actual = run_stream()
    assert_rows(
        actual.select(actual.columns[:4]),
        [row[:4] for row in expected_dedup_rows(docs)],
    )
    assert len(first_ids) == 100 and first_ids < set(
        rows_of(actual, "doc_id", "first_id")
    )
    assert list((tmp_path / "output").glob("_progress/copies/state/0/*/*.zip"))


def test_drop_exact_duplicates_keeps_one_row_per_text(spark):
    docs = make_docs_df(spark, edge_case_docs())
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [doc_id for (doc_id,) in rows_of(deduplicated, "doc_id")] == [
        None,
        -9,
        3,
        4,
        5,
        6,
        7,
        8,
        8,
        2**40,
    ]
