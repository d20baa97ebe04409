"""End-to-end tests of the corpus pipeline, with each stage's output feeding the next."""

from collections import Counter

import corpus_pipeline
from lendlake.llm.corpus import read_table
from lendlake.sources.scratch import materialize
from tests.llm.support import write_corpus, edge_case_docs, generate_text
from tests.support import rows_of


def test_each_stage_filters_expected_documents(spark, tmp_path):
    # "Grumblat" is a made-up placeholder for a toxic word.
    clean = [(n, generate_text(n, 80), "ab"[n % 2]) for n in range(100, 200)]
    toxic = [(n, f"{generate_text(n, 80)} grumblat", "a") for n in range(200, 240)]
    duplicates = [
        (300, generate_text(100, 80).strip(), "b"),
        (301, generate_text(101, 80) + " and more", "a"),
    ]
    labels = [(n, int(n >= 200)) for n in range(100, 230)]
    folder = write_corpus(
        spark, tmp_path, [*clean, *toxic, *duplicates, *edge_case_docs()], labels
    )

    docs_df = read_table(spark, folder, "documents")
    id_counts = [Counter(n for (n,) in rows_of(docs_df, "doc_id"))]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, folder))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        id_counts.append(Counter(n for (n,) in rows_of(docs_df, "doc_id")))
    original, non_toxic, exact_deduped, fuzzy_deduped, mixed = id_counts
    assert original - non_toxic == Counter(range(200, 240))
    assert non_toxic - exact_deduped == Counter([300, 1, 2, 7, None])
    assert exact_deduped - fuzzy_deduped == Counter([301, 5])
    assert set(mixed) < set(fuzzy_deduped) and mixed[101] == 3

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert (
        Counter(n for (n,) in rows_of(pieces_df.filter("start = 0"), "doc_id")) == mixed
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert pieces_df.isEmpty() and "sequence_id" in pieces_df.columns
