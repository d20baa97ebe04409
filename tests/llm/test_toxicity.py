"""The toxicity classifier is accurate on held-out rows and does not train on their labels."""

import zlib

import numpy as np
import pandas as pd

from lendlake.llm.corpus import read_table
from lendlake.llm.ftrl import Ftrl
from lendlake.llm.queries import toxicity_scores
from lendlake.llm.toxicity import train_toxicity
from lendlake.session import literal_rows
from tests.llm.support import write_corpus, make_docs_df, generate_text
from tests.support import assert_rows, rows_of, sample_data_path

# Synthetic texts whose label depends only on the order of two harmless words, one word apart.
WORD_ORDER_DOCS = [
    (
        n,
        generate_text(n, 12)
        + ("grum {} blat" if n % 2 else "blat {} grum").format(f"x{n}"),
    )
    for n in range(600)
]


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_scores_every_row(spark, corpus):
    folder, docs = corpus
    scored_df = toxicity_scores(spark, folder)
    assert_rows(
        scored_df.select("doc_id", "held_out"),
        [(d[0], is_held_out(d[0])) for d in docs],
    )
    for score, predicted in rows_of(scored_df, "score", "predicted"):
        assert 0 <= score <= 1 and predicted == (score >= 0.5)


def test_classifies_held_out_documents_accurately(spark):
    folder = sample_data_path("sf0.1")
    scored_df = toxicity_scores(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    held_out_pdf = pd.DataFrame(
        rows_of(scored_df.where("held_out"), "score", "predicted", "toxic")
    )
    score = held_out_pdf[0]
    predicted = held_out_pdf[1]
    toxic = held_out_pdf[2] == 1
    roc_auc = (score.rank()[toxic].mean() - (toxic.sum() + 1) / 2) / (~toxic).sum()
    assert roc_auc > 0.96
    assert predicted[toxic].mean() > 0.8 and predicted[~toxic].mean() < 0.01


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(name: str, flip_held_out: bool) -> list[tuple]:
        labels = [
            (n, n % 2 ^ (flip_held_out and is_held_out(n))) for n, _ in WORD_ORDER_DOCS
        ]
        return rows_of(
            toxicity_scores(
                spark, write_corpus(spark, tmp_path / name, WORD_ORDER_DOCS, labels)
            )
        )

    assert compute_scores("true", False) == compute_scores("flipped", True)


def test_sharded_training_learns_sparse_skip_gram_weights_regardless_of_partitioning(
    spark, scattered
):
    def train(session, docs):
        labels_df = literal_rows(
            session, [(n, n % 2) for n in range(500)], "doc_id long, toxic int"
        )
        return train_toxicity(
            make_docs_df(session, docs), labels_df, max_labels=450, shard_bytes=20_000
        )

    model = train(spark, WORD_ORDER_DOCS)
    repartitioned_model = train(scattered, WORD_ORDER_DOCS[::-1])
    assert len(model.weights) < 20 and np.allclose(
        model.weights, repartitioned_model.weights
    )
    unseen_rows = rows_of(
        model.score(make_docs_df(spark, WORD_ORDER_DOCS[500:])),
        "doc_id",
        "score",
        "record",
    )
    assert all(
        (score > 0.5) == n % 2 and extra == "extra" for n, score, extra in unseen_rows
    )


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs_df = make_docs_df(spark, WORD_ORDER_DOCS[:5])
    model = train_toxicity(docs_df, literal_rows(spark, [], "doc_id long, toxic int"))
    assert model.score(docs_df).where("score > 0.2").isEmpty()


def test_single_ftrl_step_matches_closed_form():
    example = np.array([1, 3]), np.array([0.1, 2.0]), 1
    coordinates, weights = Ftrl(alpha=0.5, beta=1, l1=0.2, l2=0.3).fit([example], 4)
    gradient = 2 * (1 - 1 / (1 + np.exp(2)))
    assert coordinates.tolist() == [3]
    assert np.allclose(weights, (gradient - 0.2) / ((1 + gradient) / 0.5 + 0.3))
