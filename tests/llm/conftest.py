"""Corpus fixtures for comparing each query with its reference implementation."""

import pytest

from tests.llm.support import write_corpus, edge_case_docs, sample_docs
from tests.support import sample_data_path


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus(request, spark, tmp_path_factory):
    """Return a corpus directory and its documents as tuples."""
    if request.param == "sample":
        return sample_data_path("sf0.01"), sample_docs("sf0.01")
    docs = edge_case_docs() if request.param == "odd" else []
    labels = (
        [(1, 1), (4, None), (None, 1), (7, 0), (7, 0), (8, 0), (99, 1)] if docs else []
    )
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), docs, labels), docs
