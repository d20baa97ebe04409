"""Sequence packing does not drop, duplicate or reorder tokens."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lendlake.llm import tokens
from lendlake.llm.packing import assemble_sequences, pack_documents
from lendlake.llm.queries import packed_pieces
from tests.llm.support import make_docs_df, edge_case_docs
from tests.support import rows_of


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k", "word_bpe_49k"])
def test_fragment_encoding_matches_full_text_encoding(monkeypatch, vocabulary):
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 5000)
    monkeypatch.setattr(tokens, "_REMEMBERED", 900)
    rng = random.Random(0)
    fragments = [
        *"ab1'.,é ж📚\n\t\r\v\x85\xa0 　\x00",
        "  ",
        "'s",
        "'ll",
        " the",
        "<|",
        "中",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(4000)]
    texts[7] = "a <|endoftext|> b"
    tokenizer_file = tokens.default_tokenizer_file().replace("byte_bpe_50k", vocabulary)
    expected = Tokenizer.from_file(tokenizer_file).encode_batch(
        texts, add_special_tokens=False
    )
    encoded = tokens.Encoder(tokenizer_file).encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == [encoding.ids for encoding in expected]


def test_pieces_cover_sequences_and_documents_without_gaps_or_overlaps(
    spark, corpus, ids_of
):
    folder, docs = corpus
    unmatched_docs = [(doc_id, ids_of(text)) for doc_id, text, _ in docs]
    columns = (
        "sequence_id",
        "offset",
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids_crc32",
    )
    global_offset, doc_pieces = 0, []
    for sequence_id, offset, doc_id, start, length, doc_tokens, crc in rows_of(
        packed_pieces(spark, folder), *columns
    ):
        assert (
            divmod(global_offset, 1024) == (sequence_id, offset)
            and 0 < length <= 1024 - offset
        )
        assert start == sum(size for _, size, _ in doc_pieces)
        global_offset += length
        doc_pieces.append((start, length, crc))
        if start + length == doc_tokens:
            matches = (
                doc
                for doc in unmatched_docs
                if doc[0] == doc_id and matches_checksums(doc[1], doc_pieces)
            )
            unmatched_docs.remove(next(matches))
            doc_pieces = []
    assert not unmatched_docs and not doc_pieces


def matches_checksums(token_ids: list[int], pieces: list[tuple]) -> bool:
    return len(token_ids) == sum(length for _, length, _ in pieces) and all(
        zlib.crc32(np.array(token_ids[start : start + length], "<u4")) == crc
        for start, length, crc in pieces
    )


def test_documents_can_be_reconstructed_from_sequence_boundaries(scattered, ids_of):
    docs = [doc for doc in edge_case_docs() if doc[0] != -9]
    pieces_df = pack_documents(make_docs_df(scattered, docs, partitions=20), length=7)
    reconstructed = []
    for _, _, boundaries, packed_ids in rows_of(assemble_sequences(pieces_df, 7)):
        for offset, doc_id, start, length in (
            boundary.values() for boundary in boundaries
        ):
            reconstructed += [] if start else [[doc_id]]
            reconstructed[-1] += np.frombuffer(packed_ids, "<u4")[
                offset : offset + length
            ].tolist()
    assert Counter(map(tuple, reconstructed)) == Counter(
        (d[0], *ids_of(d[1])) for d in docs
    )


@pytest.mark.parametrize(
    ("documents", "last"), [(11, [0, 0, 0, 9, 9, 9, 9, 9]), (12, [0] * 4)]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, documents, last):
    pieces_df = pack_documents(
        make_docs_df(spark, [(n, None) for n in range(documents)]), length=8
    )
    sequences = rows_of(
        assemble_sequences(pieces_df, 8, pad_id=9), "sequence_id", "ids"
    )
    assert [np.frombuffer(ids, "<u4").tolist() for _, ids in sequences] == [
        [0] * 8,
        last,
    ]
