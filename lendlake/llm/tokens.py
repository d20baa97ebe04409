"""Encode text as token ids using a tokenizer file from the `tokenizers` library.

Byte-level BPE never merges across word boundaries, and words repeat frequently in a corpus. Texts
are therefore split at guaranteed pre-tokenizer boundaries, and each distinct fragment is tokenized
once and cached. The resulting ids are identical to those from tokenizing the full text.
"""

import codecs
import json
import os
import string
from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import batched, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lendlake.llm.memory import release_freed_memory

ID_TYPE = np.dtype("<u4")

# Approximate size of each encoded slice, and the maximum number of fragments cached across slices.
_SLICE_BYTES = 4 << 20
_REMEMBERED = 400_000
_FRAGMENTS_PER_CALL = 64

# Latin and Cyrillic letters that are classified consistently across Unicode versions.
_ONE_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-žА-я]+$"

_OTHER, _VISIBLE_START, _LETTER, _DIGIT, _PUNCTUATION, _SPACE, _BREAK = range(7)


def default_tokenizer_file() -> str:
    """Return the path of the 50,000-token byte-level BPE tokenizer in `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError("pass a tokenizer file, or set TOKENIZER_DIR")
    return str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")


class Encoder:
    """A serializable tokenizer for Spark tasks. Adds no special tokens, padding or truncation."""

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._by_fragment = (
            config["normalizer"] is None
            and config["model"].get("type", "BPE") == "BPE"
            and any(_is_plain_token(token) for token in config["added_tokens"][:1])
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        self.unload()

    def unload(self) -> None:
        """Release the loaded tokenizer and clear the fragment cache."""
        vars(self).pop("_tokenizer", None)
        self._fragments = pa.array([], pa.string())
        self._fragment_ids = pa.array([], pa.list_(pa.uint32()))
        release_freed_memory()

    def encode(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        """Yield the token ids of each text in input order. Texts must not be null."""
        slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _SLICE_BYTES
        for rows in np.split(
            np.arange(len(texts)), np.flatnonzero(np.diff(slice_ids)) + 1
        ):
            batch = texts.take(rows).cast(pa.string())
            fallback_mask = np.full(len(batch), not self._by_fragment)
            for token in self._added_tokens:
                fallback_mask |= pc.match_substring(batch, token).to_numpy(
                    zero_copy_only=False
                )
            full_text_ids = map(self._ids, batch.filter(fallback_mask).to_pylist())
            fragment_ids = self._encode_fragments(batch.filter(~fallback_mask))
            yield from (
                next(full_text_ids if fallback else fragment_ids)
                for fallback in fallback_mask
            )

    def _encode_fragments(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        _, offsets, content = texts.buffers()
        bounds = np.frombuffer(offsets, np.int32, len(texts) + 1)
        splits = _find_safe_split_points(
            np.frombuffer(content, np.uint8, bounds[-1]), bounds
        )
        fragments = pa.StringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), content
        )
        encoded = fragments.dictionary_encode()
        ids = self._look_up(encoded.dictionary).take(encoded.indices)
        ends = ids.offsets.to_numpy()[np.searchsorted(splits, bounds)]
        yield from np.split(ids.values.to_numpy(), ends[1:-1])

    def _look_up(self, fragments: pa.StringArray) -> pa.ListArray:
        """Return token ids for distinct fragments, using and updating the LRU cache."""
        indices = pc.index_in(self._fragments, fragments)
        is_hit = indices.is_valid()
        hits = indices.drop_null().to_numpy()
        misses = np.setdiff1d(np.arange(len(fragments)), hits, assume_unique=True)
        is_word = pc.match_substring_regex(fragments.take(misses), _ONE_WORD).to_numpy(
            False
        )
        words = misses[is_word]
        non_words = misses[~is_word]
        id_arrays = [
            self._fragment_ids.filter(is_hit),
            self._ids_of_words(fragments.take(words).to_numpy(False)),
            self._ids_of_new(fragments.take(non_words).to_numpy(False)),
        ]
        order = np.empty(len(fragments), np.int64)
        order[np.concatenate([hits, words, non_words])] = np.arange(len(fragments))
        ids = pa.concat_arrays(id_arrays).take(order)
        unused = pc.invert(is_hit)
        self._fragments = pa.concat_arrays([fragments, self._fragments.filter(unused)])[
            :_REMEMBERED
        ]
        self._fragment_ids = pa.concat_arrays([ids, self._fragment_ids.filter(unused)])[
            :_REMEMBERED
        ]
        return ids

    def _ids_of_words(self, words: Sequence[str]) -> pa.ListArray:
        """Encode single-word fragments directly with the BPE model, bypassing the pre-tokenizer."""
        mapped, _ = codecs.charmap_decode(
            "!".join([*words, ""]).encode(), "strict", _byte_level_alphabet()
        )
        tokenize = self._tokenizer.model.tokenize
        ids, ends = array("I"), array("i", [0])
        for word in mapped.split("!")[:-1]:
            ids.extend([token.id for token in tokenize(word)])
            ends.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(ends), np.asarray(ids))

    def _ids_of_new(self, fragments: Sequence[str]) -> pa.ListArray:
        """Encode fragments in batches, separated by an added token that none of them contains."""
        separator = self._added_tokens[0]
        joined_batches = (
            separator.join([*batch, ""])
            for batch in batched(fragments, _FRAGMENTS_PER_CALL)
        )
        ids = np.concatenate([np.empty(0, np.uint32), *map(self._ids, joined_batches)])
        is_separator = ids == self._tokenizer.token_to_id(separator)
        ends = np.flatnonzero(is_separator) - np.arange(len(fragments))
        return pa.ListArray.from_arrays(
            np.append(0, ends).astype(np.int32), ids[~is_separator]
        )

    def _ids(self, text: str) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, np.uint32)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark runs one task per core, so tokenizer threads would only cause CPU contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer


def _byte_level_alphabet() -> str:
    """Build the byte-to-Unicode table: visible bytes map to themselves, others to U+0100 onwards."""
    replacements = map(chr, count(256))
    chars = map(chr, range(256))
    return "".join(
        char if char.isprintable() and char != " " else next(replacements)
        for char in chars
    )


def _is_plain_token(added_token: dict) -> bool:
    """Return whether the token matches at any position without stripping adjacent whitespace."""
    return not (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )


def _find_safe_split_points(content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the text `bounds` plus all offsets where a byte pair guarantees a word boundary."""
    class_table = np.full(256, _OTHER, np.uint8)
    alphabets = (string.ascii_letters, string.digits, string.punctuation, " ", "\t\n\r")
    for byte_class, alphabet in enumerate(alphabets, start=_LETTER):
        class_table[list(alphabet.encode())] = byte_class
    # These UTF-8 lead bytes never start a whitespace character.
    class_table[0xC3:0xE1] = class_table[0xE4:0xEF] = _VISIBLE_START
    ends_word = np.zeros((16, 16), bool)
    ends_word[_LETTER:_SPACE, [_SPACE, _BREAK]] = True
    ends_word[_LETTER, _PUNCTUATION] = True

    # bytes.translate uses one ninth of the memory of NumPy fancy indexing.
    byte_class = np.frombuffer(content.tobytes().translate(class_table), np.uint8)
    pairs = byte_class[:-1] * np.uint8(16) + byte_class[1:]
    is_split = np.zeros(len(content) + 1, bool)
    is_split[1:-1] = np.frombuffer(pairs.tobytes().translate(ends_word.tobytes()), bool)
    # A space attaches to the following visible character, regardless of what precedes it.
    is_split[:-2] |= (
        (byte_class[:-1] == _SPACE)
        & (byte_class[1:] != _OTHER)
        & (byte_class[1:] < _SPACE)
    )
    is_split[bounds] = True
    return np.flatnonzero(is_split).astype(np.int32)
