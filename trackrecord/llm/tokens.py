"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import zlib
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from trackrecord.llm.arrays import group_offsets, group_indices, concat_ranges
from trackrecord.llm.batches import (
    Batches,
    to_list_array,
    split_batches,
    flat_bytes,
    map_partitions,
)
from trackrecord.llm.documents import select_texts
from trackrecord.llm.words import split_words

PIECES = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
)

# Maximum number of words in each task's token id cache.
CACHED_WORDS = 1_000_000

_BATCH_BYTES = 8 * 1024 * 1024
_ENCODE_BYTES = 16 * 1024
_MARKS = ".,;:!?"
_ID_LISTS = pa.list_(pa.int32())


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split the result only if it exceeds ``max_tokens``.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length``, ``ids``, and ``ids_crc32`` (checksum of the ids as little-endian int32). Only a document's last piece
    can be shorter than ``max_tokens``. The tokenizer is a ``tokenizers`` JSON file, needed only on the driver.

    A null or empty text produces just ``eos_id``. Null ids and duplicate rows pass through, other columns are
    ignored, and empty input produces an empty result.
    """
    tokenizer_json_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_partition(batches: Batches) -> Iterator[tuple]:
        encoder = Encoder(tokenizer_json_bc.value)
        for batch in split_batches(batches, _BATCH_BYTES):
            ids, token_counts = encoder.encode(batch["text"])
            ids, piece_counts = (
                np.insert(ids, np.cumsum(token_counts), eos_id).astype("<i4"),
                token_counts // max_tokens + 1,
            )
            doc_indices = group_indices(piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                token_counts[doc_indices] + 1 - piece_indices * max_tokens, max_tokens
            )
            checksums = [
                zlib.crc32(ids[start:end])
                for start, end in pairwise(group_offsets(lengths))
            ]
            yield batch["doc_id"].take(
                doc_indices
            ), piece_indices, piece_indices * max_tokens, lengths, checksums, to_list_array(
                ids, lengths
            )

    return map_partitions(select_texts(docs), tokenize_partition, PIECES)


class Encoder:
    """Encodes texts with the same output as the tokenizer, caching per word where possible.

    Some tokenizers drop whitespace, ignore case, and encode words and punctuation independently. A probe text
    detects this behavior, in which case each distinct word is encoded only once.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LISTS)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe_words = [
            f"{letter.upper()}he{letter}{mark}"
            for letter in ascii_lowercase
            for mark in _MARKS
        ]
        probe = pa.array(
            [
                " It's  a\ttrial,\r\nof the 2 kinds\v\f. "
                + " ".join([*added_tokens, *probe_words, "".join(probe_words)])
            ]
        )
        self._by_word = np.array_equal(
            self._encode_by_word(probe)[0], self._encode_each(probe).flatten()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per text."""
        if self._by_word:
            return self._encode_by_word(texts)
        encoded = _encode_in_chunks(self._encode_each, texts)
        return encoded.flatten().to_numpy(), encoded.value_lengths().to_numpy()

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, counts = _dictionary_encode_words(texts)
        encoded = self._encode_distinct(words.dictionary).take(words.indices)
        return encoded.flatten().to_numpy(), np.diff(
            encoded.offsets.to_numpy()[group_offsets(counts)]
        )

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. The hash table is built on ``words``, not the cache, to keep it small."""
        cached_words = self._words[:CACHED_WORDS]
        cached_ids = self._ids[:CACHED_WORDS]
        matches = pc.index_in(cached_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(words.take(misses), "^[a-z]+$").to_numpy(
            zero_copy_only=False
        )
        plain_words = words.take(misses[is_plain])
        other_words = words.take(misses[~is_plain])
        cache_indices[np.concatenate([misses[is_plain], misses[~is_plain]])] = len(
            cached_words
        ) + np.arange(len(misses))
        new_ids = _encode_in_chunks(self._encode_bare, plain_words), _encode_in_chunks(
            self._encode_joined, other_words
        )
        self._words, self._ids = pa.concat_arrays(
            [cached_words, plain_words, other_words]
        ), pa.concat_arrays([cached_ids, *new_ids])
        return self._ids.take(cache_indices)

    def _encode_bare(self, words: pa.Array) -> pa.ListArray:
        """Encode ``[a-z]+`` words directly with the model, as they need no normalization or pre-tokenization."""
        tokenize = self._tokenizer.model.tokenize
        return pa.array(
            [[token.id for token in tokenize(word)] for word in words.to_pylist()],
            _ID_LISTS,
        )

    def _encode_joined(self, words: pa.Array) -> pa.ListArray:
        """Encode words in one call and split on a separator token, or individually if any word contains that token."""
        ids = (
            self._encode_each(pa.array([" ^ ".join([*words.to_pylist(), ""])]))
            .flatten()
            .to_numpy()
        )
        separator_positions = np.flatnonzero(np.isin(ids, ids[-1:]))
        if len(separator_positions) != len(words):
            return self._encode_each(words)
        return to_list_array(
            np.delete(ids, separator_positions),
            np.diff(separator_positions, prepend=-1) - 1,
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LISTS)


def _encode_in_chunks(
    encode: Callable[[pa.Array], pa.ListArray], texts: pa.Array
) -> pa.ListArray:
    chunks = split_batches([pa.record_batch({"text": texts})], _ENCODE_BYTES)
    return pa.chunked_array(
        [encode(chunk["text"]) for chunk in chunks], _ID_LISTS
    ).combine_chunks()


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words from ``_pretokenize`` and the word count per text."""
    words, counts = zip(
        *(
            _pretokenize(chunk["text"])
            for chunk in split_batches([pa.record_batch({"text": texts})])
        )
    )
    return pa.concat_arrays(words).dictionary_encode(), np.concatenate(counts)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Apply ``split_words`` after lowercasing title-case initials and splitting off punctuation that follows a-z."""
    data, sizes = flat_bytes(texts)
    is_lower = data - ord("a") < 26
    is_punctuation = np.isin(np.arange(256), list(_MARKS.encode()))
    capital_positions = (
        np.flatnonzero(
            (data[:-2] <= ord(" ")) & (data[1:-1] - ord("A") < 26) & is_lower[2:]
        )
        + 1
    )
    split_points = np.flatnonzero(is_lower[:-1] & is_punctuation[data[1:]]) + 1
    offsets = group_offsets(sizes)
    data = data.copy()
    data[capital_positions] += ord("a") - ord("A")
    offsets = (offsets + np.searchsorted(split_points, offsets)).astype(np.int32)
    spaced_data = np.insert(data, split_points, ord(" "))
    return split_words(
        pa.StringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), pa.py_buffer(spaced_data)
        )
    )
