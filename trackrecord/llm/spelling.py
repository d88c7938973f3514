"""Lossless tokenizers, and a joint encoder that encodes the same texts with several of them."""

import codecs
import json
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from pathlib import Path
from string import ascii_letters, digits, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from trackrecord.llm.arrays import group_sums, group_offsets, group_indices
from trackrecord.llm.batches import to_list_array, flat_bytes

# Per-task size limit of the encoded segment cache, and the estimated overhead of each cache entry.
CACHED_BYTES = 96 * 1024 * 1024
_ENTRY_BYTES = 160

_SEGMENTS_PER_CALL = 2048
_ID_LIST_TYPE = pa.list_(pa.int32())

# A byte-level vocabulary maps printable bytes to themselves, and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(_NON_PRINTABLE_BYTES, 0x100)
)
_BYTE_TO_CHAR = "".join(
    map(chr, sorted(_CODEPOINT_TO_BYTE, key=_CODEPOINT_TO_BYTE.get))
)

# A word of Latin or Cyrillic letters, which the standard ByteLevel regex never splits.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+")

# Serialized protobuf for "normalizer_spec { add_dummy_prefix: false remove_extra_whitespaces: false }". Appending it
# to a SentencePiece model overrides those two settings.
_KEEP_SPACES = b"\x1a\x04\x18\x00\x20\x00"


@dataclass
class ByteLevelTokenizer:
    """A byte-level BPE tokenizer from the ``tokenizers`` library. Treats special token strings as plain text."""

    definition: str

    def spellings(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""
        vocab = self._tokenizer.get_vocab(with_added_tokens=False)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        id_to_bytes = {
            token_id: token.translate(_CODEPOINT_TO_BYTE).encode("latin-1", "replace")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }
        return [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Encode each text as is. Plain words are passed directly to the model, which is four times as fast."""
        plain_mask = [
            self.encodes_words_apart and _PLAIN_WORD.fullmatch(text) for text in texts
        ]
        other_texts = [
            text for text, is_plain in zip(texts, plain_mask) if not is_plain
        ]
        encodings = iter(
            self._tokenizer.encode_batch_fast(other_texts, add_special_tokens=False)
        )
        tokenize = self._tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            return [
                token.id
                for token in tokenize(
                    codecs.charmap_decode(word.encode(), "strict", _BYTE_TO_CHAR)[0]
                )
            ]

        return [
            encode_word(text) if is_plain else next(encodings).ids
            for text, is_plain in zip(texts, plain_mask)
        ]

    @cached_property
    def encodes_words_apart(self) -> bool:
        """Whether splitting on the standard ByteLevel regex is the only preprocessing step."""
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        uses_standard_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        preserves_text = not config["normalizer"] and not pre_tokenizer.get(
            "add_prefix_space"
        )
        return (
            uses_standard_regex
            and preserves_text
            and all(token["special"] for token in config["added_tokens"])
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer


@dataclass
class PieceTokenizer:
    """A SentencePiece tokenizer with the dummy prefix disabled, so the caller must supply the leading space."""

    model: bytes

    def spellings(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        return [
            (
                bytes.fromhex(piece[3:5])
                if self._processor.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Encode each text as is."""
        return self._processor.encode(texts, num_threads=1)

    @property
    def encodes_words_apart(self) -> bool:
        """Always true: there is no lookahead regex, so words only interact through pieces that span them."""
        return True

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model + _KEEP_SPACES)


LosslessTokenizer = ByteLevelTokenizer | PieceTokenizer


def load_tokenizer(path: str) -> LosslessTokenizer:
    """Load a ``.json`` or SentencePiece tokenizer into memory, so that tasks do not need access to the file."""
    file = Path(path)
    return (
        ByteLevelTokenizer(file.read_text("utf-8"))
        if file.suffix == ".json"
        else PieceTokenizer(file.read_bytes())
    )


@dataclass(frozen=True)
class TokenBatch:
    """Flattened token ``ids``, token ``counts`` per text, and each token's end byte offset in the batch (``ends``)."""

    ids: np.ndarray
    counts: np.ndarray
    ends: np.ndarray


class JointEncoder:
    """Encodes texts with several tokenizers, matching each one's output, and verifies that the tokens round-trip.

    Texts are split into segments at word boundaries that no token in any of the vocabularies can span. Each
    distinct segment is encoded and verified only once.
    """

    def __init__(
        self,
        tokenizers: Sequence[LosslessTokenizer],
        max_cache_bytes: int = CACHED_BYTES,
    ):
        self._tokenizers = tokenizers
        self._cached_bytes = max_cache_bytes
        self._spellings = [
            pa.array(tokenizer.spellings(), pa.binary()) for tokenizer in tokenizers
        ]
        self._lengths = [
            pc.binary_length(token_bytes).to_numpy() for token_bytes in self._spellings
        ]
        self._is_cut = _word_boundary_mask() & all(
            tokenizer.encodes_words_apart for tokenizer in tokenizers
        )
        for token_bytes in self._spellings:
            data, sizes = flat_bytes(token_bytes)
            self._is_cut[_byte_pairs(data)[np.diff(group_indices(sizes)) == 0]] = False
        self._forget()

    def encode(self, texts: pa.Array) -> list[TokenBatch]:
        """Return one batch per tokenizer. A text that fails to round-trip in any tokenizer is empty in every batch."""
        segments, segment_counts = self._stretches(texts)
        dict_encoded = segments.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary.to_pylist())[
            dict_encoded.indices.to_numpy()
        ]
        is_lossless = (
            group_sums(self._misspelled[cache_indices], segment_counts, np.int64) == 0
        )
        cache_indices = cache_indices[np.repeat(is_lossless, segment_counts)]
        text_offsets = group_offsets(segment_counts * is_lossless)
        token_batches = []
        for cached_ids, lengths in zip(self._ids, self._lengths):
            id_lists = cached_ids.take(cache_indices)
            ids = id_lists.flatten().to_numpy()
            token_batches.append(
                TokenBatch(
                    ids,
                    np.diff(id_lists.offsets.to_numpy()[text_offsets]),
                    np.cumsum(lengths.take(ids)),
                )
            )
        return token_batches

    def _stretches(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into segments. Return the flattened segments and the segment count per text."""
        data, sizes = flat_bytes(texts)
        text_offsets = group_offsets(sizes)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_cut.take(_byte_pairs(data))
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return segments, np.diff(np.searchsorted(offsets, text_offsets))

    def _remember(self, segments: list[str]) -> np.ndarray:
        """Return the cache index of each distinct segment, encoding and caching any that are missing."""
        if self._held_bytes > self._cached_bytes:
            self._forget()
        num_cached = len(self._places)
        get_or_add = self._places.setdefault
        cache_indices = np.array(
            [get_or_add(segment, len(self._places)) for segment in segments], np.int64
        )
        misses = [segments[i] for i in np.flatnonzero(cache_indices >= num_cached)]
        expected = pa.array(misses, pa.string()).cast(pa.binary())
        is_lossy = np.zeros(len(misses), bool)
        for tokenizer_index, (tokenizer, token_bytes) in enumerate(
            zip(self._tokenizers, self._spellings)
        ):
            id_chunks = [
                pa.array(tokenizer.encode(list(chunk)), _ID_LIST_TYPE)
                for chunk in batched(misses, _SEGMENTS_PER_CALL)
            ]
            ids = pa.chunked_array(id_chunks, _ID_LIST_TYPE).combine_chunks()
            decoded = pc.binary_join(
                to_list_array(
                    token_bytes.take(ids.flatten()), ids.value_lengths().to_numpy()
                ),
                b"",
            )
            is_lossy |= pc.not_equal(decoded, expected).to_numpy(zero_copy_only=False)
            self._ids[tokenizer_index] = pa.concat_arrays(
                [self._ids[tokenizer_index], ids]
            )
            self._held_bytes += ids.nbytes
        self._misspelled = np.concatenate([self._misspelled, is_lossy])
        self._held_bytes += expected.nbytes + _ENTRY_BYTES * len(misses)
        return cache_indices

    def _forget(self) -> None:
        self._places, self._misspelled, self._held_bytes = {}, np.zeros(0, bool), 0
        self._ids = [pa.array([], _ID_LIST_TYPE) for _ in self._tokenizers]


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent bytes into a uint16."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _word_boundary_mask() -> np.ndarray:
    """Return a mask of the ``_byte_pairs`` values that the standard ByteLevel regex splits in any context."""
    whitespace_last_bytes = {
        chr(codepoint).encode()[-1]
        for codepoint in range(0x3001)
        if chr(codepoint).isspace()
    }
    mask = np.zeros((256, 256), bool)
    mask[
        np.ix_(
            [byte for byte in range(256) if byte not in whitespace_last_bytes],
            list(whitespace.encode()),
        )
    ] = True
    mask[
        np.ix_(list((ascii_letters + digits).encode()), list(punctuation.encode()))
    ] = True
    return mask.ravel()
