"""Run a pretrained tokenizer in Spark tasks: its library's exact ids, no special tokens added."""

import hashlib
import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import reduce
from importlib.metadata import version
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from templatelens.llm.tasks import (
    iter_texts,
    broadcast_with_worker_cache,
    pieces,
    iter_batch_slices,
    to_utf8_bytes,
)

# A worker's cache of encoded words is reset once it exceeds this size.
WORD_CACHE_BYTES = 64 * 1024**2

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_TEXTS_PER_CALL = 64
_WORDS_PER_TEXT = 32
_PUNCTUATION = ".,;:!?)#$%&*"
# Latin, Greek, Cyrillic, kana, CJK and Hangul letters, with an optional leading space.
_PLAIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁぁ-ゖァ-ヺ一-龥가-힣]+\z"
# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = [
    chr(0x100 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
]
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("lstrip", "rstrip", "single_word")
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_UNICODE_SPACE_BYTES = bytes([0x80, 0x81, 0x9A, 0xA0, 0xC2])


class Tokenizer:
    """A tokenizer loaded from a tokenizers ``.json`` file or a sentencepiece ``.model`` file.

    The file is read once and broadcast to the executors. Texts are never truncated or padded,
    special tokens in the text get the library's default handling, and null is treated as empty.
    """

    def __init__(self, path: str | os.PathLike):
        libraries = {".json": "tokenizers", ".model": "sentencepiece"}
        if Path(path).suffix not in libraries:
            raise ValueError(f"not a .json or .model tokenizer: {path}")
        self._library = libraries[Path(path).suffix]
        self._model = Path(path).read_bytes()

    @property
    def digest(self) -> str:
        """The SHA-256 digest of the library name, library version and tokenizer file."""
        release = f"{self._library} {version(self._library)}\n"
        return hashlib.sha256(release.encode() + self._model).hexdigest()

    def for_tasks(
        self, spark: SparkSession
    ) -> Callable[[pa.Array], Iterator[pa.ListArray]]:
        """Return a function for tasks that encodes a batch of UTF-8 texts in bounded slices."""
        get_encoder = broadcast_with_worker_cache(
            spark, _Encoder, self._library, self._model
        )
        return lambda texts: (
            get_encoder().encode(*chunk) for chunk in iter_batch_slices(texts)
        )

    def count(self, spark: SparkSession, column: str) -> Column:
        """Return the token count of each text in ``column``."""
        encode = self.for_tasks(spark)

        @F.arrow_udf("long")
        def token_count(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [ids.value_lengths() for ids in encode(texts)]
            ).cast(pa.int64())

        return token_count(to_utf8_bytes(column))


class _Encoder:
    """A per-worker instance of the underlying tokenizer.

    Byte-level BPE never merges a word with the whitespace or punctuation that follows it. For such
    tokenizers, texts are split at those boundaries and each distinct word is encoded only once.
    """

    def __init__(self, library: str, model: bytes):
        self._by_word = False
        if library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=model)
            self._call = lambda texts: processor.encode(texts, num_threads=1)
            return
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._call = lambda texts: [
            encoded.ids
            for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        self._by_word = _encodes_words_independently(json.loads(model))
        self._merger = tokenizers.Tokenizer(tokenizer.model)
        self._memo = _WordCache()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        if not self._by_word:
            return self._encode_each(pieces(data, offsets))
        is_boundary = _find_safe_boundaries(data)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = pieces(data, bounds).dictionary_encode()
        if self._memo.n_bytes > WORD_CACHE_BYTES:
            self._memo = _WordCache()
        ids = self._memo.recall(words.dictionary, self._encode_words).take(
            words.indices
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(bounds.searchsorted(offsets)), ids.values
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(
            words.view(pa.large_string()), _PLAIN_WORD_PATTERN
        )
        is_other = ~is_plain.to_numpy(zero_copy_only=False)
        encoded = [
            self._merge(words.filter(is_plain)),
            self._encode_each(words.filter(is_other)),
        ]
        return pa.concat_arrays(encoded).take(is_other.argsort(kind="stable").argsort())

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words directly with the BPE model, since they need no pre-tokenization.

        Several words are packed into each input, each terminated by a NUL byte, which never merges.
        """
        groups = batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_TEXT)
        texts = (
            b"\0".join([*group, b""]).decode("latin-1").translate(_BYTE_TO_UNICODE)
            for group in groups
        )
        ids = array("i")
        for batch in batched(texts, _TEXTS_PER_CALL):
            for encoded in self._merger.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoded.ids)
        is_end = np.asarray(ids) == self._merger.token_to_id(_BYTE_TO_UNICODE[0])
        offsets = np.append(0, np.flatnonzero(is_end) - np.arange(len(words))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.asarray(ids)[~is_end])

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        decoded = (text.decode(errors="replace") for text in iter_texts(texts))
        chunks = (
            self._call(list(batch)) for batch in batched(decoded, _TEXTS_PER_CALL)
        )
        return pa.chunked_array(
            [pa.array(ids, _TOKEN_IDS_TYPE) for ids in chunks], _TOKEN_IDS_TYPE
        ).combine_chunks()


class _WordCache:
    """A cache of token ids, keyed by each word's 128-bit digest.

    The first 64 bits of the digests are kept sorted, alongside each word's index in the other
    arrays.
    """

    def __init__(self):
        self._keys = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)
        self._checks = array("Q", [0])
        self._ids = array("i")
        self._bounds = array("i", [0, 0])

    @property
    def n_bytes(self) -> int:
        return 24 * len(self._keys) + 4 * len(self._ids)

    def recall(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of distinct ``words``, passing only cache misses to ``encode``."""
        digests = b"".join(map(xxh3_128_digest, words.to_numpy(zero_copy_only=False)))
        keys, checks = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        order = keys.argsort()
        slots = self._keys.searchsorted(keys[order])
        indices = np.empty(len(words), np.int32)
        indices[order] = self._places[slots]
        is_miss = self._keys[slots] != keys[order]
        is_miss |= (np.asarray(self._checks)[indices] != checks)[order]

        misses = order[is_miss]
        ids = encode(words.take(misses))
        indices[misses] = len(self._checks) + np.arange(len(misses))
        self._keys = np.insert(self._keys, slots[is_miss], keys[misses])
        self._places = np.insert(self._places, slots[is_miss], indices[misses])
        self._checks.frombytes(checks[misses].tobytes())
        self._bounds.frombytes((len(self._ids) + ids.offsets.to_numpy()[1:]).tobytes())
        self._ids.frombytes(ids.values.to_numpy().tobytes())
        cached_ids = pa.ListArray.from_arrays(
            np.asarray(self._bounds), np.asarray(self._ids)
        )
        return cached_ids.take(indices)


def _encodes_words_independently(config: dict) -> bool:
    """Return whether the tokenizer config guarantees that words are encoded independently."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and not any(map(model.get, _MODEL_OPTIONS))
        and set(_BYTE_TO_UNICODE) <= model["vocab"].keys()
        and sum(_BYTE_TO_UNICODE[0] in token for token in model["vocab"]) == 1
        and not any(
            {" ", "\n", *_PUNCTUATION} & set(token["content"])
            or any(map(token.get, _ADDED_TOKEN_OPTIONS))
            for token in config.get("added_tokens", ())
        )
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over all byte offsets, including the end, of guaranteed pre-tokenizer splits.

    Splits occur at a space or line feed after non-whitespace, at punctuation after a Latin letter,
    and between such a line feed and a letter.
    """
    # Non-ASCII characters are classified by their second-to-last byte.
    prev = np.append(np.uint8(0), data)[:-1]
    is_multibyte = data >= 0x80
    is_nonspace = (data > 0x20) & (data < 0x7F) | is_multibyte & ~_is_in(
        prev, _UNICODE_SPACE_BYTES
    )
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    ends_letter = is_letter | is_multibyte & (prev == 0xC3) & ~_is_in(
        data, "×÷".encode()
    )
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = is_nonspace[:-1] & (data[1:] == ord("\n"))
    mask[2:-1] |= mask[1:-2] & (is_letter | (data == 0xC3))[2:]
    mask[1:-1] |= is_nonspace[:-1] & (data[1:] == ord(" "))
    mask[1:-1] |= ends_letter[:-1] & _is_in(data[1:], _PUNCTUATION.encode())
    return mask


def _is_in(data: np.ndarray, values: bytes) -> np.ndarray:
    return reduce(np.logical_or, (data == value for value in values))
