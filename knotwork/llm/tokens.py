"""Tokenization using a tokenizer file, with token ids packed as little-endian unsigned 32-bit integers."""

import json
import os
import re
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from knotwork.llm.texts import unflatten_bytes, flatten_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 32 * 2**20
WORDS_PER_CALL = 8192
WORDS_PER_STRING = 16
# A byte-level tokenizer never merges these with a preceding letter, or a space with any preceding non-space.
PUNCTUATION, SPACES = ".,;:!?", " \n"
# Possible final bytes of a UTF-8 encoded whitespace character.
WHITESPACE_LAST_BYTES = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}
# Bit flags per byte value: whether it is a space (1) or punctuation (2), and which of those may be split off after it.
BOUNDARY_START_FLAGS = bytes(
    (chr(code) in SPACES) + 2 * (chr(code) in PUNCTUATION) for code in range(256)
)
BOUNDARY_ALLOWED_FLAGS = bytes(
    (code not in WHITESPACE_LAST_BYTES) + 2 * (chr(code) in string.ascii_letters)
    for code in range(256)
)


def ids_to_bytes(ids) -> bytes:
    return np.asarray(ids, TOKEN_ID_DTYPE).tobytes()


def load_ranked_words(path: str | None = None) -> list[str]:
    """Load the whole-word tokens of a byte-level tokenizer in id order, which reflects their training frequency.

    `path` defaults to a file in TOKENIZER_DIR. If neither is set, the result is empty.
    """
    if not (path or "TOKENIZER_DIR" in os.environ):
        return []
    vocabulary = json.loads(_read_tokenizer_json(path))["model"]["vocab"]
    return [
        token[1:]
        for token in sorted(vocabulary, key=vocabulary.get)
        if re.fullmatch("Ġ[A-Za-z]{3,}", token)
    ]


def _read_tokenizer_json(path: str | None) -> str:
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


class TokenEncoder:
    """A tokenizer that is serialized with each task, so executors do not need the tokenizer file.

    `path` defaults to a file in TOKENIZER_DIR. Special tokens are never added; with `specials_as_text`,
    special-token strings in the input are also encoded as ordinary text.
    """

    def __init__(self, path: str | None = None, specials_as_text: bool = False):
        self._definition = _read_tokenizer_json(path)
        self._specials_as_text = specials_as_text
        config = json.loads(self._definition)
        self.is_byte_level = _is_plain_byte_level(config)
        self._spellings = _spellings(config) if self.is_byte_level else None
        self._cache: pa.Table | None = None

    def __getstate__(self) -> dict:
        state = self.__dict__ | {"_cache": None}
        state.pop("tokenizer", None)
        return state

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Each task has one core, so extra threads would only contend with other tasks and use more memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._specials_as_text
        return tokenizer

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text, identical to tokenizing the whole text at once.

        Texts are split into words at boundaries that no token can span, and each distinct word is tokenized once.
        """
        data, text_offsets = flatten_bytes(texts)
        is_boundary = self._safe_cuts(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return unflatten_bytes(
            ids, word_offsets[np.searchsorted(boundaries, text_offsets)]
        ).to_pylist()

    def decode(self, ids: np.ndarray, boundaries: np.ndarray) -> list[str]:
        """Decode the ids between each pair of consecutive boundaries. Requires a byte-level tokenizer."""
        data, offsets = flatten_bytes(self._spellings.take(ids))
        return [
            text.decode(errors="replace")
            for text in unflatten_bytes(data, offsets[boundaries]).to_pylist()
        ]

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the positions in `[0, len(data)]` where splitting does not change the tokenization."""
        is_safe = np.zeros(len(data) + 1, bool)
        if self.is_byte_level:
            allowed_flags, start_flags = (
                np.frombuffer(data.tobytes().translate(table), np.uint8)
                for table in (BOUNDARY_ALLOWED_FLAGS, BOUNDARY_START_FLAGS)
            )
            is_safe[1:-1] = allowed_flags[:-1] & start_flags[1:]
        return is_safe

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._cache is None or self._cache.nbytes > MAX_CACHE_BYTES:
            self._cache = pa.table({"word": words[:0], "ids": words[:0]})
        word_indices = pc.index_in(self._cache["word"], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._cache) + np.arange(len(uncached))
        batches = (
            uncached[start : start + WORDS_PER_CALL]
            for start in range(0, len(uncached), WORDS_PER_CALL)
        )
        new_entries = (
            pa.table({"word": batch, "ids": self._tokenized(batch)})
            for batch in batches
        )
        self._cache = pa.concat_tables([self._cache, *new_entries]).combine_chunks()
        return self._cache["ids"].take(cache_indices).combine_chunks()

    def _tokenized(self, words: pa.Array) -> pa.Array:
        """Tokenize words, concatenating them where safe because each input string adds a word's worth of overhead."""
        data, offsets = flatten_bytes(words)
        is_joined = self._safe_cuts(data)[offsets] & (
            np.arange(len(offsets)) % WORDS_PER_STRING > 0
        )
        strings = (
            unflatten_bytes(data, offsets[~is_joined])
            .cast(pa.large_string())
            .to_pylist()
        )
        encodings = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        id_lists = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        ids = id_lists.values.to_numpy().astype(TOKEN_ID_DTYPE)
        starts = id_lists.offsets.to_numpy()
        if is_joined.any():
            token_sizes = pc.binary_length(self._spellings).to_numpy()
            starts = np.searchsorted(np.cumsum(token_sizes[ids]), offsets, side="right")
        return unflatten_bytes(ids, starts * TOKEN_ID_DTYPE.itemsize)


def _spellings(config: dict) -> pa.Array:
    """Build the lookup table from token id to raw bytes for a byte-level tokenizer.

    The vocabulary stores printable bytes as their own code points and maps the rest, in order, to code points from 256.
    """
    byte_decoder = dict(
        enumerate(sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet()))), 256)
    )
    vocabulary = config["model"]["vocab"].items()
    bytes_by_id = {
        token_id: token.translate(byte_decoder).encode("latin-1", "replace")
        for token, token_id in vocabulary
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        pa.large_binary(),
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    crosses_boundary = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(PUNCTUATION + SPACES)
        for token in config["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and model.get("type") == "BPE"
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or any(crosses_boundary)
        )
    )
