"""Byte-pair encoding (BPE) using a pair occurrence index, and decoding.

Instead of encoding word by word, a task concatenates the distinct words of its texts, indexes the
positions of every adjacent symbol pair, and applies the matching merges in rank order, each at all
its positions at once. It caches the token ids of a bounded number of words, so that only unseen
words in later texts need encoding. No shuffle is required.
"""

from __future__ import annotations

import heapq
import json
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shelfsift.llm.batches import (
    build_binary_column,
    flatten_binary_column,
    build_list_column,
    flatten_list_column,
    lengths_to_offsets,
    find_run_bounds,
)
from shelfsift.llm.frames import apply_in_chunks, named, sanitize_text
from shelfsift.llm.words import is_space

# Bytes of a partition's text covered by one index. A task needs about twenty times as much memory.
INDEX_BYTES = 6 << 20

_MAX_CACHE_BYTES = 12 << 20
_DECODE_CHUNK_IDS = 1 << 20
_NO_SYMBOL = -1

# Byte-level vocabularies map printable bytes to themselves and the rest to code points starting at U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
]
_UNICODE_TO_BYTE = {
    0x100 + index: byte for index, byte in enumerate(_UNPRINTABLE_BYTES)
}
_BYTE_TO_UNICODE = {byte: code_point for code_point, byte in _UNICODE_TO_BYTE.items()}

# Distinguishes special tokens from ordinary words, since this byte never occurs in UTF-8.
_SPECIAL_TOKEN_MARKER = b"\xff"

# Fast-path pattern for words that are never split and at most lowercased, and a probe text to verify that assumption.
_PLAIN_WORD = "[A-Za-zÀ-ÖØ-öø-ÿ][a-zß-öø-ÿ]*"
_PROBE_TEXT = "So Été\nyes It's  größer,\n\n no... 12.5 é   x　 à: 語 Σ? 'll "


def encode(
    documents: DataFrame, tokenizer: BpeTokenizer, text_column: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full text. No special tokens are added.

    Null or empty text produces an empty array. Duplicate rows are preserved, and empty input produces empty
    output. An existing ``ids`` column is replaced.
    """
    ids = apply_in_chunks(
        sanitize_text(text_column),
        CachingEncoder(tokenizer).encode,
        "array<int>",
        INDEX_BYTES,
    )
    return documents.withColumn("ids", ids)


def decode(
    df: DataFrame, tokenizer: BpeTokenizer, ids_column: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text of the token ids, including special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string. Empty input produces empty
    output. An existing ``decoded`` column is replaced.
    """
    ids = named(ids_column).try_cast("array<int>")
    return df.withColumn(
        "decoded", apply_in_chunks(ids, tokenizer.decode, "string", _DECODE_CHUNK_IDS)
    )


class BpeTokenizer:
    """A byte-level BPE tokenizer, loaded from a local JSON file in the ``tokenizers`` format.

    Its ids and decoded text match that library's. The library itself is used only to normalise and pre-tokenize
    words outside the plain-word fast path. Options that would make the outputs differ raise ``ValueError``.
    """

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text("utf-8"))
        _check_options(config)
        model = config["model"]
        vocabulary = model["vocab"]
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        empty_model_config = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._splitter = Tokenizer.from_str(
            json.dumps(config | empty_model_config | {"post_processor": None})
        )

        byte_tokens = [chr(byte).translate(_BYTE_TO_UNICODE) for byte in range(256)]
        word_suffix = model.get("end_of_word_suffix") or ""
        self._byte_ids = np.array(
            [vocabulary[token] for token in byte_tokens], np.int32
        )
        self._last_byte_ids = np.array(
            [vocabulary[token + word_suffix] for token in byte_tokens], np.int32
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )

        has_decoder = config["decoder"] is not None
        to_bytes = _token_to_bytes if has_decoder else str.encode
        tokens = {token_id: to_bytes(token) for token, token_id in vocabulary.items()}
        tokens |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        # Prefix each token with the separator. All unknown ids map to one extra, empty entry.
        self._separator = b"" if has_decoder else b" "
        prefixed_tokens = (
            self._separator + tokens[token_id] if token_id in tokens else b""
            for token_id in range(max(tokens) + 2)
        )
        self._tokens = pa.array(prefixed_tokens, pa.large_binary())

        self._drops_blanks = self._split([" a"]) == [[b"a"]]
        self._lowers = self._split(["A"]) == [[b"a"]]
        probe = _PROBE_TEXT.join(["", *self._special_ids, ""])
        if (
            self._words(_segments(pa.array([probe])).values).values.to_pylist()
            != self._split([probe])[0]
        ):
            raise ValueError(
                "The tokenizer must end words at white space and at punctuation after a letter"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return CachingEncoder(self).encode(texts)

    def segment_ids(self, segments: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each segment. Segments must start and end at word boundaries."""
        words = self._words(segments)
        distinct_words = words.values.dictionary_encode()
        word_ids = self._merges.applied(*self._symbols(distinct_words.dictionary))
        return _concat_lists_by_group(
            word_ids.take(distinct_words.indices), words.offsets
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text. If no decoder is configured, tokens are joined with spaces."""
        ids, offsets = flatten_list_column(id_lists)
        token_indices = np.minimum(
            ids.fill_null(-1).to_numpy().astype(np.uint64), len(self._tokens) - 1
        )
        data, byte_offsets = flatten_binary_column(self._tokens.take(token_indices))
        texts = (
            data[start + len(self._separator) : end]
            for start, end in pairwise(byte_offsets[offsets].tolist())
        )
        return pa.array(
            [text.tobytes().decode(errors="replace") for text in texts], pa.string()
        )

    def _words(self, segments: pa.StringArray) -> pa.ListArray:
        """Pre-tokenize each segment into normalised words, as bytes."""
        trimmed = (
            pc.ascii_ltrim_whitespace(segments) if self._drops_blanks else segments
        )
        is_plain = pc.match_substring_regex(trimmed, f"^ ?{_PLAIN_WORD}$").to_numpy(
            zero_copy_only=False
        )
        plain_words = (
            pc.utf8_lower(trimmed.filter(is_plain))
            if self._lowers
            else trimmed.filter(is_plain)
        )
        plain_words = build_list_column(
            np.arange(len(plain_words) + 1), plain_words.cast(pa.binary())
        )
        fallback_words = pa.array(
            self._split(segments.filter(~is_plain).to_pylist()), plain_words.type
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_words, fallback_words]).take(indices)

    def _split(self, texts: list[str]) -> list[list[bytes]]:
        normalizer = self._splitter.normalizer
        normalize = str if normalizer is None else normalizer.normalize_str
        pre_tokenize = self._splitter.pre_tokenizer.pre_tokenize_str

        def split_words(part: str) -> list[bytes]:
            if part in self._special_ids:
                return [_SPECIAL_TOKEN_MARKER + part.encode()]
            return [
                _token_to_bytes(word)
                for word, _ in pre_tokenize(normalize(part))
                if word
            ]

        return [
            [word for part in self._special.split(text) for word in split_words(part)]
            for text in texts
        ]

    def _symbols(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened symbol ids of the words before any merges, and the word offsets."""
        data, offsets = flatten_binary_column(words)
        symbols = self._byte_ids[data]
        symbols[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        for word_index in np.flatnonzero(
            data[offsets[:-1]] == _SPECIAL_TOKEN_MARKER[0]
        ):
            symbols[offsets[word_index] : offsets[word_index + 1]] = _NO_SYMBOL
            symbols[offsets[word_index]] = self._special_ids[
                words[word_index].as_py()[1:].decode()
            ]
        return symbols, offsets


class CachingEncoder:
    """Encodes successive arrays of texts, applying merges only to segments that are not cached.

    Caches at most ``max_cache_bytes`` of segments and ids. Frequent segments appear early, so nothing is evicted.
    """

    def __init__(
        self, tokenizer: BpeTokenizer, max_cache_bytes: int = _MAX_CACHE_BYTES
    ):
        self._tokenizer = tokenizer
        self._most_bytes = max_cache_bytes
        self._segments = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        segments = _segments(texts)
        n_cached = len(self._segments)
        distinct = segments.values.dictionary_encode()
        # Dictionary encoding orders values by first occurrence, so cached segments keep their indices.
        combined = pa.concat_arrays(
            [self._segments, distinct.dictionary]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._tokenizer.segment_ids(combined.dictionary[n_cached:])]
        )
        if combined.dictionary.nbytes + ids.nbytes <= self._most_bytes:
            self._segments, self._ids = combined.dictionary, ids
        return _concat_lists_by_group(
            ids.take(combined.indices[n_cached:].take(distinct.indices)),
            segments.offsets,
        )


class MergeTable:
    """BPE merge rules in rank order, each stored as the token ids ``(left, right, merged)``."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
        if any(
            rank_by_token.get(part, -1) > rank
            for rank, merge in enumerate(merges)
            for part in merge[:2]
        ):
            raise ValueError(
                "Each merge must rank after the merges that make its two parts"
            )
        self._merges = np.array(merges, np.int32).reshape(-1, 3)
        keys = _pair_keys(self._merges[:, 0], self._merges[:, 1])
        self._ranks = np.argsort(keys).astype(np.min_scalar_type(len(keys)))
        self._keys = np.append(keys[self._ranks], np.iinfo(np.int64).max)

    def applied(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Apply merges until none match and return the token ids of each word."""
        # Each word is a doubly linked list. Both ends point to a trailing sentinel, which holds no symbol.
        sentinel = len(symbols)
        symbols = np.append(symbols, np.int32(_NO_SYMBOL))
        next_pos = np.arange(1, sentinel + 2)
        prev_pos = np.arange(-1, sentinel)
        next_pos[offsets[1:] - 1] = next_pos[sentinel] = prev_pos[offsets[:-1]] = (
            sentinel
        )
        positions_by_rank: dict[int, list[np.ndarray]] = {}
        active_ranks: list[int] = []

        def index_pairs(starts: np.ndarray) -> None:
            keys = _pair_keys(symbols[starts], symbols[next_pos[starts]])
            key_indices = np.searchsorted(self._keys, keys)
            is_merge = self._keys[key_indices] == keys
            ranks = self._ranks[key_indices[is_merge]]
            order = np.argsort(ranks, kind="stable")
            starts = starts[is_merge][order]
            ranks = ranks[order]
            bounds = find_run_bounds(ranks)
            for rank, (first, end) in zip(
                ranks[bounds[:-1]].tolist(), pairwise(bounds.tolist())
            ):
                if rank not in positions_by_rank:
                    heapq.heappush(active_ranks, rank)
                positions_by_rank.setdefault(rank, []).append(starts[first:end])

        index_pairs(np.arange(sentinel))
        while active_ranks:
            rank = heapq.heappop(active_ranks)
            left, right, merged = self._merges[rank].tolist()
            starts = np.concatenate(positions_by_rank.pop(rank))
            # Drop stale positions: a lower-rank merge may have consumed a symbol since its pair was indexed.
            starts = starts[
                (symbols[starts] == left) & (symbols[next_pos[starts]] == right)
            ]
            if not len(starts):
                continue
            if left == right:
                starts = _drop_overlapping_pairs(np.unique(starts), next_pos)
            right_pos = next_pos[starts]
            symbols[starts], symbols[right_pos] = merged, _NO_SYMBOL
            next_pos[starts] = next_pos[right_pos]
            prev_pos[next_pos[starts]] = starts
            index_pairs(np.concatenate([prev_pos[starts], starts]))

        has_symbol = symbols != _NO_SYMBOL
        return build_list_column(
            lengths_to_offsets(has_symbol)[offsets], symbols[has_symbol]
        )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of ids into an int64 key, which is negative if either id is ``_NO_SYMBOL``."""
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(starts: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of a repeated symbol, starting with the first."""
    indices = np.arange(len(starts))
    is_run_start = np.append(True, next_pos[starts[:-1]] != starts[1:])
    return starts[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]


def _segments(texts: pa.Array) -> pa.ListArray:
    """Split each text at guaranteed word boundaries: before whitespace, and between a letter and punctuation."""
    data, offsets = flatten_binary_column(texts)
    candidates = np.flatnonzero(
        is_space(data) | np.isin(data, np.frombuffer(b".,:;!?", np.uint8), kind="sort")
    )
    prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
    )
    # Non-ASCII whitespace starts with byte C2, E1, E2 or E3. C3 is the lead byte of Latin letters, × and ÷.
    after_non_space = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    lowered = prev1 | 0x20
    after_letter = (lowered >= ord("a")) & (lowered <= ord("z")) | (prev2 == 0xC3) & (
        lowered != 0xB7
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        is_space(data[candidates]), after_non_space, after_letter
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return build_list_column(
        np.searchsorted(bounds, offsets),
        build_binary_column(bounds, data).view(pa.string()),
    )


def _concat_lists_by_group(
    lists: pa.ListArray, group_offsets: pa.Array
) -> pa.ListArray:
    """Concatenate the lists between consecutive ``group_offsets`` into one list per group."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _token_to_bytes(spelling: str) -> bytes:
    return spelling.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _check_options(config: dict) -> None:
    model = config["model"]
    if model.get("type", "BPE") != "BPE" or "ByteLevel" not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError("The tokenizer must be byte-level BPE")
    unsupported = [
        key
        for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(key)
    ]
    token_options = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    ]
    unsupported += [
        key
        for key in token_options
        if any(token[key] for token in config["added_tokens"])
    ]
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append("decoder")
    if unsupported:
        raise ValueError(f"Unsupported tokenizer options: {', '.join(unsupported)}")
