"""Backtracking byte-level BPE that produces the same tokens as applying merges in rank order.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*, meaning that encoding their concatenation yields the same two tokens (Berglund and
van der Merwe, 2023). The encoder takes the longest matching token, falls back to shorter ones until
one is compatible with the previous token, and backtracks if none is. No position is tried twice,
so it runs in linear time.
"""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from larder.llm.batches import to_utf8_bytes, with_computed_columns

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Byte-level pre-tokenization regex, which splits text into pieces before merging. The placeholders
# are the letter, number and whitespace character classes.
_PRETOKENIZE_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

# Bytes that tokenizer files store as is. All others are mapped to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")

# Long texts are pre-tokenized in chunks. A space after a visible character always starts a new
# piece, so it is a safe chunk boundary.
_CHUNK_PATTERN = re.compile(r"(?s).{65536}.*?[!-~](?= )|.+")

# Unicode planes beyond the first four contain no letters, numbers or whitespace.
_MAX_CLASSIFIED_CODE_POINT = 0x3FFFF

# Capacity of a codec's piece and pair caches, and the maximum length of a cached piece.
_CACHE_MAX_ENTRIES = 1 << 19
_CACHE_MAX_KEY_CHARS = 64


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes, merge pairs and special tokens.

    Ids 0 to 255 are single bytes, the merges follow in rank order, and the special tokens are last.
    """

    tokens: Sequence[bytes]
    merges: Sequence[tuple[int, int]]
    special_tokens: Sequence[str] = ()

    def with_special_tokens(self, tokens: Iterable[str]) -> "Vocabulary":
        """Return a copy with any missing special ``tokens`` assigned the next available ids."""
        return replace(
            self, special_tokens=tuple(dict.fromkeys([*self.special_tokens, *tokens]))
        )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a ``tokenizers`` JSON file, defaulting to ``DEFAULT_TOKENIZER`` in ``TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    config = json.loads(file.read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    token_to_id = config["model"]["vocab"]
    merges = [
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    ]
    added_tokens = sorted(config["added_tokens"], key=lambda token: token["id"])
    ids = [token_to_id[left + right] for left, right in merges] + [
        token["id"] for token in added_tokens
    ]
    if ids != list(range(256, 256 + len(ids))):
        raise ValueError(f"the ids of {file} do not follow the order of its merges")

    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = {256 + i: value for i, value in enumerate(non_printable)}
    token_strings = sorted(token_to_id, key=token_to_id.get)[: 256 + len(merges)]
    return Vocabulary(
        [token.translate(byte_decoder).encode("latin-1") for token in token_strings],
        [(token_to_id[left], token_to_id[right]) for left, right in merges],
        tuple(token["content"] for token in added_tokens),
    )


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with ``token_ids``, overwriting any existing ``token_ids`` column.

    No tokens are added or truncated, and special token strings are encoded as their special ids.
    Rows are encoded independently, and null text yields an empty list.
    """
    get_codec = broadcast_codec(docs.sparkSession, vocabulary)

    def encode_batch(texts):
        return [get_codec().encode_all(texts)]

    return with_computed_columns(
        docs, encode_batch, ["text"], "token_ids array<int>", drop=["text"]
    )


def decode_tokens(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, including special tokens.

    Null lists, null ids and unknown ids decode to empty text. Invalid UTF-8 becomes U+FFFD.
    """
    get_codec = broadcast_codec(encoded_df.sparkSession, vocabulary)
    return with_computed_columns(
        encoded_df, lambda ids: [get_codec().decode(ids)], ["token_ids"], "text string"
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run the equivalent of ``encode_texts`` then ``decode_tokens`` with one worker per task."""
    get_codec = broadcast_codec(docs.sparkSession, vocabulary)

    def round_trip_batch(texts):
        ids = get_codec().encode_all(texts)
        return ids, get_codec().decode(ids)

    return with_computed_columns(
        docs, round_trip_batch, ["text"], "token_ids array<int>, text string"
    )


def broadcast_codec(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], "Codec"]:
    """Broadcast the vocabulary and return a function that tasks call to get the codec.

    Broadcasting is safe because the vocabulary does not grow with the data. The codec is cached in
    the worker's copy of the broadcast variable, so later tasks reuse it.
    """
    patterns, broadcast = piece_patterns(), spark.sparkContext.broadcast(
        (vars(vocabulary), [])
    )

    def get_codec() -> Codec:
        fields, codec_cache = broadcast.value
        if not codec_cache:
            codec_cache.append(Codec(Vocabulary(**fields), patterns))
        return codec_cache[0]

    return get_codec


class Codec:
    """Worker-local BPE encoder and decoder."""

    def __init__(self, vocabulary: Vocabulary, patterns: tuple[str, str]):
        self._vocabulary = vocabulary
        self._patterns = patterns
        self._pieces: _BoundedCache | None = None
        special_tokens = vocabulary.special_tokens
        self._special_ids = {
            token: len(vocabulary.tokens) + i for i, token in enumerate(special_tokens)
        }
        longest_first = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._special = re.compile(f"({longest_first or '(?!)'})")
        # Token bytes are stored in one buffer with offsets. Unknown ids map to the empty last entry.
        self._spellings = pa.array(
            [*vocabulary.tokens, *map(str.encode, special_tokens), b""]
        )

    def encode(self, text: str) -> np.ndarray:
        if self._pieces is None:
            encode_piece = _BacktrackingEncoder(self._vocabulary).encode
            self._pieces = _BoundedCache(
                encode_piece, lambda piece: len(piece) <= _CACHE_MAX_KEY_CHARS
            )
        pattern = self._patterns[bool(_NON_BMP_PATTERN.search(text))]
        packed_ids = bytearray()
        for i, segment in enumerate(self._special.split(text)):
            if i % 2:
                packed_ids += np.int32(self._special_ids[segment]).tobytes()
                continue
            for chunk in _CHUNK_PATTERN.findall(segment):
                packed_ids += b"".join(
                    map(self._pieces.__getitem__, re.findall(pattern, chunk))
                )
        return np.frombuffer(packed_ids, np.int32)

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        id_lists = [
            self.encode(text.decode(errors="replace")) for text in to_utf8_bytes(texts)
        ]
        return pa.array(id_lists, pa.list_(pa.int32()))

    def spell(self, ids: np.ndarray) -> bytes:
        """Decode in-vocabulary ids to bytes. Much cheaper than ``decode`` for a single sequence."""
        token_bytes = self._spellings.take(ids)
        return bytes(token_bytes.buffers()[2] or b"")[: token_bytes.total_values_length]

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        unknown_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = np.cumsum([0, *id_lists.value_lengths().fill_null(0).to_pylist()])
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
        return [text.decode(errors="replace") for text in texts.to_pylist()]


class _BacktrackingEncoder:
    """BPE encoder for individual pre-tokenized pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self._n_tokens = len(vocabulary.tokens)
        self._lengths = list(map(len, vocabulary.tokens))
        self._halves = [None] * 256 + list(vocabulary.merges)
        self._merged = {pair: 256 + rank for rank, pair in enumerate(vocabulary.merges)}
        self._compatible = _BoundedCache(
            lambda pair: self._stay_apart(*divmod(pair, self._n_tokens))
        )

        # Exclude tokens that merging in rank order can never produce.
        reachable = set(range(256))
        for (left, right), token in self._merged.items():
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right, until=token)
            ):
                reachable.add(token)
        bytes_to_id = {vocabulary.tokens[token]: token for token in reachable}

        # Store tokens reversed, so that scanning a piece backwards reports token start positions.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._shorter = [None] * self._n_tokens
        for token_bytes, token in bytes_to_id.items():
            self._automaton.add_word(token_bytes[::-1].decode("latin-1"), token)
            prefixes = (
                token_bytes[:size] for size in range(len(token_bytes) - 1, 0, -1)
            )
            self._shorter[token] = next(
                (bytes_to_id[prefix] for prefix in prefixes if prefix in bytes_to_id),
                None,
            )
        self._automaton.make_automaton()

    def encode(self, piece: str) -> bytes:
        """Return the piece's token ids as packed 32-bit integers."""
        lengths = self._lengths
        prefix_tokens = self._shorter
        compatible = self._compatible
        reversed_piece = piece.encode()[::-1].decode("latin-1")
        # Positions are offsets from the end of the piece. The first match at each is the longest.
        longest_matches, pos = [], -1
        for match_pos, token in self._automaton.iter(reversed_piece):
            if match_pos > pos:
                longest_matches.append(token)
                pos = match_pos

        tokens, dead_ends = array("i"), set()
        token = longest_matches[pos]
        while True:
            next_pos = pos - lengths[token]
            if next_pos not in dead_ends and (
                not tokens or compatible[tokens[-1] * self._n_tokens + token]
            ):
                tokens.append(token)
                if next_pos < 0:
                    return tokens.tobytes()
                pos, token = next_pos, longest_matches[next_pos]
            elif prefix_tokens[token] is not None:
                token = prefix_tokens[token]
            else:
                dead_ends.add(pos)
                token = tokens.pop()
                pos += lengths[token]

    def _stay_apart(self, left: int, right: int, until: int | None = None) -> bool:
        """Return True if no merge ranked before ``until`` crosses the ``left``/``right`` boundary.

        Undoes the merges that produced both tokens in reverse rank order. At each step, the pair at
        the boundary must not merge before the merge just undone. Ties go to the leftmost merge.
        """
        no_merge = self._n_tokens
        until = until or no_merge
        while self._merged.get((left, right), no_merge) >= until:
            if left < 256 and right < 256:
                return True
            if left > right:
                until, left = left, self._halves[left][1]
            else:
                until, right = right + 1, self._halves[right][0]
        return False


class _BoundedCache(dict):
    """A cache that computes missing values on demand and evicts all entries when full."""

    def __init__(self, compute: Callable, should_cache: Callable | None = None):
        self._compute = compute
        self._is_worth_keeping = should_cache

    def __missing__(self, key):
        value = self._compute(key)
        if self._is_worth_keeping is None or self._is_worth_keeping(key):
            if len(self) >= _CACHE_MAX_ENTRIES:
                self.clear()
            self[key] = value
        return value


@cache
def piece_patterns() -> tuple[str, str]:
    """Return two pre-tokenization patterns: a faster one for BMP-only text and one for any text.

    Character classes depend on the Unicode version, so they are derived from the regex engine that
    tokenizer files target.
    """
    characters = "".join(
        map(chr, [*range(0xD800), *range(0xE000, _MAX_CLASSIFIED_CODE_POINT + 1)])
    )
    runs_by_class = {
        name: Split(Regex(f"[^{char_class}]+"), "removed").pre_tokenize_str(characters)
        for name, char_class in _CHAR_CLASSES.items()
    }

    def build_pattern(max_code_point: int) -> str:
        ranges = {
            name: "".join(
                f"{run[0]}-{run[-1]}"
                for run, _ in runs
                if ord(run[0]) <= max_code_point
            )
            for name, runs in runs_by_class.items()
        }
        return _PRETOKENIZE_PATTERN.format(**ranges)

    return build_pattern(0xFFFF), build_pattern(_MAX_CLASSIFIED_CODE_POINT)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    )
