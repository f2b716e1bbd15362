"""Remove long duplicate byte strings using suffix arrays.

The suffixes of the corpus are partitioned into buckets by q-gram (see ``repeats``). Each task sorts
the suffixes of its buckets by bucket-pointer refinement (Schürmann and Stoye, 2007), which makes
identical strings adjacent.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from larder.llm.batches import to_utf8_bytes, with_computed_columns
from larder.llm.hashing import word_hashes
from larder.llm.repeats import (
    SPANS_TYPE,
    Block,
    RepeatSearch,
    Span,
    cut_out,
    marked_runs,
)

_BYTE_HASHES = word_hashes([bytes([value]) for value in range(256)])

# Length of the q-grams used for a task's initial buckets: one machine word.
_Q = 8

_BYTES_PER_ARRAY = 1 << 17
_SUFFIXES_PER_REFINEMENT = 1 << 13


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, anchor_bytes: int = 64, max_bucket: int = 512
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, even if they overlap or share a document. Matches never cross
    documents. ``text`` is replaced by ``n_bytes`` (its UTF-8 length), ``spans`` (the removed byte
    ranges, merged and half-open) and ``kept_bytes``, which is binary because a span may end inside
    a character. Other columns are preserved unless they share these names.

    Each row is a separate document regardless of id, so duplicate rows match each other. Null text
    is treated as empty. ``anchor_bytes`` and ``max_bucket`` affect performance but not the result.
    """
    search = RepeatSearch(
        split=bytes,
        join=bytes,
        hashes=lambda data: _BYTE_HASHES.take(np.frombuffer(data, np.uint8)),
        search=_search_buckets,
        earlier_only=False,
        window=min_bytes,
        anchor=anchor_bytes,
        max_bucket=max_bucket,
    )

    def remove_spans(texts, raw_spans):
        data = to_utf8_bytes(texts)
        spans = list(map(marked_runs, raw_spans.to_pylist()))
        return list(map(len, data)), spans, list(map(cut_out, data, spans))

    output_schema = f"n_bytes long, spans {SPANS_TYPE}, kept_bytes binary"
    return with_computed_columns(
        search.mark(docs), remove_spans, ["text", "spans"], output_schema, drop=["text"]
    )


def build_suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Return the offsets of all suffixes, sorted by at least their first ``depth`` bytes.

    A suffix's pointer is the start index of its bucket in the array. Suffixes in a bucket share a
    known prefix, so they are sorted by the pointers of the suffixes that follow that prefix.
    Pointers are updated immediately, so each step reuses all the sorting done so far.
    """
    size = len(data)
    suffixes = np.arange(size)
    # Positions past the end sort first, so a shorter suffix precedes a longer one.
    pointers = np.concatenate([np.zeros(size, np.int64), -1 - np.arange(_Q)])
    common_lengths = np.zeros(size + _Q, np.int64)

    def refine_buckets(
        slots: np.ndarray, keys: np.ndarray, prefix_lens: np.ndarray
    ) -> np.ndarray:
        """Sort whole buckets by ``keys`` and return the slots that need further refinement."""
        order = keys.argsort()
        members = suffixes[slots][order]
        keys = keys[order]
        prefix_lens = prefix_lens[order]
        is_boundary = np.ones(len(slots) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        suffixes[slots] = members
        pointers[members] = np.maximum.accumulate(slots * is_boundary[:-1])
        common_lengths[members] = prefix_lens
        return slots[~(is_boundary[:-1] & is_boundary[1:]) & (prefix_lens < depth)]

    qgrams = np.ndarray(size, ">u8", data + bytes(_Q), strides=1).astype(np.uint64)
    unsorted = refine_buckets(np.arange(size), qgrams, np.full(size, _Q))
    batch_starts = pointers[suffixes[unsorted[::_SUFFIXES_PER_REFINEMENT]]]
    for slots in np.split(unsorted, unsorted.searchsorted(batch_starts)):
        while len(slots):
            members = suffixes[slots]
            prefix_lens = common_lengths[members]
            next_pos = members + prefix_lens
            keys = (pointers[members] << 32) + pointers[next_pos]
            slots = refine_buckets(
                slots, keys, np.minimum(prefix_lens + common_lengths[next_pos], depth)
            )
    return suffixes


def _search_buckets(
    buckets: Iterator[Iterator[Block]], window: int
) -> Iterator[tuple[Block, Span]]:
    """Batch small buckets into one suffix array. Duplicate blocks are already marked as repeats."""
    blocks, size = [], 0
    for bucket in buckets:
        unique_blocks = {block.data: block for block in bucket}
        blocks.extend(unique_blocks.values())
        size += sum(map(len, unique_blocks))
        if size >= _BYTES_PER_ARRAY:
            yield from _find_repeated_spans(blocks, window)
            blocks, size = [], 0
    if blocks:
        yield from _find_repeated_spans(blocks, window)


def _find_repeated_spans(
    blocks: list[Block], window: int
) -> Iterator[tuple[Block, Span]]:
    # The separator byte stops spans from merging across blocks; no window includes it.
    data = b"\0".join(block.data for block in blocks) + b"\0"
    sizes = np.array([len(block.data) + 1 for block in blocks])
    ends = sizes.cumsum()
    has_full_window = np.repeat(ends - 1, sizes) - np.arange(len(data)) >= window

    suffixes = build_suffix_array(data, window)
    starts = suffixes[has_full_window[suffixes]]
    last_bytes = np.frombuffer(data, np.uint8)[starts + window - 1]
    candidates = np.flatnonzero(last_bytes[:-1] == last_bytes[1:])
    windows = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=1)
    matches = candidates[windows[starts[candidates]] == windows[starts[candidates + 1]]]

    is_repeated = np.zeros(len(data), bool)
    is_repeated[starts[matches]] = is_repeated[starts[matches + 1]] = True
    runs = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2)
    block_indices = ends.searchsorted(runs[:, 0], "right")
    runs -= (ends - sizes)[block_indices, None]
    for block_index, (start, stop) in zip(block_indices.tolist(), runs.tolist()):
        yield blocks[block_index], (start, stop + window - 1)
