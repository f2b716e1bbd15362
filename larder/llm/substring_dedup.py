"""Remove passages that occur in an earlier document, using relative Lempel-Ziv parsing.

Documents are split into overlapping blocks of words, indexed by an anchor (see ``repeats``). Each
block is greedily factorized against a reference of all blocks from earlier documents with the same
anchor (Kuruppu, Puglisi and Zobel, 2010); no other block can share a window with it. An exact
duplicate of an earlier document's block is a single factor and is detected by its hash.
"""

import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import compress, count, groupby, pairwise
from operator import attrgetter, ne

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
    merge_spans,
)

_WORD_PATTERN = re.compile(rb"\S+")


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 10, max_bucket: int = 512
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur under a smaller ``doc_id``.

    The words and their trailing whitespace are removed from ``text``; other formatting is kept.
    ``n_words`` is the original word count, and ``spans`` holds the removed passages as merged,
    half-open ranges of word positions. Other columns are preserved unless they share these names.

    Rows with the same id are not deduplicated against each other, and null ids sort last. Null text
    is treated as empty. ``anchor_words`` and ``max_bucket`` affect performance but not the result.
    """
    search = RepeatSearch(
        split=bytes.split,
        join=b" ".join,
        hashes=word_hashes,
        search=_search_buckets,
        earlier_only=True,
        window=min_words,
        anchor=anchor_words,
        max_bucket=max_bucket,
    )

    def remove_spans(texts, raw_spans):
        data = to_utf8_bytes(texts)
        spans = list(map(marked_runs, raw_spans.to_pylist()))
        return (
            list(map(_remove_words, data, spans)),
            [len(text.split()) for text in data],
            spans,
        )

    output_schema = f"text string, n_words long, spans {SPANS_TYPE}"
    return with_computed_columns(
        search.mark(docs), remove_spans, ["text", "spans"], output_schema
    )


class ReferenceIndex:
    """A sorted suffix index of the reference blocks used for factorization."""

    def __init__(self):
        self._suffixes: list[list[bytes]] = []

    def add(self, words: list[bytes]) -> None:
        for start in range(len(words)):
            insort(self._suffixes, words[start:])

    def longest_match(self, words: list[bytes]) -> int:
        """Return the length of the longest prefix of ``words`` found in any indexed block."""
        index = bisect_left(self._suffixes, words)
        neighbours = self._suffixes[max(index - 1, 0) : index + 1]
        return max(
            [_common_prefix_length(words, suffix) for suffix in neighbours], default=0
        )

    def factors(self, words: list[bytes]) -> Iterator[Span]:
        """Yield the greedy factorization of ``words``. An unmatched word gives an empty factor."""
        start = 0
        while self._suffixes and start < len(words):
            length = self.longest_match(words[start:])
            yield start, start + length
            start += max(length, 1)

    def duplicate_spans(self, words: list[bytes], window: int) -> list[Span]:
        """Return the spans of ``words`` covered by windows found in any indexed block.

        Factors of at least ``window`` words qualify directly. The greedy parse can also split a
        matching window, but only once, as the next factor then extends at least to its end. So
        windows that cross a boundary and fit within its two factors are checked as well.
        """
        factors = list(self.factors(words))
        spans = [(start, end) for start, end in factors if end - start >= window]
        for (start, boundary), (_, end) in pairwise(factors):
            for pos in range(
                max(start, boundary - window) + 1, min(boundary, end - window + 1)
            ):
                if self.longest_match(words[pos : pos + window]) == window:
                    spans.append((pos, pos + window))
        return merge_spans(spans)


def _search_buckets(
    buckets: Iterator[Iterator[Block]], window: int
) -> Iterator[tuple[Block, Span]]:
    for bucket in buckets:
        reference, span_cache = ReferenceIndex(), {}
        for _, doc_blocks in groupby(bucket, attrgetter("doc_rank")):
            for data in span_cache:
                reference.add(data.split())
            span_cache = {}
            for block in doc_blocks:
                if block.data not in span_cache:
                    span_cache[block.data] = reference.duplicate_spans(
                        block.data.split(), window
                    )
                yield from ((block, span) for span in span_cache[block.data])


def _common_prefix_length(left: list[bytes], right: list[bytes]) -> int:
    return next(compress(count(), map(ne, left, right)), min(len(left), len(right)))


def _remove_words(text: bytes, runs: list[Span]) -> str:
    if runs:
        offsets = [*(word.start() for word in _WORD_PATTERN.finditer(text)), len(text)]
        text = cut_out(text, [(offsets[start], offsets[end]) for start, end in runs])
    return text.decode(errors="replace")
