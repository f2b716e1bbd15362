"""Co-locate identical windows of a corpus without shuffling every position.

A window's *anchor* is its q-gram with the lowest hash (its minimizer), so identical windows have
the same anchor. Adjacent windows usually share an anchor and are grouped into one *block* of text,
and blocks with the same anchor form a *bucket*. Every repeat lies within a bucket, so buckets can
be searched independently, and nearly all of them contain a single block and need no search.

Only hashes and positions are shuffled at first. Identical blocks are counted rather than compared,
and text is fetched for one block per content hash. An oversized bucket, such as one at the edge of
a passage quoted by millions of documents, is split again with a longer q-gram; by the third round
the q-gram is the whole window. Blocks are considered identical if two 64-bit hashes match.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from math import isqrt
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, count, lit, struct
from xxhash import xxh3_64_intdigest

from larder.llm import documents
from larder.llm.batches import map_slices, map_partition_rows
from larder.llm.documents import ROW_KEY, ROW_KEY_SCHEMA
from larder.llm.hashing import ngram_hashes, sliding_minimum
from larder.runtime import cut_lineage, working_tables

SPANS_TYPE = "array<struct<start: long, end: long>>"

# Hash long texts in batches of this many windows so that the arrays fit in the CPU cache.
_WINDOWS_PER_BATCH = 1 << 15

Span = tuple[int, int]


class Block(NamedTuple):
    """A slice of a row's text, with ``data`` beginning at symbol offset ``start``."""

    doc_rank: int
    text_key: int
    start: int
    data: bytes


@dataclass(frozen=True)
class RepeatSearch:
    """A search for repeated windows, with configurable tokenization and bucket search.

    ``split`` tokenizes a text into symbols, ``join`` reassembles them, and ``hashes`` hashes each
    symbol. ``search`` takes buckets, each with its blocks in document order, and yields blocks
    with their repeated spans. With ``earlier_only``, a window is a repeat if it occurs in a
    document of lower rank; otherwise, if it occurs at any other position.
    """

    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    hashes: Callable[[Sequence], np.ndarray]
    search: Callable[[Iterator[Iterator[Block]], int], Iterable[tuple[Block, Span]]]
    earlier_only: bool
    window: int
    anchor: int
    max_bucket: int

    def __post_init__(self):
        if min(self.window, self.anchor, self.max_bucket) < 1:
            raise ValueError("window, anchor and bucket sizes must be at least 1")

    def mark(self, docs: DataFrame) -> DataFrame:
        """Add an unordered ``spans`` column covering repeated windows, null if there are none."""
        origin = lit(0).cast("long")
        data = documents.text().cast("binary")
        texts = docs.select(
            *documents.row_key(), origin.alias("origin"), data.alias("data")
        )
        max_grams = max(self.window - self.anchor + 1, 1)
        spans, buckets = [], []
        with working_tables(docs.sparkSession) as materialize:
            for n_grams in dict.fromkeys([max_grams, isqrt(max_grams), 1]):
                blocks = self._shared(
                    materialize(self._cut(texts, n_grams)), materialize
                )
                spans.append(blocks.filter("is_copy").select(*ROW_KEY, "start", "end"))
                fetched = materialize(self._fetch(texts, blocks.filter("is_needed")))
                is_oversized = (col("n_distinct") > self.max_bucket) & lit(n_grams > 1)
                buckets.append(fetched.filter(~is_oversized))
                texts = fetched.filter(is_oversized).selectExpr(
                    *ROW_KEY, "start AS origin", "data"
                )
                if texts.isEmpty():
                    break
            spans.append(self._search(reduce(DataFrame.union, buckets)))
            span_set = collect_set(struct("start", "end")).alias("spans")
            doc_spans = cut_lineage(
                reduce(DataFrame.union, spans).groupBy(*ROW_KEY).agg(span_set)
            )
        return documents.join_results(docs, doc_spans, "spans")

    def _cut(self, texts: DataFrame, n_grams: int) -> DataFrame:
        """Split texts into blocks, omitting their data. Each window has ``n_grams`` q-grams."""

        def compute_blocks(ranks, keys, origins, data):
            batches = []
            for row, (origin, text) in enumerate(
                zip(origins.to_pylist(), data.to_pylist())
            ):
                symbols = self.split(text)
                for pos in range(0, len(symbols) - self.window + 1, _WINDOWS_PER_BATCH):
                    hashes = self.hashes(
                        symbols[pos : pos + _WINDOWS_PER_BATCH + self.window - 1]
                    )
                    blocks = _blocks(hashes, origin + pos, self.window, n_grams)
                    batches.append((np.full(len(blocks[0]), row), *blocks))
            if not batches:
                return []
            rows, *blocks = map(np.concatenate, zip(*batches))
            return [ranks.take(rows), keys.take(rows), origins.take(rows), *blocks]

        fields = "origin long, start long, end long, bucket long, content long, echoes boolean"
        return map_slices(texts, compute_blocks, f"{ROW_KEY_SCHEMA}, {fields}")

    def _shared(
        self, blocks: DataFrame, materialize: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return blocks that may contain a repeat, flagging exact duplicates and those to search.

        Each aggregate is materialized before the join so that Spark can split skewed join keys.
        """
        content_stats = materialize(
            blocks.groupBy("bucket", "content").agg(
                count("*").alias("n_copies"),
                F.min("doc_rank").alias("first_rank"),
                F.max(col("echoes") & lit(not self.earlier_only)).alias("echoes"),
            )
        )
        bucket_stats = content_stats.groupBy("bucket").agg(
            count("*").alias("n_distinct"),
            F.sum("n_copies").alias("n_blocks"),
            F.max("echoes").alias("echoes"),
        )
        candidates = materialize(
            bucket_stats.filter("n_blocks > 1 OR echoes").drop("echoes")
        )
        duplicates = content_stats.filter("n_copies > 1").select(
            "bucket", "content", "first_rank"
        )
        joined = blocks.join(candidates, "bucket").join(
            duplicates, ["bucket", "content"], "left"
        )

        is_later = coalesce(col("doc_rank") > col("first_rank"), lit(False))
        needs_search = (col("n_distinct") > 1) | (col("n_blocks") == 1)
        flags = {
            "is_copy": is_later if self.earlier_only else col("first_rank").isNotNull(),
            "is_needed": needs_search & ~is_later,
        }
        return materialize(
            joined.withColumns(flags).drop("content", "echoes", "first_rank")
        )

    def _fetch(self, texts: DataFrame, blocks: DataFrame) -> DataFrame:
        """Join blocks back to their source texts and extract their data."""

        def extract_blocks(rows):
            for rank, key, origin, text, locations in rows:
                symbols = self.split(text)
                for bucket, n_distinct, start, end in locations:
                    data = self.join(symbols[start - origin : end - origin])
                    yield bucket, n_distinct, rank, key, start, data

        location = array("bucket", "n_distinct", "start", "end")
        lookup = blocks.groupBy(*ROW_KEY, "origin").agg(
            collect_set(location).alias("places")
        )
        schema = (
            f"bucket long, n_distinct long, {ROW_KEY_SCHEMA}, start long, data binary"
        )
        return map_partition_rows(
            texts.join(lookup, [*ROW_KEY, "origin"]), extract_blocks, schema
        )

    def _search(self, blocks: DataFrame) -> DataFrame:
        def find_spans(rows):
            groups = groupby(rows, itemgetter(0))
            buckets = ((Block(*row[1:]) for row in bucket) for _, bucket in groups)
            for block, (start, end) in self.search(buckets, self.window):
                yield block.doc_rank, block.text_key, block.start + start, block.start + end

        partitioned = blocks.select("bucket", *Block._fields).repartition("bucket")
        ordered = partitioned.sortWithinPartitions("bucket", "doc_rank")
        return map_partition_rows(
            ordered, find_spans, f"{ROW_KEY_SCHEMA}, start long, end long"
        )


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def marked_runs(marks: list[dict] | None) -> list[Span]:
    """Return the merged spans for one value of the ``spans`` column."""
    return merge_spans((span["start"], span["end"]) for span in marks or ())


def cut_out(data: bytes, runs: Sequence[Span]) -> bytes:
    """Remove the byte ranges in ``runs`` from ``data``. They must be sorted and disjoint."""
    bounds = [0, *(bound for span in runs for bound in span), len(data)]
    return b"".join(data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def _blocks(
    hashes: np.ndarray, origin: int, window: int, n_grams: int
) -> tuple[np.ndarray, ...]:
    """Return each block's start, end, anchor, content hash and whether its anchor recurs nearby.

    A window can repeat within a block only if the block's anchor recurs.
    """
    gram_hashes = ngram_hashes(hashes, window - n_grams + 1)
    anchors = sliding_minimum(gram_hashes, n_grams)
    boundaries = (np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()
    runs = zip([0, *boundaries], [*boundaries, len(anchors)])
    starts = [start for first, stop in runs for start in range(first, stop, n_grams)]
    ends = [start + window - 1 for start in (*starts[1:], len(anchors))]
    content_hashes = [
        xxh3_64_intdigest(hashes[start:end]) for start, end in zip(starts, ends)
    ]

    buckets = anchors[starts]
    candidates = np.sort(gram_hashes[gram_hashes <= buckets.max()])
    anchor_recurs = (
        candidates.searchsorted(buckets, "right") - candidates.searchsorted(buckets) > 1
    )
    return (
        np.array(starts) + origin,
        np.array(ends) + origin,
        buckets.view(np.int64),
        np.array(content_hashes, np.uint64).view(np.int64),
        anchor_recurs,
    )
