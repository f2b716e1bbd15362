"""Near-duplicate detection by SimHash and pigeonhole blocks (Manku, Jain and Das Sarma, 2007).

When split into blocks of bits, two fingerprints within Hamming distance ``k`` differ in at most
``k`` blocks. Fingerprints are self-joined on every combination of all but ``k`` blocks, and each
candidate pair's distance is verified. Fingerprints are deduplicated first, so copies add no cost.
"""

from collections.abc import Callable
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct
from xxhash import xxh64_intdigest

from larder.llm import documents
from larder.llm.batches import to_utf8_bytes, with_computed_columns
from larder.llm.components import connected_components
from larder.llm.documents import ROW_KEY
from larder.operators.lookup import join_sparse_matches
from larder.runtime import cut_lineage, working_tables

_SEED = 42

# Number of blocks in each join key. At distance 2 this gives ten tables with keys of about
# 38 bits, so random collisions are rare even among ten billion documents.
_KEY_BLOCKS = 3

_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    A-Z are lowercased. Text with too few words forms one shingle, and text with none returns zero.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are linked if they differ in at most ``max_distance`` bits, and each connected
    component is identified by its smallest id. Null and blank texts have fingerprint zero, which
    is linked like any other. ``component_id`` is null only if every id in the component is null.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return members.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, preserving all columns.

    The row with the smallest id is kept, with null ids ordered last. Ties are broken by the lowest
    text hash, and exact duplicates are reduced to one row.

    The keys of the rows to drop are sent to the documents, so texts without a duplicate do not
    need to be shuffled.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance)
    is_first = expr("doc_rank = first.doc_rank AND text_key = first.text_key")
    key_counts = members.groupBy(*ROW_KEY, is_first.alias("is_first")).count()
    duplicate_keys = cut_lineage(
        key_counts.filter("count > 1 OR NOT is_first").drop("count")
    )
    rows = documents.with_row_key(docs)
    deduped = join_sparse_matches(
        rows, duplicate_keys.select(*ROW_KEY), ROW_KEY, "left_anti"
    )

    # Exact duplicates of a canonical row share its key, so the anti join drops all. Restore one.
    restore_keys = duplicate_keys.filter("is_first").select(*ROW_KEY)
    if not restore_keys.isEmpty():
        deduped = deduped.unionByName(
            join_sparse_matches(rows, restore_keys, ROW_KEY).dropDuplicates(ROW_KEY)
        )
    return deduped.select("row.*")


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    materialize: Callable[[DataFrame], DataFrame],
    max_bucket: int = 128,
) -> DataFrame:
    """Return all pairs ``a < b`` of distinct ``fingerprint`` values within ``max_distance`` bits.

    Buckets with more than ``max_bucket`` members are not joined directly. They are recursively
    split on their unmasked bits until all buckets are small enough, without losing any pairs.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be between 0 and 15")
    # Buckets with only max_distance free bits cannot be split, and never exceed this size.
    is_oversized = col("count") > max(max_bucket, 2**max_distance)
    members, masks = fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("parent")
    ), [0]
    levels = []
    while masks:
        splits = (
            f"{mask}L, array({_refine_masks_sql(mask, max_distance)})" for mask in masks
        )
        tables = members.withColumn(
            "mask", expr(f"explode(map({', '.join(splits)})[parent])")
        )
        entries = tables.selectExpr("fingerprint", "mask", "fingerprint & mask AS key")
        if len(masks) > 1:
            entries = materialize(entries.distinct())
        sizes = materialize(entries.groupBy("mask", "key").count().filter("count > 1"))
        collisions = materialize(entries.join(sizes, ["mask", "key"]))
        levels.append(
            collisions.filter(~is_oversized).select(lit(len(levels)), *entries.columns)
        )
        members = collisions.filter(is_oversized).select(
            "fingerprint", col("mask").alias("parent")
        )
        masks = [
            row.mask
            for row in sizes.filter(is_oversized).select("mask").distinct().collect()
        ]

    buckets = reduce(DataFrame.union, levels)
    left, right = (buckets.toDF("level", side, "mask", "key") for side in "ab")
    pairs = left.join(right, ["level", "mask", "key"])
    return (
        pairs.filter(f"a < b AND bit_count(a ^ b) <= {max_distance}")
        .select("a", "b")
        .distinct()
    )


def _refine_masks_sql(mask: int, max_distance: int) -> str:
    """Return SQL for every extension of ``mask`` that leaves ``max_distance`` blocks unmasked."""
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    n_blocks = min(max_distance + _KEY_BLOCKS, len(free_bits))
    blocks = [sum(free_bits[start::n_blocks]) for start in range(n_blocks)]
    unmasked = np.array(
        [sum(subset) for subset in combinations(blocks, max_distance)], np.uint64
    )
    return ", ".join(f"{refined_mask}L" for refined_mask in (~unmasked).view(np.int64))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, id, fingerprint and its group's canonical key and id as ``first``."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def hash_texts(texts):
        return [[fingerprint(text, shingle_words) for text in to_utf8_bytes(texts)]]

    texts = docs.select(*documents.row_key(), documents.doc_id(), documents.text())
    rows = cut_lineage(
        with_computed_columns(
            texts, hash_texts, ["text"], "fingerprint long", drop=["text"]
        )
    )
    with working_tables(docs.sparkSession) as materialize:
        first = F.min(struct(*ROW_KEY, "doc_id")).alias("first")
        vertices = materialize(rows.groupBy("fingerprint").agg(first))
        roots = connected_components(
            find_near_duplicate_pairs(vertices, max_distance, materialize), materialize
        )
        joined = vertices.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
        components = materialize(
            joined.withColumn("root", coalesce("root", "fingerprint"))
        )
        canonical_rows = materialize(
            components.groupBy("root").agg(F.min("first").alias("first"))
        )
        groups = cut_lineage(
            components.drop("first").join(canonical_rows, "root").drop("root")
        )
    return rows.join(groups, "fingerprint")
