"""Deduplicate boilerplate lines across documents, such as menus, banners and licence notices.

Line hashes are counted once. Hashes found in more than one document are partitioned into shards.
Each shard is a minimal perfect hash over arrays of fingerprints, counts and the ids of the
documents that retain each line, at about 18 bytes per line. Documents then probe this index, and a
line with no matching fingerprint is unique.

If the index fits the broadcast budget, it is broadcast and the documents are never shuffled.
Otherwise it stays distributed and the probes are shuffled to its shards.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from xxhash import xxh3_128_digest

from larder.llm import documents
from larder.llm.batches import map_slices, to_utf8_bytes, with_computed_columns
from larder.llm.documents import ROW_KEY, ROW_KEY_SCHEMA
from larder.llm.perfect_hash import PerfectHash
from larder.operators.lookup import broadcast_if_small, fits_broadcast
from larder.runtime import cut_lineage, working_tables

_SHARD_SCHEMA = (
    "shard long, level_words array<long>, words binary, "
    "fingerprints binary, counts binary, keepers binary"
)
_OUTPUT_SCHEMA = "text string, n_lines long, n_dropped long"

# Counts are stored in 16 bits and saturate at this value.
_MAX_COUNT = 2**16 - 1

# Replaces null ids. It sorts lowest, so rows with an id take priority when retaining a line.
_NULL_ID_SENTINEL = -(2**63)


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    lines_per_shard: int = 1 << 16,
    probes_per_task: int = 1 << 20,
) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents, except where the id is largest.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and
    lowercasing A-Z, and are always kept if fewer than ``min_chars`` code points remain. ``text`` is
    replaced with the remaining lines, ``n_lines`` is the original line count and ``n_dropped`` is
    the number removed. Other columns are preserved unless they have one of these names.

    Each row counts as a document, all rows tied for the largest id keep the line, and null ids sort
    lowest. Null text is treated as empty and counts as one line. ``lines_per_shard`` and
    ``probes_per_task`` bound memory per task and do not affect the result.
    """
    if not 2 <= min_documents <= _MAX_COUNT:
        raise ValueError(f"min_documents must be between 2 and {_MAX_COUNT}")
    with working_tables(docs.sparkSession) as materialize:
        line_counts = materialize(_count_lines(docs, min_chars))
        n_shards = line_counts.filter("n_documents > 1").count() // lines_per_shard + 1
        line_counts = line_counts.withColumn("shard", pmod("high", lit(n_shards)))
        by_shard = line_counts.filter("n_documents > 1").groupBy("shard")
        shards = materialize(by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA))
        settings = _DedupSettings(min_chars, min_documents, n_shards)
        if fits_broadcast(shards):
            return _probe_broadcast(docs, shards, settings)
        n_salts = ceil(F.sum("n_documents") / probes_per_task).alias("n_lanes")
        return _probe_shuffled(
            docs,
            shards,
            materialize(line_counts.groupBy("shard").agg(n_salts)),
            settings,
        )


class _DedupSettings(NamedTuple):
    min_chars: int
    min_documents: int
    n_shards: int


class _Shard:
    """An index shard, deserialized from its stored row for lookups."""

    def __init__(self, row: Mapping):
        self.hash = PerfectHash(
            np.frombuffer(row["words"], np.uint64), row["level_words"]
        )
        self.fingerprints = np.frombuffer(row["fingerprints"], np.int64)
        self.counts = np.frombuffer(row["counts"], np.uint16)
        self.keepers = np.frombuffer(row["keepers"], np.int64)

    def must_drop(
        self, keys: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        slots = self.hash.slots(keys.view(np.uint64))
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == keys[:, 1])
        return (
            is_indexed
            & (self.counts[slots] >= min_documents)
            & (self.keepers[slots] != doc_ids)
        )


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = np.column_stack([lines["high"], lines["low"]])
    perfect_hash = PerfectHash.build(keys.view(np.uint64))
    order = perfect_hash.slots(keys.view(np.uint64)).argsort()
    counts = np.minimum(lines["n_documents"].to_numpy(), _MAX_COUNT).astype(np.uint16)
    row = {
        "shard": lines["shard"][0].as_py(),
        "level_words": perfect_hash.level_words,
        "words": perfect_hash.words.tobytes(),
        "fingerprints": keys[order, 1].tobytes(),
        "counts": counts[order].tobytes(),
        "keepers": lines["keeper"].to_numpy()[order].tobytes(),
    }
    return pa.Table.from_pylist([row])


class _Lines(NamedTuple):
    """Row index, document id, hash and line numbers of each distinct long line in each text."""

    rows: np.ndarray
    holders: np.ndarray
    keys: np.ndarray
    places: list[list[int]]


def _extract_long_lines(ids: pa.Array, texts: list[bytes], min_chars: int) -> _Lines:
    lines_per_doc, digests, positions = [], [], []
    for text in texts:
        positions_by_digest = {}
        for position, line in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            if (
                len(line) >= 4 * min_chars
                or len(line.decode(errors="replace")) >= min_chars
            ):
                positions_by_digest.setdefault(xxh3_128_digest(line), []).append(
                    position
                )
        lines_per_doc.append(len(positions_by_digest))
        digests.extend(positions_by_digest)
        positions.extend(positions_by_digest.values())
    rows = np.repeat(np.arange(len(texts)), lines_per_doc)
    doc_ids = ids.cast(pa.int64()).fill_null(_NULL_ID_SENTINEL).to_numpy()[rows]
    return _Lines(
        rows,
        doc_ids,
        np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2),
        positions,
    )


def _count_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    def hash_lines(ids, texts):
        lines = _extract_long_lines(ids, to_utf8_bytes(texts), min_chars)
        return *lines.keys.T, lines.holders

    texts = docs.select(documents.doc_id(), documents.text())
    lines = map_slices(texts, hash_lines, "high long, low long, holder long")
    return lines.groupBy("high", "low").agg(
        count("*").alias("n_documents"), F.max("holder").alias("keeper")
    )


def _probe_broadcast(
    docs: DataFrame, shards: DataFrame, settings: _DedupSettings
) -> DataFrame:
    index = docs.sparkSession.sparkContext.broadcast(
        [row.asDict() for row in shards.collect()]
    )

    def deduplicate_batch(ids, texts):
        utf8_texts = to_utf8_bytes(texts)
        lines = _extract_long_lines(ids, utf8_texts, settings.min_chars)
        shard_ids = lines.keys[:, 0] % settings.n_shards
        drop_positions = [[] for _ in utf8_texts]
        for row in index.value:
            indices = np.flatnonzero(shard_ids == row["shard"])
            drop_mask = _Shard(row).must_drop(
                lines.keys[indices], lines.holders[indices], settings.min_documents
            )
            for i in indices[drop_mask]:
                drop_positions[lines.rows[i]].extend(lines.places[i])
        return zip(*map(_remove_lines, utf8_texts, drop_positions))

    return with_computed_columns(
        docs, deduplicate_batch, ["doc_id", "text"], _OUTPUT_SCHEMA
    )


def _probe_shuffled(
    docs: DataFrame, shards: DataFrame, salt_counts: DataFrame, settings: _DedupSettings
) -> DataFrame:
    """Shuffle probes to their shards, salting and replicating shards with hot keys to limit skew."""

    def make_probes(ranks, keys, ids, texts):
        lines = _extract_long_lines(ids, to_utf8_bytes(texts), settings.min_chars)
        locations = ranks.take(lines.rows), keys.take(lines.rows), lines.places
        return (
            *locations,
            *lines.keys.T,
            lines.holders,
            lines.keys[:, 0] % settings.n_shards,
        )

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        locations = probes.select([*ROW_KEY, "places"])
        if not (probes.num_rows and shard.num_rows):
            return locations.slice(0, 0)
        keys = np.column_stack([probes["high"], probes["low"]])
        doc_ids = probes["holder"]
        index = _Shard(shard.to_pylist()[0])
        return locations.filter(
            index.must_drop(keys, doc_ids.to_numpy(), settings.min_documents)
        )

    def rewrite_texts(texts, drop_positions):
        return zip(
            *map(_remove_lines, to_utf8_bytes(texts), drop_positions.to_pylist())
        )

    location_schema = f"{ROW_KEY_SCHEMA}, places array<long>"
    texts = docs.select(*documents.row_key(), documents.doc_id(), documents.text())
    probes = map_slices(
        texts,
        make_probes,
        f"{location_schema}, high long, low long, holder long, shard long",
    )
    salt_counts = broadcast_if_small(salt_counts)
    salt = pmod(xxhash64("text_key", spark_partition_id()), "n_lanes")
    salted_probes = (
        probes.join(salt_counts, "shard").withColumn("lane", salt).drop("n_lanes")
    )
    all_salts = explode(sequence(lit(0), col("n_lanes") - 1))
    shard_replicas = (
        shards.join(salt_counts, "shard").withColumn("lane", all_salts).drop("n_lanes")
    )
    cogrouped = salted_probes.groupBy("shard", "lane").cogroup(
        shard_replicas.groupBy("shard", "lane")
    )
    # Alias the line positions as n_dropped so that the output column overwrites them.
    positions = flatten(collect_set("places")).alias("n_dropped")
    removals = cut_lineage(
        cogrouped.applyInArrow(probe_shard, location_schema)
        .groupBy(*ROW_KEY)
        .agg(positions)
    )
    annotated_docs = documents.join_results(docs, removals, "n_dropped")
    return with_computed_columns(
        annotated_docs, rewrite_texts, ["text", "n_dropped"], _OUTPUT_SCHEMA
    )


def _remove_lines(text: bytes, places: Iterable[int] | None) -> tuple[str, int, int]:
    lines = text.split(b"\n")
    drop_positions = set(places or ())
    if drop_positions:
        text = b"\n".join(
            line for i, line in enumerate(lines) if i not in drop_positions
        )
    return text.decode(errors="replace"), len(lines), len(drop_positions)
