"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from math import inf

from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

DOCS_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' own columns, plus one containing a dot.
CONFLICTING_COLUMNS = (
    "row doc_rank text_key fingerprint spans Score kept n_words n_lines n_dropped token_ids tokens "
    "place path held_out is_trusted item_id copy _0 a.b"
).split()

Row = tuple[int | None, str | None]


def generate_text(seed: int, n_words: int, n_types: int = 400) -> str:
    """Generate synthetic text with Zipf-distributed word frequencies."""
    weights = [1 / rank for rank in range(1, n_types + 1)]
    return " ".join(
        random.Random(seed).choices(_build_vocabulary(n_types), weights, k=n_words)
    )


@cache
def _build_vocabulary(n_types: int) -> list[str]:
    return [
        "".join(random.Random(n).choices("abcdefgé", k=2 + n % 6))
        for n in range(n_types)
    ]


def make_edge_case_rows(text: str) -> list[Row]:
    """Build rows with nulls, blanks, unusual characters, duplicate ids and copies of ``text``."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\v\f\r "),
        (9004, "É é \x00 😀\x1f <|endoftext|>"),
        (None, None),
        (None, text),
        (9005, text),
        (9005, text),
        (9005, f"{text} and more"),
        (-(2**62), text.upper()),
    ]


def with_conflicting_columns(docs):
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def sha256_hex(data: str | bytes) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def sliding_windows(symbols, size: int) -> list:
    return [symbols[start : start + size] for start in range(len(symbols) - size + 1)]


def get_covered_positions(starts, size: int) -> set[int]:
    return {start + offset for start in starts for offset in range(size)}


def assert_same_rows(df, expected) -> None:
    assert Counter(map(tuple, df.collect())) == Counter(expected)


def components(nodes, has_edge) -> dict:
    """Map each node to its connected component, a set object shared by all its members."""
    groups = {node: {node} for node in nodes}
    for a in groups:
        for b in groups:
            if groups[a] is not groups[b] and has_edge(a, b):
                groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return groups


def simhash(text: str | None) -> int:
    tokens = words(lower(text))
    shingles = sliding_windows(tokens, min(3, len(tokens))) if tokens else []
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def near_duplicate_groups(rows: list[Row]) -> list[tuple]:
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    groups = components(
        (bits for _, bits in fingerprints), lambda a, b: (a ^ b).bit_count() <= 2
    )

    def get_min_doc_id(bits):
        return min(
            (k for k, fp in fingerprints if fp in groups[bits] and k is not None),
            default=None,
        )

    return [
        (doc_id, f"{bits:016x}", get_min_doc_id(bits)) for doc_id, bits in fingerprints
    ]


def repeated_bytes(rows: list[Row], size: int = 400) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(window for text in texts for window in sliding_windows(text, size))
    result = []
    for (doc_id, _), text in zip(rows, texts):
        drop_mask = bytearray(len(text))
        for start, window in enumerate(sliding_windows(text, size)):
            if counts[window] > 1:
                drop_mask[start : start + size] = b"\1" * size
        deduped = bytes(
            value for value, is_dropped in zip(text, drop_mask) if not is_dropped
        )
        result.append(
            (
                doc_id,
                len(text),
                sum(drop_mask),
                len(re.findall(b"\1+", drop_mask)),
                sha256_hex(deduped),
            )
        )
    return result


def repeated_passages(rows: list[Row], size: int = 50) -> list[tuple]:
    texts = [
        (inf if doc_id is None else doc_id, tuple(words(text))) for doc_id, text in rows
    ]
    min_rank = {
        w: rank
        for rank, text in sorted(texts, reverse=True)
        for w in sliding_windows(text, size)
    }
    result = []
    for (doc_id, _), (rank, text) in zip(rows, texts):
        drop_positions = get_covered_positions(
            (
                i
                for i, w in enumerate(sliding_windows(text, size))
                if min_rank[w] < rank
            ),
            size,
        )
        deduped = " ".join(
            word for i, word in enumerate(text) if i not in drop_positions
        )
        result.append((doc_id, len(text), len(drop_positions), sha256_hex(deduped)))
    return result


def repeated_lines(rows: list[Row]) -> list[tuple]:
    def normalize_line(line):
        return lower(line).strip(" \t\n\v\f\r")

    texts = [
        (-inf if doc_id is None else doc_id, (text or "").split("\n"))
        for doc_id, text in rows
    ]
    ranks_by_line = defaultdict(list)
    for rank, lines in texts:
        for line in set(map(normalize_line, lines)):
            ranks_by_line[line].append(rank)

    def should_keep(line, rank):
        return (
            len(line) < 20
            or len(ranks_by_line[line]) < 3
            or rank == max(ranks_by_line[line])
        )

    result = []
    for (doc_id, _), (rank, lines) in zip(rows, texts):
        deduped = [line for line in lines if should_keep(normalize_line(line), rank)]
        result.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(deduped),
                sha256_hex("\n".join(deduped)),
            )
        )
    return result


def compute_quality_metrics(rows: list[Row]) -> list[tuple]:
    result = []
    for doc_id, text in rows:
        tokens = tuple(words(text))
        counts = Counter(trigrams := sliding_windows(tokens, 3))
        n_repeat = len(
            get_covered_positions(
                (i for i, trigram in enumerate(trigrams) if counts[trigram] > 1), 3
            )
        )
        lines = [line for line in (text or "").split("\n") if words(line)]
        text_stats = (
            len(tokens),
            len("".join(tokens)),
            len(re.findall("[#*$%&|<>]", text or "")),
        )
        failed = len(tokens) < 50 or 2 * n_repeat > len(tokens)
        result.append(
            (doc_id, *text_stats, len(lines) - len(set(lines)), n_repeat, failed)
        )
    return result
