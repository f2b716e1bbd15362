"""Detect credentials in text and filter out false positives with a random forest.

High-recall regexes generate candidates: keys in well-known formats, values assigned to names such
as ``password``, and long opaque strings. Most of the last two kinds are placeholders, checksums or
identifiers. A random forest trained on reviewed findings classifies them. It is applied as a single
SQL expression, so the whole scan stays in the JVM.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    left,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sha2,
    size,
    split,
    struct,
    substr,
    when,
    xxhash64,
)

from larder.functions.evaluation import prevent_inlining
from larder.llm import documents
from larder.llm.documents import ROW_KEY
from larder.runtime import working_tables

# The published formats of widely used credentials.
KNOWN_FORMATS = {
    "aws_access_key": r"(?:AKIA|ASIA)[0-9A-Z]{16}(?![0-9A-Za-z])",
    "github_token": r"gh[pousr]_[0-9A-Za-z]{30,}+",
    "google_api_key": r"AIza[\w-]{35}",
    "json_web_token": r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[0-9A-Za-z+/=\r\n]*+",
    "slack_token": r"xox[abprs]-[0-9A-Za-z-]{10,}+",
    "stripe_key": r"[rs]k_live_[0-9A-Za-z]{16,}+",
}

# Words commonly found in placeholders and identifiers.
DICTIONARY_WORDS = (
    "access account admin api app auth build cache change client code config data default demo "
    "dummy enter env example fake file get handler here hidden index insert key local login main "
    "name none null number pass password path placeholder private public put redacted release "
    "replace request sample secret server service session set settings string temp test the this "
    "todo token update user value version word your"
).split()

# Context keywords that suggest a real credential or a false positive, respectively.
SECRET_KEYWORDS = (
    "api auth bearer credential key login passwd password pwd secret token".split()
)
BENIGN_KEYWORDS = (
    "build cache checksum commit digest dummy etag example fake hash id integrity md5 placeholder "
    "public revision sample sha sha1 sha256 uuid version"
).split()

# Path components that suggest live configuration, and those that suggest dummy or generated values.
SENSITIVE_PATHS = (
    "conf config credentials deploy env prod production secrets settings".split()
)
BENIGN_PATHS = (
    "doc docs example examples fixture fixtures lock mock sample test tests".split()
)

# Number of context characters captured on each side of a candidate.
CONTEXT_CHARS = 32

_PADDING = r"[ \t]*+"
_EQUALS = rf"""["']?{_PADDING}[=:]{_PADDING}"""
_ASSIGNMENT = (
    rf"""[\w-]{{0,40}}?(?i:password|passwd|pwd|secret|token|key){_EQUALS}["']?"""
)
_VALUE = rf"""(?:{KNOWN_FORMATS["private_key"]}|[^\s"',;]{{8,}}+)"""
_ASSIGNED = rf"(?=[\w-]++{_EQUALS}){_ASSIGNMENT}{_VALUE}"
_OPAQUE = r"(?<!/)(?=[\w+/-]{20})(?=[\w+/-]*?[0-9])(?=[\w+/-]*?[A-Za-z])[\w+/-]++"
_CANDIDATE = rf"(?<![\w+-])(?:{'|'.join(KNOWN_FORMATS.values())}|{_ASSIGNED}|{_OPAQUE})"


@dataclass(frozen=True)
class SecretFilter:
    """A random forest compiled to SQL. Each tree's expression returns 1 for a secret, else 0."""

    trees: tuple[str, ...]

    def score(self, findings: DataFrame) -> DataFrame:
        """Add ``confidence``, the fraction of trees that classify each finding as a secret."""
        features = array(
            struct(*(value.alias(name) for name, value in _build_features().items()))
        )
        featurized = findings.select(struct("*").alias("row"), inline(features))
        confidence = expr(" + ".join(self.trees)) / len(self.trees)
        scored_row = col("row").withField("confidence", confidence)
        return featurized.select(scored_row.alias("row")).select("row.*")


def train_secret_filter(
    findings: DataFrame,
    max_rows: int = 20_000,
    n_trees: int = 25,
    depth: int = 7,
    seed: int = 42,
) -> SecretFilter:
    """Train a random forest on ``find_candidates`` rows labelled with a boolean ``is_secret``.

    Features come from ``value``, ``before``, ``after`` and ``path``, with nulls treated as empty.
    Unlabelled rows are ignored, and at most ``max_rows`` rows are sampled by hash, so the model
    does not depend on row order. Unless both classes occur, the filter accepts every candidate.
    """
    features = _build_features()
    sample_key = xxhash64(lit(seed), "value", "before", "after", "path", "is_secret")
    labelled = (
        findings.filter(col("is_secret").isNotNull())
        .orderBy(sample_key)
        .limit(max_rows)
    )
    label = col("is_secret").cast("double").alias("label")
    with working_tables(findings.sparkSession) as materialize:
        sample = materialize(
            labelled.select(label, *(v.alias(k) for k, v in features.items()))
        )
        if not sample.agg(F.min("label") < F.max("label")).first()[0]:
            return SecretFilter(("1",))
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(sample)
        classifier = RandomForestClassifier(numTrees=n_trees, maxDepth=depth, seed=seed)
        trees = [
            tree.toDebugString for tree in classifier.fit(vectors.coalesce(1)).trees
        ]
    return SecretFilter(
        tuple(_tree_to_sql(iter(t.splitlines()[1:]), list(features)) for t in trees)
    )


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Extract candidate credentials. ``path`` names the column holding the text's source path.

    Output columns are ``doc_id``, ``path``, ``kind``, ``start`` and ``end`` (a zero-based,
    half-open range of code points), ``value``, and the context ``before`` and ``after`` it. Null
    texts yield no candidates, null ids and paths are preserved, duplicate rows are reported once,
    and other columns are ignored.
    """
    path_col = (col(path) if path else lit(None)).cast("string").alias("path")
    matches = prevent_inlining(regexp_extract_all("text", lit(_CANDIDATE), 0))
    texts = docs.select(
        *documents.row_key(), documents.doc_id(), path_col, documents.text()
    )
    matched = texts.withColumn("matches", matches).filter(size("matches") > 0)

    # The text between matches provides their context, and a running sum of lengths their offsets.
    keys = [*ROW_KEY, "doc_id", "path"]
    gaps = matched.select(
        *keys, "matches", prevent_inlining(split("text", _CANDIDATE)).alias("gaps")
    )
    preceding = get("gaps", "place")
    following = get("gaps", col("place") + 1)
    exploded = gaps.select(
        *keys, "gaps", posexplode("matches").alias("place", "match")
    ).select(
        *keys,
        "place",
        "match",
        (F.length(preceding) + F.length("match")).alias("advance"),
        right(preceding, lit(CONTEXT_CHARS)).alias("before"),
        left(following, lit(CONTEXT_CHARS)).alias("after"),
    )
    end = F.sum("advance").over(Window.partitionBy(*keys).orderBy("place"))

    prefix = regexp_extract("match", f"^{_ASSIGNMENT}", 0)
    value = substr("match", F.length(prefix) + 1)
    formats = (
        when(value.rlike(f"^{pattern}"), kind)
        for kind, pattern in KNOWN_FORMATS.items()
    )
    kind = coalesce(*formats, when(prefix != "", "assigned").otherwise("opaque"))

    # Collapse whitespace so that the variable name, which signals a credential, stays in context.
    trimmed_prefix = regexp_replace(prefix, r"[ \t]+", " ")
    return exploded.distinct().select(
        "doc_id",
        "path",
        kind.alias("kind"),
        (end - F.length(value)).alias("start"),
        end.alias("end"),
        value.alias("value"),
        right(concat("before", trimmed_prefix), lit(CONTEXT_CHARS)).alias("before"),
        "after",
    )


def scan_secrets(
    docs: DataFrame,
    secret_filter: SecretFilter,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return candidates with ``confidence`` of at least ``threshold``, with secrets redacted.

    The value and its context are replaced by ``value_sha256``, which can be used to track a
    credential across documents. Nulls and duplicates are handled as in ``find_candidates``.
    """
    scored = secret_filter.score(find_candidates(docs, path))
    digest = sha2("value", 256).alias("value_sha256")
    secrets = scored.filter(col("confidence") >= threshold)
    return secrets.select(
        "doc_id", "path", "kind", "start", "end", digest, "confidence"
    )


def _build_features() -> dict[str, Column]:
    value, before, after, path = (
        coalesce(col(name), lit("")) for name in ("value", "before", "after", "path")
    )
    length = greatest(F.length(value), lit(1))

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def count_keywords(text: Column, keywords: list[str]) -> Column:
        normalized = lower(regexp_replace(text, "([a-z])([A-Z])", "$1 $2"))
        return size(array_intersect(split(normalized, r"[^\p{L}0-9]+"), lit(keywords)))

    dictionary_pattern = "|".join(sorted(DICTIONARY_WORDS, key=len, reverse=True))
    unmatched_length = F.length(regexp_replace(lower(value), dictionary_pattern, ""))
    features = {
        "length": length,
        "class_transitions": match_rate("[a-z]++|[A-Z]++|[0-9]++|[^a-zA-Z0-9]++")
        - 1 / length,
        "equal_transitions": match_rate(r"(.)(?=\1)"),
        "digit_share": match_rate("[0-9]"),
        "symbol_share": match_rate("[^a-zA-Z0-9]"),
        "dictionary_coverage": (F.length(value) - unmatched_length) / length,
        "known_format": value.rlike(f"^(?:{'|'.join(KNOWN_FORMATS.values())})"),
        "live_path": count_keywords(path, SENSITIVE_PATHS),
        "harmless_path": count_keywords(path, BENIGN_PATHS),
        "secret_cues": count_keywords(before, SECRET_KEYWORDS),
        "harmless_cues": count_keywords(concat_ws(" ", before, after), BENIGN_KEYWORDS),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _tree_to_sql(lines: Iterator[str], features: list[str]) -> str:
    """Convert the subtree starting at the next line of an MLlib tree's debug string to SQL."""
    line = next(lines).strip()
    if leaf := re.fullmatch(r"Predict: ([01])\.0", line):
        return leaf[1]
    index, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines, features)
    next(lines)
    return f"if({features[int(index)]} <= {threshold}D, {left_sql}, {_tree_to_sql(lines, features)})"
