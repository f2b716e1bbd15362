"""Detect benchmark items in documents, including copies with changed numbers, names or units.

Both sides are normalized to templates that replace those tokens with typed placeholders, then
joined on the hashes of sliding token windows. Placeholder values are then validated: a
re-parameterised question substitutes values consistently, while a coincidental match on a common
sentence structure does not.

A window that is mostly placeholders, as in a numeric table or a headline, has an unselective
template. It is hashed by its original tokens, and is also expanded in each direction until it has
enough literals (non-placeholder tokens) to be selective. To avoid hot join keys, boilerplate windows
shared by many items, of any width, are looked up only for pairs that also match on another window.

The implementation is pure Spark SQL and scans the documents once. Only matching windows are
shuffled or, if the benchmark is too large to broadcast, those that pass its Bloom filter.
"""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    bool_or,
    col,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from larder.functions.evaluation import prevent_inlining
from larder.llm import documents
from larder.llm.documents import ROW_KEY
from larder.operators.lookup import broadcast_if_small, join_sparse_matches
from larder.runtime import cut_lineage

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen "
    "sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety "
    "hundred thousand million billion"
).split()

# Units of length, mass, volume, time, speed, currency, etc. Each may take a plural "s".
UNITS = (
    "mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre "
    "inch inches foot feet ft yard mile "
    "mg g kg gram kilogram ton tonne ounce oz pound lb "
    "ml l milliliter liter millilitre litre cup pint quart gallon "
    "second sec minute min hour hr day week month year "
    "mph kph "
    "cent dollar euro yen rupee usd eur "
    "percent degree watt volt joule calorie kcal"
).split()

# Scripts written without spaces, plus the Japanese prolonged sound marks.
_UNSPACED_SCRIPTS = (
    r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsBopomofo}\p{IsYi}\p{IsThai}\p{IsLao}\p{IsKhmer}"
    r"\p{IsMyanmar}\p{IsTai_Le}\p{IsNew_Tai_Lue}\p{IsTai_Tham}\p{IsTai_Viet}\p{IsJavanese}"
    r"\p{IsBalinese}\x{30FC}\x{FF70}"
)

# These scripts have no code points below U+0E00, so most letters can skip the script lookup.
_WORD_PATTERN = r"[\p{L}\p{M}&&[\x{0}-\x{DFF}[^" + _UNSPACED_SCRIPTS + "]]]++"
_TOKEN_PATTERN = _WORD_PATTERN + r"|[0-9]++(?:[.,][0-9]++)*+|\p{L}\p{M}*+"
_CAPITALISED_PATTERN = r" \p{Lu}\p{Ll}++(?= )"


@dataclass(frozen=True)
class ContaminationRules:
    """Criteria for deciding whether a document contains a benchmark item.

    Windows have ``window`` tokens. A window with fewer than ``min_literals`` literals is too
    unselective: it counts only if its placeholders have the item's original values, or if it still
    matches when expanded to that many literals. An item with fewer literals in total matches only
    with its original values.

    Placeholders of the ``bound`` types must be consistent: where the item repeats a value, so must
    the document. Numbers are not bound by default, because two parameters may be equal by chance.
    Matching windows must cover at least ``min_tokens`` tokens or ``min_coverage`` of the item.

    An item shorter than a window must match in full. Items with fewer than ``min_item_tokens``
    tokens are skipped because they would match by chance. A window shared by more than
    ``stock_items`` items is treated as boilerplate, which affects performance but not the result.
    """

    window: int = 8
    min_literals: int = 4
    bound: tuple[str, ...] = (NAME, UNIT)
    min_tokens: int = 13
    min_coverage: float = 0.8
    min_item_tokens: int = 5
    stock_items: int = 8

    def __post_init__(self):
        if min(self.window, self.min_item_tokens) < 1:
            raise ValueError("window and min_item_tokens must be at least 1")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in it.

    Columns are ``doc_id``, ``item_id``, ``coverage`` (the fraction of the item's tokens matched)
    and ``is_rewritten`` (whether any placeholder value differs). Tokens are numbers and runs of
    letters, so matching ignores punctuation and spacing, and finds items written entirely in upper,
    lower or title case. A name is a capitalised word, and a unit must follow a number.
    In scripts without spaces, such as Chinese, Japanese and Thai, each letter is a token.

    Null and empty texts never match. Null ids are preserved, duplicate rows in either input are
    reported once, and other columns are ignored.
    """
    return _match_benchmark_items(docs, benchmark, rules).drop(*ROW_KEY)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    contaminated_keys = cut_lineage(
        _match_benchmark_items(docs, benchmark, rules).select(*ROW_KEY).distinct()
    )
    return join_sparse_matches(
        documents.with_row_key(docs), contaminated_keys, ROW_KEY, "left_anti"
    ).select("row.*")


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    texts = docs.select(*documents.row_key(), documents.doc_id(), documents.text())
    item_windows = _build_item_windows(benchmark, rules)
    widths = sorted(item_windows.agg(collect_set(F.size("shape"))).first()[0]) or [
        rules.window
    ]
    base_widths = lit([width for width in widths if width <= rules.window])
    doc_windows = _build_windows(texts, base_widths, lit(widths[-1]), rules).drop(
        "shape", "n_tokens"
    )
    joined_df = _join_windows(doc_windows, item_windows, rules)

    aligned_tokens = arrays_zip(
        "shape", "original", transform("values", _casefold).alias("value")
    )
    slots = F.filter(aligned_tokens, lambda slot: slot["shape"].startswith("<"))
    is_rewritten = exists("slots", lambda slot: slot["original"] != slot["value"])
    window_matches = joined_df.withColumn("slots", slots)

    # Matches at the same relative offset form one occurrence, which must be internally consistent.
    pair_cols = [*ROW_KEY, "doc_id", "item_id", "item_key", "n_tokens"]
    occurrences = window_matches.groupBy(
        *pair_cols, col("place") - col("item_place")
    ).agg(_item_spans().alias("spans"), _union_arrays("slots").alias("slots"))
    consistent_df = occurrences.filter(
        _has_consistent_bindings(col("slots"), rules.bound)
    )
    pair_matches = consistent_df.groupBy(*pair_cols).agg(
        _union_arrays("spans").alias("spans"),
        bool_or(is_rewritten).alias("is_rewritten"),
    )
    coverage = (_count_covered_tokens() / col("n_tokens")).alias("coverage")
    contaminated_df = pair_matches.filter(_meets_coverage_threshold(rules))
    return contaminated_df.select(
        *ROW_KEY, "doc_id", "item_id", coverage, "is_rewritten"
    )


def _join_windows(
    doc_windows: DataFrame, item_windows: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Join document and item windows on their hash, skipping pairs that share only boilerplate."""
    boilerplate = _boilerplate_windows(item_windows, rules)
    if boilerplate.isEmpty():
        return join_sparse_matches(doc_windows, item_windows, ["window_hash"])
    item_hashes = cut_lineage(item_windows.select("window_hash").distinct())
    matched_windows = cut_lineage(
        join_sparse_matches(doc_windows, item_hashes, ["window_hash"])
    )
    selective_windows = cut_lineage(
        item_windows.join(boilerplate, ["item_key", "window_hash"], "left_anti")
    )
    selective_matches = join_sparse_matches(
        matched_windows, selective_windows, ["window_hash"]
    )
    candidate_pairs = cut_lineage(
        selective_matches.select(*ROW_KEY, "item_key").distinct()
    )
    candidate_boilerplate = candidate_pairs.join(
        broadcast_if_small(boilerplate), "item_key"
    )
    return selective_matches.unionByName(
        candidate_boilerplate.join(matched_windows, [*ROW_KEY, "window_hash"])
    )


def _boilerplate_windows(
    item_windows: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return each item's widely shared windows, unless they alone meet the coverage threshold."""
    item_counts = item_windows.groupBy("window_hash").agg(
        F.count_distinct("item_key").alias("n_items")
    )
    common_windows = item_windows.join(
        item_counts.filter(col("n_items") > rules.stock_items), "window_hash", "semi"
    )
    spans = common_windows.groupBy("item_key", "n_tokens").agg(
        _item_spans().alias("spans")
    )
    return cut_lineage(
        common_windows.join(
            spans.filter(~_meets_coverage_threshold(rules)), "item_key", "semi"
        )
    )


def _item_spans() -> Column:
    """Collect the ``first`` and ``last`` item token positions of each window in a group."""
    first = col("item_place")
    last = first + F.size("shape") - 1
    return collect_set(struct(first.alias("first"), last.alias("last")))


def _count_covered_tokens() -> Column:
    """Count the distinct item token positions covered by ``spans``."""
    positions = transform("spans", lambda span: sequence(span["first"], span["last"]))
    return F.size(array_distinct(flatten(positions)))


def _meets_coverage_threshold(rules: ContaminationRules) -> Column:
    n_covered = _count_covered_tokens()
    return (n_covered >= rules.min_tokens) | (
        n_covered / col("n_tokens") >= rules.min_coverage
    )


def _build_item_windows(benchmark: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Build the windows for every case variant of each benchmark item.

    An upper- or lower-case copy has no name placeholders. A title-case copy is almost all names, so
    its windows are hashed by their original tokens.
    """
    items = benchmark.select(
        "item_id", xxhash64("text").alias("item_key"), documents.text()
    )
    n_tokens = F.size("tokens")
    widths = array(least(n_tokens, lit(rules.window)))
    variants = [
        _build_windows(items, widths, n_tokens, rules),
        _build_windows(items, widths, n_tokens, rules, with_names=False),
        _build_windows(
            items,
            widths,
            lit(rules.window),
            replace(rules, min_literals=rules.window + 1),
        ),
    ]
    windows = reduce(DataFrame.union, variants)
    normalized_df = windows.withColumn("original", transform("values", _casefold)).drop(
        "values"
    )
    return cut_lineage(
        normalized_df.withColumnRenamed("place", "item_place").distinct()
    )


def _build_windows(
    texts: DataFrame,
    widths: Column,
    max_width: Column,
    rules: ContaminationRules,
    with_names: bool = True,
) -> DataFrame:
    """Explode ``text`` into one row per window, with its position, template, hash and raw tokens.

    Generates a window for each of ``widths`` at every position, plus expanded windows of up to
    ``max_width`` tokens. Both expressions may reference the ``tokens`` column.
    """
    other_cols = [name for name in texts.columns if name != "text"]
    tokens = prevent_inlining(regexp_extract_all("text", lit(_TOKEN_PATTERN), 0))
    n_tokens = F.size("tokens")
    position = col("place")
    width = col("width")
    tokenized_df = texts.select(*other_cols, tokens.alias("tokens")).filter(
        n_tokens >= rules.min_item_tokens
    )
    templated_df = tokenized_df.withColumn(
        "template", prevent_inlining(_build_template(col("tokens"), with_names))
    )
    literals_df = templated_df.withColumn(
        "literals", prevent_inlining(_literal_positions(col("template")))
    )
    base_ranges = transform(
        widths, lambda size: _window_range(size, lit(0), n_tokens - size)
    )
    ranges = prevent_inlining(
        concat(base_ranges, _expand_windows(col("literals"), max_width, rules))
    )
    ranges_df = (
        literals_df.withColumn("runs", ranges)
        .select("*", inline("runs"))
        .filter(width <= n_tokens)
    )

    # Access elements individually to avoid the per-window array copy that a slice would make.
    elements = [
        when(width > i, get("template", position + i)) for i in range(rules.window)
    ]
    n_literals = sum(
        when(~element.startswith("<"), 1).otherwise(0) for element in elements
    )
    values = F.slice("tokens", position + 1, width)
    values_hash = xxhash64(split(_casefold(array_join(values, " ")), " "))
    window_template = F.slice("template", position + 1, width)
    window_hash = (
        when(width > rules.window, xxhash64(window_template))
        .when(n_literals >= rules.min_literals, xxhash64(*elements))
        .otherwise(values_hash)
    )
    return ranges_df.withColumn(
        "place", explode(sequence("first_place", "last_place"))
    ).select(
        *other_cols,
        "place",
        n_tokens.alias("n_tokens"),
        window_hash.alias("window_hash"),
        window_template.alias("shape"),
        values.alias("values"),
    )


def _window_range(width: Column, first: Column, last: Column) -> Column:
    """Build a struct for the windows of ``width`` tokens starting at ``first`` through ``last``."""
    return struct(
        width.alias("width"), first.alias("first_place"), last.alias("last_place")
    )


def _literal_positions(template: Column) -> Column:
    """Return the positions of literal tokens, with sentinels at -1 and the template length."""
    positions = sequence(lit(-1), F.size(template))
    return F.filter(
        positions, lambda pos: ~get(template, pos).startswith("<").eqNullSafe(True)
    )


def _expand_windows(
    literals: Column, max_width: Column, rules: ContaminationRules
) -> Column:
    """Expand each window with too few literals to the right and to the left until it has enough.

    Together with the base windows, these cover every span that has ``min_literals`` literals and is
    at least one window long, without extending past it. Matching is therefore independent of the
    text surrounding a copy. There are at most two expanded windows per token.
    """
    min_literals = max(rules.min_literals, 1)

    def is_sparse(index: Column) -> Column:
        return (
            get(literals, index + min_literals + 1) - get(literals, index)
            > rules.window + 1
        )

    def build_ranges(index: Column) -> Column:
        offsets = (0, 1, min_literals, min_literals + 1)
        before, first, last, after = (
            get(literals, index + offset) for offset in offsets
        )
        starts = sequence(before + 1, first)
        ends = array_remove(sequence(last, after - 1), last)
        return concat(
            transform(
                starts, lambda start: _window_range(last - start + 1, start, start)
            ),
            transform(ends, lambda end: _window_range(end - first + 1, first, first)),
        )

    sparse_indices = F.filter(sequence(lit(0), F.size(literals) - 1), is_sparse)
    ranges = flatten(transform(sparse_indices, build_ranges))
    return F.filter(ranges, lambda r: r["width"].between(rules.window + 1, max_width))


def _build_template(tokens: Column, with_names: bool) -> Column:
    """Map each token to a placeholder or its lower-case form, using whole-text passes for speed."""
    text = concat(lit(" "), array_join(tokens, " "), lit(" "))
    if with_names:
        text = regexp_replace(text, _CAPITALISED_PATTERN, f" {NAME}")
    number_pattern = f" (?:[0-9][^ ]*+|{_regex_alternation(NUMBER_WORDS)})(?= )"
    text = regexp_replace(_casefold(text), number_pattern, f" {NUMBER}")
    text = regexp_replace(
        text, f"{NUMBER} (?:{_regex_alternation(UNITS)})s?(?= )", f"{NUMBER} {UNIT}"
    )
    return split(trim(text), " ")


def _regex_alternation(words: list[str]) -> str:
    """Build a regex alternation grouped by first letter, so that most non-matches fail fast."""
    suffixes_by_initial = {}
    for word in words:
        suffixes_by_initial.setdefault(word[0], []).append(word[1:])
    return "|".join(
        f"{initial}(?:{'|'.join(suffixes)})"
        for initial, suffixes in suffixes_by_initial.items()
    )


def _casefold(text: Column) -> Column:
    """Case-fold ``text`` so that a word and its upper-case form compare equal."""
    return F.replace(lower(text), lit("ß"), lit("ss"))


def _union_arrays(array_col: str) -> Column:
    """Collect the distinct elements of a group's arrays. Item length bounds the result size."""
    return array_distinct(flatten(collect_set(array_col)))


def _has_consistent_bindings(slots: Column, bound_types: tuple[str, ...]) -> Column:
    """Check that each item value in a ``bound_types`` slot maps to exactly one document value."""

    def singularize(slot: Column, field: str) -> Column:
        value = slot[field]
        return when(slot["shape"] == UNIT, rtrim(value, lit("s"))).otherwise(value)

    def count_distinct(*fields: str) -> Column:
        bound_slots = F.filter(
            slots, lambda slot: slot["shape"].isin(list(bound_types))
        )
        values = transform(
            bound_slots, lambda slot: array(*(singularize(slot, f) for f in fields))
        )
        return F.size(array_distinct(values))

    return count_distinct("shape", "original") == count_distinct(
        "shape", "original", "value"
    )
