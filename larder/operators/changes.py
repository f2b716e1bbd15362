"""Full-row upserts, snapshot diffs and batch audits for keyed tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lag, when
from pyspark.sql.types import StructType

from larder.operators.ranking import latest_per_key
from larder.operators.sketches import split_hot_keys
from larder.runtime import create_local_dataframe


def get_latest_writes(writes: DataFrame, key: str, version: Sequence[str]) -> DataFrame:
    """Return the write with the highest ``version`` for each key, dropping null keys."""
    return latest_per_key(writes.filter(F.col(key).isNotNull()), [key], version)


def apply_upserts(
    target: DataFrame, writes: DataFrame, key: str, version: Sequence[str]
) -> DataFrame:
    """Upsert the latest write for each key into ``target``, replacing or inserting the full row."""
    history = writes.select(*target.columns, *version).unionByName(
        target, allowMissingColumns=True
    )
    return get_latest_writes(history, key, version).select(*target.columns)


def join_snapshots(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Full outer join two snapshots into one row per key with ``before`` and ``after`` structs.

    A struct is null if the key is missing from that snapshot. Keys must be unique in both.
    """
    values = F.struct(*(name for name in after.columns if name != key))
    return before.select(key, values.alias("before")).join(
        after.select(key, values.alias("after")), key, "full"
    )


def diff_snapshots(
    before: DataFrame, after: DataFrame, key: str, code: str
) -> DataFrame:
    """Return the rows that differ between snapshots, with their new values and a ``change_type``.

    The type is ``added``, ``removed``, ``recoded`` (only column ``code`` differs) or ``changed``.
    """
    old, new = F.col("before"), F.col("after")
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old.dropFields(code) == new.dropFields(code), "recoded")
        .otherwise("changed")
    )
    changes = join_snapshots(before, after, key).filter(~old.eqNullSafe(new))
    return changes.select(key, change_type.alias("change_type"), "after.*")


def audit_batches(
    target: DataFrame, writes: DataFrame, key: str, version: Sequence[str], batch: str
) -> DataFrame:
    """Return per-batch upsert metrics for applying the batches to ``target`` in order.

    The last ``version`` column identifies a write. All batches are evaluated in one shuffle, which
    co-locates each key's target row and writes for the window that replays its history. Hot keys
    are first reduced to their latest write per batch, so that skew cannot overload a task.
    """
    write_id = version[-1]
    value_cols = [name for name in target.columns if name != key]
    keyed_writes = writes.filter(F.col(key).isNotNull()).select(
        key, batch, *version, *value_cols
    )
    hot_writes, cold_writes = split_hot_keys(keyed_writes, key)
    candidates = cold_writes.unionByName(
        latest_per_key(hot_writes, [key, batch], version)
    )
    # Target rows have a null batch and version, so they sort first and any write supersedes them.
    # Build the struct after the shuffle, since flat rows take fewer bytes.
    history = (
        candidates.unionByName(target, allowMissingColumns=True)
        .repartition(key)
        .select(key, batch, F.struct(*version, *value_cols).alias("write"))
    )
    current, write = F.col("held"), F.col("write")
    # The latest write sorts first within its batch, so only earlier batches precede it.
    key_window = Window.partitionBy(key).orderBy(batch, write.desc())
    preceding = key_window.rowsBetween(Window.unboundedPreceding, -1)
    is_latest = ~lag(batch).over(key_window).eqNullSafe(F.col(batch))
    outcome = (
        when(current.isNull(), "inserted")
        .when(_fields(current, version) > _fields(write, version), "stale")
        .when(_fields(current, value_cols) == _fields(write, value_cols), "unchanged")
        .otherwise("changed")
    )
    count_cols = {
        f"n_{name}": name for name in ("inserted", "stale", "unchanged", "changed")
    }
    outcome_counts = (
        history.withColumns(
            {"held": F.max(write).over(preceding), "is_best": is_latest}
        )
        .filter("is_best")
        .select(batch, outcome.alias("outcome"))
        .groupBy(batch)
        .agg(
            *(
                count_if(F.col("outcome") == name).alias(col)
                for col, name in count_cols.items()
            )
        )
    )
    write_counts = (
        writes.groupBy(batch, write_id, F.col(key).isNull().alias("keyless"))
        .agg(count("*").alias("copies"))
        .groupBy(batch)
        .agg(
            F.sum("copies").alias("n_rows"),
            F.sum(F.col("copies") - 1).alias("n_repeats"),
            count_if("keyless").alias("n_keyless"),
        )
    )
    batch_metrics = write_counts.join(outcome_counts, batch, "left").na.fill(
        0, list(count_cols)
    )

    report, table_rows = [], target.count()
    for counts in sorted(batch_metrics.collect()):
        table_rows += counts.n_inserted
        report.append((*counts, table_rows))
    schema = StructType([*batch_metrics.schema]).add("table_rows", "long")
    return create_local_dataframe(target.sparkSession, report, schema)


def _fields(struct: Column, names: Sequence[str]) -> Column:
    return F.struct(*(struct[name].alias(name) for name in names))
