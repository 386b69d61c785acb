"""Operators for versioned records: latest record per key, as-of joins and version history.

Keys can be heavily skewed, as one page or ad may account for a large share of all rows. To avoid sorting all versions
of a key in one task, windows are partitioned by key and minute, and only per-minute summaries are compared across
minutes.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    equal_null,
    floor,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from adsift.functions.times import MINUTE, time_bucket_start
from adsift.operators.numbering import with_row_index
from adsift.sources.storage import materialize

# Runs are first detected within blocks of this many consecutive rows.
_BLOCK_ROWS = 4096


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregations: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the latest row per key by ``order``. Columns in ``aggregations`` are computed over all the key's rows."""
    aggregations = aggregations or {}
    value_cols = [name for name in df.columns if name not in (*keys, *aggregations)]
    latest = max_by(struct(*value_cols), struct(*order)).alias("_newest")
    grouped = df.groupBy(*keys).agg(
        latest, *[expr.alias(name) for name, expr in aggregations.items()]
    )
    return grouped.select(
        [f"_newest.{name}" if name in value_cols else name for name in df.columns]
    )


def group_consecutive_states(
    df: DataFrame, key: str, order: Sequence[str], state_col: str
) -> DataFrame:
    """Return one row per maximal run of equal ``state_col`` per ``key``. ``order`` must be unique within a key.

    Each run has its ``first`` and ``last`` row as structs, a ``rows`` count and an ``is_latest`` flag. Rows are indexed
    by a distributed sort and merged into runs within each block. Only the runs at block boundaries are then merged
    across blocks, so a key may have any number of rows, even with the same timestamp.
    """
    row = struct(*[name for name in df.columns if name not in (key, state_col)])
    unit_runs = with_row_index(df, [key, *order], "_end").select(
        key, state_col, row.alias("last"), "_end"
    )
    # Repartition before copying ``last`` into ``first`` to avoid shuffling the row's data twice.
    unit_runs = unit_runs.withColumn(
        "_block", floor(col("_end") / _BLOCK_ROWS)
    ).repartition(key, "_block")
    unit_runs = unit_runs.withColumns(
        {"first": col("last"), "_start": col("_end"), "is_latest": lit(True)}
    )
    is_interior = (col("_start") % _BLOCK_ROWS > 0) & (
        (col("_end") + 1) % _BLOCK_ROWS > 0
    )
    runs = _merge_adjacent_runs(unit_runs, key, state_col).withColumn(
        "_block", when(is_interior, col("_block"))
    )
    run_length = (col("_end") - col("_start") + 1).alias("rows")
    return _merge_adjacent_runs(runs, key, state_col).select(
        key, state_col, "first", "last", run_length, "is_latest"
    )


def _merge_adjacent_runs(runs: DataFrame, key: str, state_col: str) -> DataFrame:
    """Merge runs with equal state and contiguous ``_start`` to ``_end`` ranges within each key and ``_block``."""
    window = Window.partitionBy(key, "_block").orderBy("_end")

    def can_merge(
        offset_fn: Callable[[str], Column], boundary_col: str, expected_index: Column
    ) -> Column:
        is_adjacent = equal_null(offset_fn(boundary_col).over(window), expected_index)
        return is_adjacent & equal_null(
            offset_fn(state_col).over(window), col(state_col)
        )

    is_start = ~can_merge(lag, "_end", col("_start") - 1)
    is_end = ~can_merge(lead, "_start", col("_end") + 1)
    is_latest = col("is_latest") & isnull(lead("_start").over(window))
    running = window.rowsBetween(Window.unboundedPreceding, 0)
    run_start = {
        name: last(when(col("_opens"), col(name)), True).over(running)
        for name in ("first", "_start")
    }
    return (
        runs.withColumns(
            {"_opens": is_start, "_closes": is_end, "is_latest": is_latest}
        )
        .withColumns(run_start)
        .filter(col("_closes"))
        .select(runs.columns)
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    forward: bool = False,
) -> DataFrame:
    """Add a ``match`` struct to each event: the latest version of its key at or before the event's timestamp.

    Both sides must contain ``key`` and ``time_col``. ``match`` holds the version's timestamp and its other
    columns, which also break ties (greatest wins). With ``forward``, it is the earliest version at or after the
    event (least wins). It is null if no version matches. Uses a union and windows to avoid a range join.
    """
    select_best = F.min if forward else F.max

    def sort_order(name: str) -> Column:
        return desc(name) if forward else asc(name)

    value_cols = [name for name in versions.columns if name not in (key, time_col)]
    timeline = (
        events.withColumn("_is_event", lit(True))
        .unionByName(
            versions.select(
                key, time_col, struct(time_col, *value_cols).alias("match")
            ),
            True,
        )
        .withColumn("_minute", time_bucket_start(time_col, MINUTE))
    )
    key_window = Window.partitionBy(key).orderBy(sort_order("_minute"))
    carried_over = (
        timeline.groupBy(key, "_minute")
        .agg(select_best("match").alias("match"))
        .withColumn(
            "match",
            select_best("match").over(
                key_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
    # Carried-over rows have a null timestamp and sort first; versions sort before events with the same timestamp.
    minute_window = Window.partitionBy(key, "_minute").orderBy(
        isnotnull(time_col), sort_order(time_col), isnotnull("_is_event")
    )
    return (
        timeline.unionByName(carried_over, allowMissingColumns=True)
        .withColumn(
            "match",
            select_best("match").over(
                minute_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter(col("_is_event"))
        .select(*events.columns, "match")
    )


def count_changes(
    df: DataFrame, key: str, order: Sequence[str], counters: Mapping[str, str]
) -> DataFrame:
    """Return ``versions``, ``first_at``, ``last_at`` and the counts of changes between consecutive rows, per key.

    ``order`` must start with a timestamp column. ``counters`` maps each count's name to the column it tracks.
    """
    time_col = order[0]
    minute_window = Window.partitionBy(key, "_minute").orderBy(*order)
    with_previous = (
        df.withColumn("_minute", time_bucket_start(time_col, MINUTE))
        .withColumn("_state", struct(*counters.values()))
        .withColumn("_before", lag("_state").over(minute_window))
    )

    def count_transitions(column: str) -> Column:
        return count_if(
            isnotnull("_before") & ~equal_null(f"_before.{column}", f"_state.{column}")
        )

    minute_stats = with_previous.groupBy(key, "_minute").agg(
        count("*").alias("versions"),
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        min_by("_state", struct(*order)).alias("_state"),
        max_by("_state", struct(*order)).alias("_last_state"),
        *[count_transitions(column).alias(name) for name, column in counters.items()],
    )
    return (
        minute_stats.withColumn(
            "_before",
            lag("_last_state").over(Window.partitionBy(key).orderBy("_minute")),
        )
        .groupBy(key)
        .agg(
            F.sum("versions").alias("versions"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *[
                (F.sum(name) + count_transitions(column)).alias(name)
                for name, column in counters.items()
            ],
        )
    )


def build_version_history(
    df: DataFrame, key: str, time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of ``value_cols`` with ``version_no``, ``valid_from`` and ``valid_to``.

    ``df`` must have at most one row per ``key`` and ``time_col``. A key's current version has a null ``valid_to``.
    """
    minute_window = Window.partitionBy(key, "_minute").orderBy("valid_from")
    # Keep the first row of each minute as a candidate until it has been compared with the previous minute.
    candidates = materialize(
        df.select(
            key,
            time_bucket_start(time_col, MINUTE).alias("_minute"),
            col(time_col).alias("valid_from"),
            struct(*value_cols).alias("_state"),
        )
        .withColumn("_repeats", equal_null("_state", lag("_state").over(minute_window)))
        .filter(~col("_repeats"))
        .drop("_repeats")
        .withColumn("_place", row_number().over(minute_window))
        .withColumn("_next_in_minute", lead("valid_from").over(minute_window))
    )
    return (
        candidates.join(_link_minute_buckets(candidates, key), [key, "_minute"])
        .filter(col("_place") > col("_continued"))
        .select(
            key,
            (col("_versions_before") + col("_place") - col("_continued"))
            .cast("int")
            .alias("version_no"),
            "_state.*",
            "valid_from",
            coalesce("_next_in_minute", "_next_after_minute").alias("valid_to"),
        )
    )


def _link_minute_buckets(candidates: DataFrame, key: str) -> DataFrame:
    """Per key and minute, return whether the prior version continues, the version offset and the next change time."""
    minute_stats = candidates.groupBy(key, "_minute").agg(
        count("*").alias("_candidates"),
        min_by(struct("_state", "valid_from", "_next_in_minute"), "_place").alias(
            "_first"
        ),
        max_by("_state", "_place").alias("_last_state"),
    )
    key_window = Window.partitionBy(key).orderBy("_minute")
    preceding = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following = (
        Window.partitionBy(key)
        .orderBy(desc("_minute"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_previous = equal_null(
        "_first._state", lag("_last_state").over(key_window)
    ).cast("int")
    first_change_at = when(
        col("_continued") == 1, col("_first._next_in_minute")
    ).otherwise(col("_first.valid_from"))
    new_version_count = col("_candidates") - col("_continued")
    return minute_stats.withColumn("_continued", continues_previous).select(
        key,
        "_minute",
        "_continued",
        zeroifnull(F.sum(new_version_count).over(preceding)).alias("_versions_before"),
        F.min(first_change_at).over(following).alias("_next_after_minute"),
    )
