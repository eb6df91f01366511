"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all values of a group in one task. This module first builds a histogram
with narrow bins, which shuffles only counts. The counts identify the bins that contain the target
ranks, and only those bins are rescanned, at increasing resolution, until few enough rows remain.

The quantile for ``p`` is at position ``p * (n - 1)`` of the sorted values, interpolated linearly.
Each row represents ``weight`` equal values, and null values are ignored.
"""

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from orderloom.scaling.joins import lookup_join
from orderloom.scaling.limits import task_rows
from orderloom.scaling.staging import SizedTable, checkpoint

# Bins per factor of e. The coarsest resolution covers all doubles with fewer than 750,000 bins, each
# subsequent one splits a bin into 2,048, and a bin at the finest holds about 4,000 distinct doubles.
_RESOLUTIONS = (2**8, 2**19, 2**30, 2**41)
# A group is considered small, and is never reduced, if this many groups of its size fit in one task.
_SMALL_GROUPS_PER_TASK = 100


def build_initial_histogram(
    df: DataFrame, value: Column, weight: Column, *extra_aggs: Column
) -> DataFrame:
    """Build the first-pass histogram for ``overall_quantiles``, computing ``extra_aggs`` in the same scan."""
    is_valid = value.isNotNull() & (weight > 0)
    weighted_cols = {
        "_value": when(is_valid, value),
        "_weight": when(is_valid, weight).cast("long"),
    }
    return _build_histogram(
        df.withColumns(weighted_cols), [], _bin_index(_RESOLUTIONS[0]), *extra_aggs
    )


def overall_quantiles(
    df: DataFrame,
    value: Column,
    probabilities: Sequence[float],
    weight: Column | None = None,
    *,
    counted: Sequence[DataFrame] = (),
    likely: Sequence[float] = (),
) -> list[float | None]:
    """Compute the quantiles of an entire column, returning None for each if it has no values.

    Each pass collects one row per bin, and later passes use range filters that support predicate pushdown.
    The first pass is skipped if ``counted`` holds the ``build_initial_histogram`` results for all parts of
    ``df``. Alternatively, given a ``likely`` range, which must contain few values, the first pass counts
    each value in that range separately. If the range covers the target ranks, no other pass is needed.
    """
    values = _select_weighted_values(df, [], {"_value": value}, weight).where(
        "_value IS NOT NULL"
    )

    def collect_histogram(rows: DataFrame, bin_expr: Column) -> pd.DataFrame:
        return _build_histogram(rows, [], bin_expr).toArrow().to_pandas()

    finer_resolutions = iter(_RESOLUTIONS if likely else _RESOLUTIONS[1:])
    if likely:
        below, above = (
            math.nextafter(edge, direction)
            for edge, direction in zip(likely, (-math.inf, math.inf))
        )
        bins = collect_histogram(
            values, least(greatest("_value", lit(below)), lit(above))
        )
    elif counted:
        merge_aggs = {"_weight": "sum", "_rows": "sum", "_low": "min", "_high": "max"}
        partial_histograms = reduce(
            DataFrame.union, (part.select("_cell", *merge_aggs) for part in counted)
        )
        bins = (
            partial_histograms.where("_rows > 0")
            .toArrow()
            .to_pandas()
            .groupby("_cell")
            .agg(merge_aggs)
        )
    else:
        bins = collect_histogram(values, _bin_index(_RESOLUTIONS[0]))
    if bins.empty:
        return [None] * len(probabilities)
    positions = np.array(probabilities) * (bins["_weight"].sum() - 1)
    ranks = np.concatenate([np.floor(positions), np.ceil(positions)])

    while True:
        bins = bins.sort_values("_low", ignore_index=True)
        target_bins = bins.iloc[
            np.searchsorted(bins["_weight"].cumsum(), ranks, side="right")
        ]
        unresolved = target_bins[
            target_bins["_low"] < target_bins["_high"]
        ].drop_duplicates()
        if unresolved.empty:
            below, above = np.split(target_bins["_low"].to_numpy(), 2)
            return list(
                map(
                    _interpolate,
                    below.tolist(),
                    above.tolist(),
                    (positions % 1).tolist(),
                )
            )

        can_collect = unresolved["_rows"].sum() <= min(
            task_rows(df.sparkSession), 10_000
        )
        resolution = None if can_collect else next(finer_resolutions, None)
        bin_expr = col("_value") if resolution is None else _bin_index(resolution)
        range_filters = map(
            col("_value").between, unresolved["_low"], unresolved["_high"]
        )
        refined_bins = collect_histogram(
            values.where(reduce(operator.or_, range_filters)), bin_expr
        )
        bins = pd.concat([bins.drop(unresolved.index), refined_bins])


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, Column],
    probabilities: Sequence[float],
    *,
    weight: Column | None = None,
    group_rows: float = math.inf,
    long_tail: bool = False,
) -> DataFrame:
    """Compute an array of quantiles per group and named column, with the weighted count in ``<name>_count``.

    Rows with a null key are dropped. ``group_rows`` is an upper bound on the rows per group, if
    one is known; groups need no reduction when that many rows fit in a single task.

    A small group has almost one bin per value. Set ``long_tail`` if there are many such groups: an extra
    pass then counts the rows per group first, so that histograms are built only for the large ones.
    """
    values = _select_weighted_values(df, keys, columns, weight)
    limit = task_rows(df.sparkSession)
    large_groups = None
    if long_tail and group_rows > limit:
        group_sizes = values.groupBy(*keys).agg(F.count("*").alias("_rows"))
        large_group_sizes = group_sizes.where(
            col("_rows") > limit // _SMALL_GROUPS_PER_TASK
        )
        large_groups = checkpoint(
            large_group_sizes, most_rows=zeroifnull(F.max("_rows"))
        ).select(*keys)
        group_rows = large_groups.measures["most_rows"]
    if group_rows > limit:
        unpivoted = values.unpivot(
            [*keys, "_weight"], list(columns), "_column", "_value"
        )
        non_null = unpivoted.where("_value IS NOT NULL")
        values = _reduce_to_task_size(
            non_null, [*keys, "_column"], probabilities, large_groups
        ).withColumns(
            {name: when(col("_column") == name, col("_value")) for name in columns}
        )
    else:
        values = values.where(coalesce(*columns).isNotNull())

    # Avoid ``percentile``: it is slow to serialize its partial aggregates, one per group and task.
    collected = values.groupBy(*keys).agg(
        *[agg for name in columns for agg in _value_lists(name)]
    )
    return collected.select(
        *keys,
        *[_quantiles_from_lists(name, probabilities).alias(name) for name in columns],
        *[f"{name}_count" for name in columns],
    )


def _value_lists(name: str) -> list[Column]:
    """Return aggregates for the sorted unit-weight values, the other (value, weight) pairs and the total weight."""
    value, weight = col(name), col("_weight")
    weighted = when(value.isNotNull() & (weight > 1), _weighted_value(value, weight))
    return [
        sort_array(collect_list(when(weight == 1, value))).alias(f"_{name}_single"),
        collect_list(weighted).alias(f"_{name}_weighted"),
        F.sum(when(value.isNull(), 0).otherwise(weight)).alias(f"{name}_count"),
    ]


def _weighted_value(value: Column, weight: Column) -> Column:
    return struct(
        value.cast("double").alias("value"), weight.cast("long").alias("weight")
    )


def _quantiles_from_lists(name: str, probabilities: Sequence[float]) -> Column:
    """Compute quantiles from a group's ``_value_lists``, or null if the lists are empty."""
    unweighted = col(f"_{name}_single")
    weighted = col(f"_{name}_weighted")
    count = col(f"{name}_count")

    def compute_quantiles(value_at: Callable[[Column], Column]) -> Column:
        def compute_quantile(probability: Column) -> Column:
            position = (count - 1) * probability
            lower, upper = floor(position), ceil(position)
            below, above = value_at(lower), value_at(upper)
            interpolated = (upper - position) * below + (position - lower) * above
            return when(below == above, below).otherwise(interpolated)

        return transform(lit([float(p) for p in probabilities]), compute_quantile)

    def compute_weighted_quantiles(entries: Column) -> Column:
        def value_at(rank: Column) -> Column:
            def accumulate(acc: Column, entry: Column) -> Column:
                next_acc = _weighted_value(
                    entry["value"], acc["weight"] + entry["weight"]
                )
                return when(acc["weight"] > rank, acc).otherwise(next_acc)

            return aggregate(entries, _weighted_value(lit(None), lit(0)), accumulate)[
                "value"
            ]

        return compute_quantiles(value_at)

    entries = sort_array(
        concat(
            transform(unweighted, lambda value: _weighted_value(value, lit(1))),
            weighted,
        )
    )
    # Wrap the entries in a single-element array so they are sorted once rather than once per rank.
    weighted_quantiles = transform(array(entries), compute_weighted_quantiles)[0]
    unweighted_quantiles = compute_quantiles(lambda rank: unweighted[rank.cast("int")])
    return when(size(weighted) > 0, weighted_quantiles).when(
        count > 0, unweighted_quantiles
    )


def small_group_median(value: Column) -> Column:
    """Return a median aggregate for groups known to be small. Faster than Spark's ``median``."""
    sorted_values = sort_array(collect_list(value))
    count = F.count(value)
    below, above = (
        get(sorted_values, shiftright(count - offset, 1).cast("int"))
        for offset in (1, 0)
    )
    return below * 0.5 + above * 0.5


def _interpolate(below: float, above: float, fraction: float) -> float:
    return below if below == above else below * (1 - fraction) + above * fraction


def _select_weighted_values(
    df: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, Column],
    weight: Column | None,
) -> DataFrame:
    values = df.select(
        *keys,
        *[value.cast("double").alias(name) for name, value in columns.items()],
        (lit(1) if weight is None else weight).cast("long").alias("_weight"),
    )
    return reduce(DataFrame.where, map(isnotnull, keys), values.where("_weight > 0"))


def _bin_index(resolution: int) -> Column:
    """Return a log-scale bin index that is monotonically non-decreasing in ``_value``.

    Adding 745 makes the logarithm of even the smallest double positive.
    """
    return expr(
        f"coalesce(signum(_value) * rint((ln(abs(_value)) + 745) * {resolution}), 0)"
    )


def _build_histogram(
    values: DataFrame, keys: Sequence[str], bin_expr: Column, *extra_aggs: Column
) -> DataFrame:
    return values.groupBy(*keys, bin_expr.alias("_cell")).agg(
        F.sum("_weight").alias("_weight"),
        F.count("_value").alias("_rows"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        *extra_aggs,
    )


def _reduce_to_task_size(
    values: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    large_groups: SizedTable | None = None,
) -> DataFrame:
    """Reduce each group to weighted values that fit in one task and preserve the requested quantiles.

    Small groups are left unchanged. The table of bins to rescan therefore scales with the number of large
    groups, not the long tail, and can usually be broadcast. ``large_groups`` holds their keys, if known.
    """
    limit = task_rows(values.sparkSession)
    for resolution in _RESOLUTIONS:
        bin_expr = _bin_index(resolution)
        histogram_input = values
        if large_groups is not None and large_groups.broadcastable:
            histogram_input = lookup_join(
                values, large_groups, large_groups.frame.columns, "semi"
            )
        histogram = _build_histogram(histogram_input, keys, bin_expr)
        target_bins = checkpoint(
            _find_target_bins(
                histogram, keys, probabilities, limit // _SMALL_GROUPS_PER_TASK
            ),
            most_rows=F.max("_open_rows"),
        )
        if not target_bins.rows:
            break
        open_bins = target_bins.where("_last").select(*keys, "_open_cells")
        should_retain = isnull("_open_cells") | array_contains("_open_cells", bin_expr)
        group_sizes = target_bins.frame.where("_last").select(
            *keys, col("_group_rows").alias("count")
        )
        retained = (
            lookup_join(values, open_bins, keys, sizes=group_sizes)
            .where(should_retain)
            .drop("_open_cells")
        )
        values = retained.unionByName(_bin_edge_weights(target_bins.frame, keys))
        if target_bins.measures["most_rows"] <= limit:
            break
        distinct_values = checkpoint(
            values.groupBy(*keys, "_value").agg(F.sum("_weight").alias("_weight"))
        )
        values = distinct_values.frame
        if distinct_values.rows <= limit:
            break
    return values


def _find_target_bins(
    bins: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    small_group_rows: int,
) -> DataFrame:
    """Find the bins of large groups that contain a target rank, with the weight skipped around each.

    A bin is "open" if it contains more than one distinct value and must therefore be rescanned.
    """
    bin_window = Window.partitionBy(*keys).orderBy("_cell")
    running_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = bins.withColumns(
        {
            "_end": F.sum("_weight").over(running_window),
            "_total": F.sum("_weight").over(group_window),
            "_group_rows": F.sum("_rows").over(group_window),
            "_open": col("_low") < col("_high"),
        }
    )
    end = col("_end")
    total = col("_total")
    is_open = col("_open")
    start = end - col("_weight")
    positions = [(total - 1) * float(probability) for probability in probabilities]
    contains_rank = [
        (start <= ceil(position)) & (end > floor(position)) for position in positions
    ]
    target_bins = ranked.where(col("_group_rows") > small_group_rows).where(
        reduce(operator.or_, contains_rank)
    )

    is_last = lead("_cell").over(bin_window).isNull()
    return target_bins.select(
        *keys,
        *("_low", "_high", "_weight", "_open", "_group_rows"),
        is_last.alias("_last"),
        (start - lag(end, default=0).over(bin_window)).alias("_skipped_below"),
        when(is_last, total - end).otherwise(0).alias("_skipped_above"),
        collect_list(when(is_open, col("_cell")))
        .over(group_window)
        .alias("_open_cells"),
        F.sum(when(is_open, col("_rows")).otherwise(0))
        .over(group_window)
        .alias("_open_rows"),
    )


def _bin_edge_weights(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each bin's minimum and maximum, weighted to represent all values that are not rescanned.

    Moving the skipped weight onto these edges preserves the value at every target rank.
    """
    edges = expr("""stack(2,
            _low, _skipped_below + if(_open, 0, _weight - 1),
            _high, _skipped_above + if(_open, 0, 1)
        )""")
    return bins.select(*keys, edges.alias("_value", "_weight")).where("_weight > 0")
