"""Row numbers, running sums and lag/lead values over ordered groups of any size.

A standard window sorts an entire group in one task. This module splits large groups into
contiguous segments that are windowed independently. Each segment is also aggregated to one summary
row, and a second window over the summaries computes the values to carry between segments.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderlake.checkpoints import materialize_with_metrics
from orderlake.operators.skew import join_null_safe
from orderlake.session import get_shuffle_partitions

MIN_SEGMENT_ROWS = 50_000
_SEGMENTS_PER_TASK = 4
_SAMPLED_ROWS_PER_SEGMENT = 16


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed segment by segment.

    `within` evaluates the function over one segment's ordered rows. `summary` aggregates a
    segment, given its rows' sort key. `across` runs over a group's ordered summaries. `merge`
    combines the `within` result with the `across` result, which is null for an unsegmented group.
    `uncut` is the standard function over a whole group, needed only if it differs from `within`.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]
    uncut: Callable[[WindowSpec], Column] | None = None


def row_number() -> WindowMeasure:
    """Build a measure for the 1-based row number within the group, as a 64-bit integer."""
    return WindowMeasure(
        within=lambda rows: F.row_number().over(rows).cast("long"),
        summary=lambda _: F.count("*"),
        across=lambda count, window: F.sum(count).over(_preceding_frame(window)),
        merge=_add_null_safe,
    )


def running_sum(column: str) -> WindowMeasure:
    """Build a measure for the inclusive cumulative sum; null until the first non-null value."""
    return WindowMeasure(
        within=lambda rows: F.sum(column).over(
            rows.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda _: F.sum(column),
        across=lambda total, window: F.sum(total).over(_preceding_frame(window)),
        merge=_add_null_safe,
    )


def group_sum(column: str) -> WindowMeasure:
    """Build a measure for the sum over the row's entire group."""
    return WindowMeasure(
        within=lambda rows: F.sum(column).over(_unbounded_frame(rows)),
        summary=lambda _: F.sum(column),
        across=lambda total, window: F.sum(total).over(_unbounded_frame(window)),
        merge=lambda own, group_total: F.coalesce(group_total, own),
    )


def lag_value(column: str) -> WindowMeasure:
    """Build a measure for the previous row's value; null for the first row."""
    return _offset_measure(column, F.lag, F.max_by)


def lead_value(column: str) -> WindowMeasure:
    """Build a measure for the next row's value; null for the last row."""
    return _offset_measure(column, F.lead, F.min_by)


def _offset_measure(
    column: str, offset_fn: Callable, boundary_agg: Callable
) -> WindowMeasure:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    wrapped = F.struct(column)
    return WindowMeasure(
        within=lambda rows: offset_fn(wrapped).over(rows),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        across=lambda boundary_value, window: offset_fn(boundary_value).over(window),
        merge=lambda own, adjacent_value: F.coalesce(own, adjacent_value)[column],
        uncut=lambda rows: offset_fn(column).over(rows),
    )


def _add_null_safe(own: Column, offset: Column) -> Column:
    return F.coalesce(own + offset, own, offset)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def add_window_measures(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Add one column per measure, computed per group in ascending `order_by` order, nulls first.

    The `order_by` columns must uniquely identify a row within its group. If `group_cols` is empty,
    the whole table is one group. The input is computed once.
    """
    if not group_cols:
        single_group = rows.withColumn("_all", F.lit(0))
        return add_window_measures(single_group, ["_all"], order_by, measures).drop(
            "_all"
        )

    rows, metrics = materialize_with_metrics(rows, rows_in_all=F.count("*"))
    max_segments = _SEGMENTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    rows_per_segment = max(
        MIN_SEGMENT_ROWS, math.ceil(metrics["rows_in_all"] / max_segments)
    )
    if metrics["rows_in_all"] <= rows_per_segment:
        return add_window_measures_unsegmented(rows, group_cols, order_by, measures)
    boundaries, boundary_metrics = materialize_with_metrics(
        _sample_segment_boundaries(rows, group_cols, order_by, rows_per_segment),
        most=F.max(F.size("_cuts")),
    )
    if not boundary_metrics["most"]:
        return add_window_measures_unsegmented(rows, group_cols, order_by, measures)

    # There are at most about `max_segments` boundaries, with an offset for each, so both
    # broadcasts are bounded by the shuffle partition count regardless of data size.
    def segment_rows(how: str) -> DataFrame:
        with_boundaries = join_null_safe(rows, F.broadcast(boundaries), group_cols, how)
        return _assign_segments(with_boundaries, order_by, boundary_metrics["most"])

    segment_keys = [*group_cols, "_segment"]
    window = Window.partitionBy(*segment_keys).orderBy(*order_by)
    partial_cols = {name: measure.within(window) for name, measure in measures.items()}
    partial_results = segment_rows("left").withColumns(partial_cols)
    offsets = F.broadcast(
        _compute_segment_offsets(segment_rows("inner"), group_cols, order_by, measures)
    )
    merged_cols = [
        measure.merge(F.col(name), F.col("_carried")[name]).alias(name)
        for name, measure in measures.items()
    ]
    return join_null_safe(partial_results, offsets, segment_keys, "left").select(
        *rows.columns, *merged_cols
    )


def add_window_measures_unsegmented(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Like `add_window_measures`, but use a standard window for groups known to be small."""
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    measure_cols = {
        name: (measure.uncut or measure.within)(window)
        for name, measure in measures.items()
    }
    return rows.withColumns(measure_cols)


def _assign_segments(
    rows: DataFrame, order_by: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Replace `_cuts` with `_segment`, the number of boundaries at or before the row.

    `_segment` is null for groups without boundaries. Uses a binary search that determines one bit
    of the segment index per step.
    """
    segment_index = F.col("_segment")
    rows = rows.withColumns(
        {"_key": F.struct(*order_by), "_segment": F.when(F.col("_cuts").isNotNull(), 0)}
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        probe_index = segment_index + (1 << bit)
        reached_boundary = F.try_element_at("_cuts", probe_index) <= F.col("_key")
        rows = rows.withColumn(
            "_segment", F.when(reached_boundary, probe_index).otherwise(segment_index)
        )
    return rows.drop("_key", "_cuts")


def _sample_segment_boundaries(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    rows_per_segment: int,
) -> DataFrame:
    """Sample sort keys about `rows_per_segment` rows apart for each large group."""
    step = min(_SAMPLED_ROWS_PER_SEGMENT, rows_per_segment)
    return (
        rows.sample(step / rows_per_segment, seed=0)
        .select(*group_cols, F.struct(*order_by).alias("_key"))
        .withColumn(
            "_place",
            F.row_number().over(Window.partitionBy(*group_cols).orderBy("_key")),
        )
        .filter(F.col("_place") % step == 0)
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_list("_key")).alias("_cuts"))
    )


def _compute_segment_offsets(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    sort_key = F.struct(*order_by)
    summaries = rows.groupBy(*group_cols, "_segment").agg(
        *(measure.summary(sort_key).alias(name) for name, measure in measures.items())
    )
    window = Window.partitionBy(*group_cols).orderBy("_segment")
    offset_cols = [
        measure.across(F.col(name), window).alias(name)
        for name, measure in measures.items()
    ]
    return summaries.select(
        *group_cols, "_segment", F.struct(*offset_cols).alias("_carried")
    )
