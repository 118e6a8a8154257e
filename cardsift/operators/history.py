"""Skew-tolerant ordered window functions for groups of any size.

The input is shuffled once, by group and segment (see ``segments``), and standard window functions run
within each segment. State is carried across segments in one summary row per segment; that table is
bounded by the number of split points and is broadcast. If no group is oversized, the plan is just
a window partitioned by the keys.

The input is read more than once, so pass a materialized table or a cheap projection of one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    get,
    lag,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from cardsift.operators.measures import Measure, Over, Sum
from cardsift.operators.segments import (
    IS_SPLIT,
    SLOT,
    Segments,
    is_single_value_slot,
    plan_segments,
)
from cardsift.sources.scratch import materialize

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing
_IS_EXIT = "_is_exit"
_SLOT_END = "_slot_end"
_SEGMENT = "_segment"
_CARRY = "_carry"


def _over(window: WindowSpec) -> Over:
    return lambda aggregate: aggregate.over(window)


@dataclass(frozen=True)
class Frame:
    """A measure and the window frame over which it is evaluated within a group."""

    measure: Measure

    def within_segment(self, values: Column, segments: Segments) -> Column:
        window = self._rows(Window.partitionBy(*segments.partition), segments.order)
        return self.measure.summarise(values, _over(window))

    def of_segment(self, values: Column, segments: Segments) -> Column:
        """Return the partial aggregate that a segment contributes to the other segments."""
        return self.measure.summarise(values, lambda aggregate: aggregate)

    def across_segments(self, summaries: Column, segments: Segments) -> Column:
        group_window = Window.partitionBy(*segments.keys)
        full_window = group_window.orderBy(*segments.position).rowsBetween(_START, _END)
        return self.measure.combine(
            summaries,
            _over(self._rows(group_window, segments.position)),
            _over(full_window),
        )

    def merge(self, carry: Column, local_result: Column) -> Column:
        return self.measure.merge(carry, local_result)

    def _rows(self, window: WindowSpec, order_by: Sequence[str]) -> WindowSpec:
        raise NotImplementedError


class Preceding(Frame):
    """Frame of all rows before the current row. Ties on the full sort key are ordered arbitrarily."""

    def _rows(self, window: WindowSpec, order_by: Sequence[str]) -> WindowSpec:
        return window.orderBy(*order_by).rowsBetween(_START, -1)


class Earlier(Frame):
    """Frame of all rows with a strictly lower value in the leading sort column, which must be an integer."""

    def _rows(self, window: WindowSpec, order_by: Sequence[str]) -> WindowSpec:
        return window.orderBy(order_by[0]).rangeBetween(_START, -1)


class Overall(Frame):
    """Frame of all rows in the group."""

    def _rows(self, window: WindowSpec, order_by: Sequence[str]) -> WindowSpec:
        return window.orderBy(*order_by).rowsBetween(_START, _END)

    def merge(self, carry: Column, local_result: Column) -> Column:
        return carry


@dataclass(frozen=True)
class Trailing(Frame):
    """Range frame ``[current - span, current]`` on the leading sort column, which must be an integer.

    Both bounds and the current row are included. The total is the difference of two running sums, values
    added minus values expired, which avoids re-aggregating a sliding frame for every row. In a split
    group, a row that expires in a later segment is retracted there by an exit row with the negated value.
    """

    measure: Sum
    span: int

    @property
    def leaves_after(self) -> int:
        return self.span + 1

    def within_segment(self, values: Column, segments: Segments) -> Column:
        window = Window.partitionBy(*segments.partition).orderBy(segments.order[0])
        input_values = when(~col(_IS_EXIT), values) if segments.position else values
        added = self.measure.summarise(values, _over(window.rangeBetween(_START, 0)))
        expired = self.measure.summarise(
            input_values, _over(window.rangeBetween(_START, -self.leaves_after))
        )
        return (
            when(is_single_value_slot(), 0).otherwise(added - expired)
            if segments.position
            else added - expired
        )

    def of_segment(self, values: Column, segments: Segments) -> Column:
        expires_after_slot = col(segments.order[0]) + self.leaves_after >= col(
            _SLOT_END
        )
        return super().of_segment(
            when(col(_IS_EXIT) | expires_after_slot, values), segments
        )

    def across_segments(self, summaries: Column, segments: Segments) -> Column:
        # Rows in a single-value slot are peers, so each row's frame includes every part of the slot.
        slot_window = Window.partitionBy(*segments.keys).orderBy(SLOT)
        exclusive, inclusive = (
            _over(slot_window.rangeBetween(_START, end)) for end in (-1, 0)
        )
        sum_over = self.measure.summarise
        return when(is_single_value_slot(), sum_over(summaries, inclusive)).otherwise(
            sum_over(summaries, exclusive)
        )


def with_history(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    frames: Mapping[str, Frame],
    per_group: DataFrame | None = None,
) -> DataFrame:
    """Add one column per entry of ``frames``, computed within each group of ``keys``.

    ``order_by`` is an ascending sort key: a numeric column followed by numeric or string columns.
    Null keys form their own group, as in any window.
    ``per_group``, with at most one row per key, is left-joined without shuffling ``df`` again.
    """
    result_columns = [*df.columns, *frames]
    expiry_offsets = {
        name: frame.leaves_after
        for name, frame in frames.items()
        if isinstance(frame, Trailing)
    }
    df, segments = plan_segments(df, keys, order_by, shifts=expiry_offsets.values())

    # Initialise each result column with the input value of its measure.
    df = df.withColumns({name: frame.measure.value for name, frame in frames.items()})
    window_columns = {
        name: frame.within_segment(col(name), segments)
        for name, frame in frames.items()
    }
    if not segments.position:
        result = df.withColumns(window_columns)
    else:
        df = _with_exit_rows(segments.assign(df), segments, expiry_offsets)
        carry = materialize(_compute_segment_carry(df, segments, frames))
        if segments.part_cuts:
            # Exit rows from a hot sort value would skew a single-value slot; the carry already accounts for them.
            df = df.filter(~(col(_IS_EXIT) & is_single_value_slot()))
        local_results = df.withColumns(window_columns)
        merged_columns = {
            name: when(
                col(IS_SPLIT), frame.merge(col(_CARRY)[name], col(name))
            ).otherwise(col(name))
            for name, frame in frames.items()
        }
        result = _join_carry(
            local_results.filter(~col(_IS_EXIT)), carry, segments
        ).withColumns(merged_columns)
        if per_group is not None:
            segment_keys = broadcast(carry.select(f"{_SEGMENT}.*"))
            per_group = per_group.join(segment_keys, list(keys), "left").fillna(
                0, segments.position
            )

    if per_group is not None:
        result = result.join(per_group, segments.partition, "left")
        result_columns += [
            name for name in per_group.columns if name not in segments.partition
        ]
    return result.select(result_columns)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    lag_names: Sequence[str],
) -> DataFrame:
    """Add lags of ``value`` within each group: ``lag_names[0]`` is lag 1, ``lag_names[1]`` is lag 2, and so on."""
    result_columns = [*df.columns, *lag_names]
    df, segments = plan_segments(df.withColumn("_value", value), keys, order_by)

    def build_lags(window: WindowSpec) -> list[Column]:
        return [
            lag("_value", lag_index + 1).over(window)
            for lag_index in range(len(lag_names))
        ]

    segment_window = Window.partitionBy(*segments.partition).orderBy(*segments.order)
    if not segments.position:
        return df.withColumns(dict(zip(lag_names, build_lags(segment_window)))).select(
            result_columns
        )

    # Later segments need only the last ``len(lag_names)`` rows of each segment.
    df = segments.assign(df)
    reverse_rank = row_number().over(
        Window.partitionBy(*segments.partition).orderBy(*map(desc, segments.order))
    )
    tail_rows = (
        df.filter(IS_SPLIT)
        .withColumn("_from_end", reverse_rank)
        .filter(col("_from_end") <= len(lag_names))
    )
    tail_window = Window.partitionBy(*keys).orderBy(
        *segments.position, desc("_from_end")
    )
    carry = materialize(
        tail_rows.withColumn(_CARRY, array(build_lags(tail_window)))
        .groupBy(struct(segments.partition).alias(_SEGMENT))
        .agg(max_by(_CARRY, "_from_end").alias(_CARRY))
    )

    result = df.withColumns(
        {
            **dict(zip(lag_names, build_lags(segment_window))),
            "_rows_before": row_number().over(segment_window) - 1,
        }
    )
    rows_before = col("_rows_before")
    lag_columns = {
        name: when(rows_before > lag_index, col(name)).otherwise(
            get(_CARRY, lag_index - rows_before)
        )
        for lag_index, name in enumerate(lag_names)
    }
    return (
        _join_carry(result, carry, segments)
        .withColumns(lag_columns)
        .select(result_columns)
    )


def _with_exit_rows(
    df: DataFrame, segments: Segments, expiry_offsets: Mapping[str, int]
) -> DataFrame:
    """Add exit rows that retract values from trailing totals when they expire in a later slot."""
    if not expiry_offsets:
        return df.withColumn(_IS_EXIT, lit(False))
    sort_column = segments.order[0]
    offset = col("_distance")
    # Offset 0 is the original row.
    offsets = when(col(IS_SPLIT), lit(sorted({0, *expiry_offsets.values()}))).otherwise(
        lit([0])
    )
    is_exit = offset > 0
    shifted_time = col(sort_column) + offset
    columns = {
        **{
            name: when(~is_exit, col(name))
            for name in df.columns
            if name not in segments.keys
        },
        **{name: when(is_exit, 0).otherwise(col(name)) for name in segments.position},
        **{
            name: when(~is_exit, col(name)).when(offset == expiry_offset, -col(name))
            for name, expiry_offset in expiry_offsets.items()
        },
        sort_column: shifted_time,
        _IS_EXIT: is_exit,
    }
    return segments.assign_slots(
        df.withColumn(_SLOT_END, coalesce(segments.next_cut(), lit(2**63 - 1)))
        .withColumn("_distance", explode(offsets))
        .filter(~is_exit | (shifted_time >= col(_SLOT_END)))
        .withColumns(columns)
    )


def _compute_segment_carry(
    df: DataFrame, segments: Segments, frames: Mapping[str, Frame]
) -> DataFrame:
    """For each segment of a split group, compute the aggregates carried into its frames from the other segments."""
    summaries = (
        df.filter(IS_SPLIT)
        .groupBy(*segments.partition)
        .agg(
            *(
                frame.of_segment(col(name), segments).alias(name)
                for name, frame in frames.items()
            )
        )
    )
    carry_columns = [
        frame.across_segments(col(name), segments).alias(name)
        for name, frame in frames.items()
    ]
    return summaries.select(
        struct(segments.partition).alias(_SEGMENT), struct(carry_columns).alias(_CARRY)
    )


def _join_carry(df: DataFrame, carry: DataFrame, segments: Segments) -> DataFrame:
    # Safe to broadcast: at most a few rows per split point. The struct join key makes the join null-safe.
    return df.withColumn(_SEGMENT, struct(segments.partition)).join(
        broadcast(carry), _SEGMENT, "left"
    )
