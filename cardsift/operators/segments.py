"""Detect skewed groups and split them into ordered segments.

One card, merchant or label can account for a third of a table, and a window partitioned by it would
sort all those rows in a single task. A small sample identifies the skewed groups and their segment
boundaries. Other groups are not split and incur no overhead. Boundaries only affect how work is
distributed, never the results.

``SLOT`` buckets a row by its leading sort value alone: each boundary value has its own slot (odd),
as does each range between two boundaries (even). Rows with equal leading values therefore always
share a slot, which window frames such as "strictly earlier" rely on. ``PART`` subdivides a slot by
the full sort key, and is only used when a single value has more rows than fit in a segment.
"""

import json
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    signum,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, LongType, StructField, StructType

from cardsift.sources.scratch import materialize

# Session config: groups with at most this many rows are never split.
SMALL_GROUP_SETTING = "spark.cardsift.smallGroupRows"
DEFAULT_SMALL_GROUP_ROWS = 25_000

# Use several segments per shuffle partition so that hash partitioning distributes them evenly.
SEGMENTS_PER_PARTITION = 8
# Together these cap the size of the sample and of every per-segment table, regardless of input size.
MAX_SEGMENTS = 16_384
SAMPLES_PER_SEGMENT = 24

IS_SPLIT = "_is_cut"
SLOT = "_slot"
PART = "_part"
_GROUP = "_group"
_COPY = "_copy"
# Slot lookup uses this many bits of the group hash, leaving room in a double for the value's slot.
_SHORT_HASH_BITS = 32


def group_hash(keys: Sequence[str]) -> Column:
    """Hash the group keys, including nulls. Collisions are harmless: those groups share boundaries."""
    return xxhash64(lit(0), *keys)


def find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each skewed group's hash to the number of tasks to distribute it across."""
    boundary_counts = Counter(
        boundary[0] for boundary in _Sampler(df, keys).cuts(order=[])
    )
    return {group: count + 1 for group, count in boundary_counts.items()}


def is_single_value_slot() -> Column:
    return col(SLOT).bitwiseAND(1) == 1


@dataclass(frozen=True)
class Segments:
    """Segment boundaries for the skewed groups of one table.

    ``groups`` holds the hashes of the split groups. ``slot_cuts`` holds sorted ``(short hash, leading value)``
    tuples. ``part_cuts`` holds sorted ``(hash, *sort key)`` tuples, whose schema is ``key_schema``.
    """

    keys: Sequence[str]
    order: Sequence[str]
    key_schema: StructType
    groups: frozenset[int]
    slot_cuts: Sequence[tuple]
    part_cuts: Sequence[tuple]

    @property
    def position(self) -> list[str]:
        """The columns added by ``assign`` that order a group's segments; empty if no group is split."""
        return [
            name
            for name, boundaries in ((SLOT, self.slot_cuts), (PART, self.part_cuts))
            if boundaries
        ]

    @property
    def partition(self) -> list[str]:
        """The columns to partition a window by."""
        return [*self.keys, *self.position]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``IS_SPLIT`` and the ``position`` columns. Unsplit groups get slot 0, part 0."""
        df = self.assign_slots(df)
        if not self.part_cuts:
            return df
        part = count_below(struct(_GROUP, *self.order), self.part_cuts, self.key_schema)
        return df.withColumn(PART, when(is_single_value_slot(), part).otherwise(0))

    def assign_slots(self, df: DataFrame) -> DataFrame:
        """Add ``IS_SPLIT`` and ``SLOT``, using only the group keys and the leading sort column.

        The leading value is first bucketed against the boundaries of all groups. The group and bucket
        are then encoded as one number, which is bucketed against the boundaries encoded the same way.
        """
        group = group_hash(self.keys)
        flagged_df = df.withColumns(
            {_GROUP: group, IS_SPLIT: group.isin(sorted(self.groups))}
        )
        values = sorted({value for _, value in self.slot_cuts})
        bucketed = _with_slot(
            flagged_df, when(col(IS_SPLIT), col(self.order[0])), values, self._lead_type
        )
        if len(self.groups) == 1:
            return bucketed

        radix = 2 * len(values) + 1
        slot_by_value = {value: 2 * index + 1 for index, value in enumerate(values)}
        encoded = [
            short_hash * radix + slot_by_value[value]
            for short_hash, value in self.slot_cuts
        ]
        return _with_slot(
            bucketed,
            when(col(IS_SPLIT), _short_hash() * radix + col(SLOT)),
            encoded,
            LongType(),
        )

    def next_cut(self) -> Column:
        """Return the group's first boundary at or above the row's leading value, or null. Requires ``SLOT``."""
        short_hashes, values = zip(*self.slot_cuts)
        index = shiftright(SLOT, 1)
        is_same_group = (
            get(_array_literal(short_hashes, LongType()), index) == _short_hash()
        )
        return when(is_same_group, get(_array_literal(values, self._lead_type), index))

    @property
    def _lead_type(self) -> DataType:
        return self.key_schema[self.order[0]].dataType


def plan_segments(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    shifts: Iterable[int] = (),
) -> tuple[DataFrame, Segments]:
    """Add the ascending sort key to ``df`` and compute segment boundaries for its skewed groups.

    The leading sort column must be numeric. Rows where it is null are not split, so nulls should be
    rare. Callers that will add rows at fixed offsets along that column should pass the offsets as
    ``shifts``, so that the added rows are also distributed evenly.
    """
    sort_cols = [
        value if isinstance(value, str) else f"_order_{i}"
        for i, value in enumerate(order)
    ]
    df = df.withColumns(
        {
            name: value
            for name, value in zip(sort_cols, order)
            if isinstance(value, Column)
        }
    )
    sampler = _Sampler(df, keys)
    boundaries, part_boundaries = sampler.cuts(sort_cols[:1]), []
    if _has_duplicates(boundaries):
        boundaries = part_boundaries = (
            sampler.cuts(sort_cols) if len(sort_cols) > 1 else boundaries
        )
    if _has_duplicates(boundaries):
        # More rows tie on the full sort key than fit in a segment. Add a row id as a tiebreaker and
        # materialize it so that the ids are stable across later passes and retries.
        df, sort_cols = materialize(
            df.withColumn(_COPY, monotonically_increasing_id())
        ), [*sort_cols, _COPY]
        boundaries = part_boundaries = _Sampler(df, keys).cuts(sort_cols)

    slot_boundaries = _slot_boundaries(boundaries, [0, *shifts])
    key_schema = StructType(
        [StructField(_GROUP, LongType()), *(df.schema[name] for name in sort_cols)]
    )
    groups = frozenset(boundary[0] for boundary in boundaries)
    return df, Segments(
        keys,
        sort_cols,
        key_schema,
        groups,
        slot_boundaries,
        part_boundaries if slot_boundaries else [],
    )


class _Sampler:
    """Samples about ``SAMPLES_PER_SEGMENT`` rows per segment to estimate segment boundaries."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        conf = df.sparkSession.conf
        self._rows, self._keys = df, keys
        self._row_count = df.count()
        self._small_group = int(
            conf.get(SMALL_GROUP_SETTING, str(DEFAULT_SMALL_GROUP_ROWS))
        )
        num_segments = min(
            SEGMENTS_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
            MAX_SEGMENTS,
        )
        self._segment_rows = math.ceil(
            max(
                self._row_count / num_segments,
                self._small_group / SEGMENTS_PER_PARTITION,
            )
        )

    def cuts(self, order: Sequence[str]) -> list[tuple]:
        """Return sampled boundaries, spaced one segment apart, for skewed groups only."""
        if self._row_count <= self._small_group:
            return []
        step = min(SAMPLES_PER_SEGMENT, self._segment_rows)
        fraction = step / self._segment_rows
        sample = self._rows.select(group_hash(self._keys), *order).sample(
            fraction, seed=0
        )
        points = sorted(map(tuple, sample.collect()), key=_nulls_first_key)
        groups = [
            list(group) for _, group in groupby(points, key=lambda point: point[0])
        ]
        return [
            point
            for group in groups
            if len(group) > fraction * self._small_group
            for point in group[step::step]
        ]


def _slot_boundaries(boundaries: Sequence[tuple], shifts: Sequence[int]) -> list[tuple]:
    """Return sorted ``(short hash, shifted leading value)`` pairs, merging values that are equal as doubles."""
    shifted_boundaries = [
        (group >> (64 - _SHORT_HASH_BITS), value + shift)
        for group, value, *_ in boundaries
        if value is not None and math.isfinite(value)
        for shift in shifts
    ]
    canonical: dict[float, int | float] = {}
    return sorted(
        {
            (short_hash, canonical.setdefault(float(value), value))
            for short_hash, value in shifted_boundaries
        }
    )


def _short_hash() -> Column:
    return shiftright(_GROUP, 64 - _SHORT_HASH_BITS)


def _with_slot(
    df: DataFrame, value: Column, boundaries: Sequence[int | float], data_type: DataType
) -> DataFrame:
    """Set ``SLOT`` to 2k + 1 for a value on the k-th boundary, 2k for the range below it, and 0 for null."""
    bucketizer = Bucketizer(
        splits=[-math.inf, *map(float, boundaries), math.inf],
        inputCol="_double",
        outputCol="_passed",
        handleInvalid="keep",
    )
    # Adding 0.0 also normalises -0.0 to 0.0.
    bucketed = bucketizer.transform(df.withColumn("_double", value + 0.0))
    # Large integers lose precision as doubles, so compare with the bucket's lower boundary in the original type.
    bucket = col("_passed").cast("int")
    sign = signum(value - get(_array_literal(boundaries, data_type), bucket - 1)).cast(
        "int"
    )
    slot = 2 * bucket - 1 + coalesce(sign, lit(1))
    return bucketed.withColumn(SLOT, coalesce(slot, lit(0))).drop("_double", "_passed")


def count_below(key: Column, boundaries: Sequence[tuple], schema: StructType) -> Column:
    """Count the sorted ``boundaries`` that are less than the struct ``key``, using binary search."""
    boundary_array = _array_literal(
        [dict(zip(schema.fieldNames(), boundary)) for boundary in boundaries], schema
    )
    steps = lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance(acc: Column, step: Column) -> Column:
        return when(get(boundary_array, acc + step - 1) < key, acc + step).otherwise(
            acc
        )

    return aggregate(steps, lit(0), advance)


def _array_literal(values: Sequence, data_type: DataType) -> Column:
    """Build an array from one constant-folded JSON literal, which is far cheaper than thousands of columns."""
    return from_json(lit(json.dumps(values)), ArrayType(data_type))


def _has_duplicates(boundaries: Sequence[tuple]) -> bool:
    return len(set(boundaries)) < len(boundaries)


def _nulls_first_key(point: tuple) -> list[tuple]:
    return [(value is not None, value) for value in point]
