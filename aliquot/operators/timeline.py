"""Running aggregates over ordered groups that may be heavily skewed.

A window function sends an entire group to one task. If any group is too large for that, the rows
are range-partitioned by key and sort order into evenly sized partitions (*slices*). Windows then
run within each slice and are combined with a one-row partial aggregate of the group's rows in the
other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from aliquot.workspace import materialize

MAX_GROUP_ROWS_SETTING = "spark.aliquot.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000
MAX_SLICES = 20_000

_SLICE = "_slice"


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate that can be computed per slice and then merged."""

    value: Column
    running: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    depends_on_order: bool = False


def nearest_non_null(value: Column) -> WindowAggregate:
    """Build an aggregate for the nearest non-null value, or null if there is none."""
    return WindowAggregate(
        value, lambda v: last(v, ignorenulls=True), coalesce, depends_on_order=True
    )


def max_value(value: Column) -> WindowAggregate:
    """Build an aggregate for the maximum value, or null if there is none."""
    return WindowAggregate(value, F.max, greatest)


def total(value: Column) -> WindowAggregate:
    """Build an aggregate for the sum of the values, or 0 if there are none."""
    return WindowAggregate(
        value, F.sum, lambda local, carry: zeroifnull(local) + zeroifnull(carry)
    )


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _cut_keys: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Timeline:
        """Create a timeline, range-partitioning the rows if any group exceeds the size limit.

        This materializes ``df``, so pass only the columns you need.
        """
        spark = df.sparkSession
        max_group_rows = int(
            spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
        )
        df = materialize(df)
        row_count = df.count()
        if (
            row_count <= max_group_rows
            or df.groupBy(*keys).count().where(col("count") > max_group_rows).isEmpty()
        ):
            return cls(df, tuple(keys), tuple(order))

        num_slices = min(
            row_count // max_group_rows + spark.sparkContext.defaultParallelism,
            MAX_SLICES,
        )
        partitioned = df.repartitionByRange(num_slices, *keys, *order)
        # Range bounds come from random sampling, so materialize the slices before reading them.
        sliced = materialize(partitioned.withColumn(_SLICE, spark_partition_id()))
        boundary_keys = sliced.groupBy(_SLICE).agg(
            F.max(struct(*keys)).alias("_cut_key")
        )
        return cls(
            sliced,
            tuple(keys),
            tuple(order),
            materialize(boundary_keys.select("_cut_key")),
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with every column added so far."""
        return self._rows.drop(_SLICE)

    def where(self, condition: Column) -> Timeline:
        """Filter the rows, so that subsequent aggregates include only those that match."""
        filtered = self._rows.where(condition)
        # Each aggregation reads sliced rows twice, so truncate the lineage between aggregations.
        return replace(
            self, _rows=filtered if self._cut_keys is None else materialize(filtered)
        )

    def look_back(self, **aggregates: WindowAggregate) -> Timeline:
        """Add columns that aggregate the preceding rows in each row's group."""
        return self._summarize(aggregates, asc, max_by)

    def look_ahead(self, **aggregates: WindowAggregate) -> Timeline:
        """Add columns that aggregate the following rows in each row's group."""
        return self._summarize(aggregates, desc, min_by)

    def _summarize(
        self,
        aggregates: dict[str, WindowAggregate],
        sort_direction: Callable,
        nearest_by: Callable,
    ) -> Timeline:
        def build_window(partition_cols: Sequence[str], order: Sequence[str]):
            window = Window.partitionBy(*partition_cols).orderBy(
                *map(sort_direction, order)
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        def aggregate_slice(agg: WindowAggregate) -> Column:
            if not agg.depends_on_order:
                return agg.running(agg.value)
            sort_key = when(agg.value.isNotNull(), struct(*self._order))
            return nearest_by(agg.value, sort_key)

        partition_cols = self._keys if self._cut_keys is None else (*self._keys, _SLICE)
        local_window = build_window(partition_cols, self._order)
        df = self._rows.withColumns(
            {
                name: agg.running(agg.value).over(local_window)
                for name, agg in aggregates.items()
            }
        )
        if self._cut_keys is None:
            final_cols = {
                name: agg.combine(col(name), lit(None))
                for name, agg in aggregates.items()
            }
            return replace(self, _rows=df.withColumns(final_cols))

        # Only a slice's last group can continue into the next slice. That leaves at most two partial
        # aggregates per slice, so both broadcasts are bounded by MAX_SLICES regardless of data size.
        is_boundary_key = struct(*self._keys) == col("_cut_key")
        partials = (
            self._rows.join(broadcast(self._cut_keys), is_boundary_key, "left_semi")
            .groupBy(*partition_cols)
            .agg(
                *(aggregate_slice(agg).alias(name) for name, agg in aggregates.items())
            )
        )
        cross_slice_window = build_window(self._keys, [_SLICE])
        carry_cols = [
            agg.running(col(name)).over(cross_slice_window).alias(name)
            for name, agg in aggregates.items()
        ]
        carry_df = partials.select(struct(*partition_cols), struct(*carry_cols)).toDF(
            "_to", "_carry"
        )
        joined = df.join(
            broadcast(carry_df), struct(*partition_cols) == col("_to"), "left"
        )
        final_cols = {
            name: agg.combine(col(name), col("_carry")[name])
            for name, agg in aggregates.items()
        }
        return replace(self, _rows=joined.withColumns(final_cols).drop("_to", "_carry"))
