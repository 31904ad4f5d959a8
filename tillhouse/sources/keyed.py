"""Large range-partitioned tables that are updated incrementally, a few keys at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tillhouse.operators.grouping import Aggregator, aggregate_by_key
from tillhouse.operators.joins import lookup_join, union_by_name
from tillhouse.scratch import COMPACT_CODEC, materialize
from tillhouse.sources.tables import PartitionPaths
from tillhouse.sources.warehouse import Warehouse

ID_RANGE = "id_range"
IS_STORED = "_is_stored"
IS_CHANGED = "_is_changed"

# Each range covers 2 ** RANGE_BITS consecutive IDs. Range numbers wrap around at MAX_RANGES,
# which caps the partition count when IDs are sparse.
RANGE_BITS = 20
MAX_RANGES = 16_384


class KeyedTable:
    """A table range-partitioned on its first key column, which must be an integer.

    The incoming keys determine which partitions to read, and only changed partitions are
    rewritten. The methods evaluate `df` more than once, so callers should materialize it first.

    Attributes:
        table: The underlying table, used to publish the partition paths that the methods return.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schema: StructType, key: Sequence[str]
    ) -> None:
        storage_schema = StructType([*schema, StructField(ID_RANGE, IntegerType())])
        self.table = warehouse.table(name, storage_schema, ID_RANGE)
        self.key = list(key)

    def read(self) -> DataFrame:
        return self.table.read().drop(ID_RANGE)

    def near(self, df: DataFrame) -> DataFrame:
        """Read the partitions whose ID ranges cover the keys in `df`."""
        return self.table.read(self._parts_of(df)).drop(ID_RANGE)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in `df`."""
        return lookup_join(
            self.near(df), df.select(self.key).distinct(), self.key, "left_semi"
        )

    def folded(
        self,
        df: DataFrame,
        aggregator: Aggregator,
        hot_key_aggregator: Aggregator | None = None,
    ) -> DataFrame:
        """Merge `df` with the stored rows in one shuffle and return the changed partitions' rows.

        The aggregators are passed to `aggregate_by_key`. They receive `df` plus the existing rows
        of the same partitions, flagged by `IS_STORED`. They must group by `ID_RANGE` and the key,
        and return every row to retain with an `IS_CHANGED` flag.
        """
        stored_df = self.table.read(self._parts_of(df)).withColumn(
            IS_STORED, F.lit(True)
        )
        incoming_df = self._ranged(df).withColumn(IS_STORED, F.lit(False))
        group_key = [ID_RANGE, *self.key]
        observation = Observation()
        changed_ranges = F.collect_set(
            F.when(F.col(IS_CHANGED), F.col(ID_RANGE))
        ).alias("ranges")
        merged_df = materialize(
            aggregate_by_key(
                union_by_name([stored_df, incoming_df]),
                group_key,
                aggregator,
                hot_key_aggregator,
            )
            .sortWithinPartitions(group_key)
            .observe(observation, changed_ranges),
            COMPACT_CODEC,
        )
        return merged_df.filter(F.col(ID_RANGE).isin(observation.get["ranges"]))

    def parts_with_ranges(self, df: DataFrame) -> PartitionPaths:
        """Stage an overwrite of the partitions in `df`. Return all partition paths without publishing."""
        written_partitions = self.table.write(df.select(self.table.schema.names))
        return self.table.parts_after((), written_partitions)

    def parts_with_added(self, df: DataFrame) -> PartitionPaths:
        """Stage an append of `df`. Return all partition paths without publishing."""
        affected_partitions = self._parts_of(df)
        return self._rewritten(
            affected_partitions, self.table.read(affected_partitions), df
        )

    def parts_with_replaced(self, df: DataFrame) -> PartitionPaths:
        """Like `parts_with_added`, but upsert: `df` replaces all stored rows with matching keys."""
        affected_partitions = self._parts_of(df)
        keys_df = df.select(self.key).distinct()
        retained_df = lookup_join(
            self.table.read(affected_partitions), keys_df, self.key, "left_anti"
        )
        return self._rewritten(affected_partitions, retained_df, df)

    def _parts_of(self, df: DataFrame) -> PartitionPaths:
        return self.table.parts_holding(self._ranged(df))

    def _rewritten(
        self, affected_partitions: PartitionPaths, retained_df: DataFrame, df: DataFrame
    ) -> PartitionPaths:
        merged_df = union_by_name([retained_df, self._ranged(df)]).select(
            self.table.schema.names
        )
        written_partitions = self.table.write(merged_df.hint("rebalance", ID_RANGE))
        return self.table.parts_after(affected_partitions, written_partitions)

    def _ranged(self, df: DataFrame) -> DataFrame:
        range_id = F.pmod(F.shiftright(self.key[0], RANGE_BITS), F.lit(MAX_RANGES))
        return df.withColumn(ID_RANGE, range_id.cast("int"))
