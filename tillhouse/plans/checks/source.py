"""Pre-load profiling and data quality checks for the source views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import views
from tillhouse.functions.logic import all_not_null
from tillhouse.operators.joins import union_by_name
from tillhouse.sources.snapshots import SnapshotFolder
from tillhouse.specs import SNAPSHOT_TS, View

CONTROL_TOTALS_SQL = """
    SELECT snapshot_ts,
           txn_typ,
           count(*) AS line_count,
           count(DISTINCT txn_id) AS txn_count,
           greatest(max(txn_id), 0) AS max_txn_id,
           CAST(round(sum(CAST(coalesce(sales_amount, 0) AS DECIMAL(32, 8))), 2) AS DOUBLE)
               AS sales_amount
    FROM v_sales_txn_day
    GROUP BY snapshot_ts, txn_typ
"""

# Foreign keys of the star schema, as (referencing view, column, referenced view).
FOREIGN_KEY_RELATIONS = (
    *((view, "loc_id", views.LOCATION) for view in (views.SALES, *views.BRIDGES)),
    *(
        (bridge, views.parent_id(bridge), view)
        for bridge, view in views.PARENT_LOOKUPS.items()
    ),
)


def run_source_query(
    spark: SparkSession, source_dir: str, statement: str = CONTROL_TOTALS_SQL
) -> DataFrame:
    """Run a SQL statement against the source views. Defaults to the sales control totals."""
    return SnapshotFolder(spark, source_dir).query(statement)


def preview_sales(
    spark: SparkSession, source_dir: str, num_rows: int = 100
) -> DataFrame:
    """Return the latest sales rows, ordered by every column so the result is deterministic.

    Each task keeps only its top N rows, which avoids a global sort.
    """
    sales = SnapshotFolder(spark, source_dir).history(views.SALES)
    recency_columns = (SNAPSHOT_TS, "txn_dt")
    tiebreakers = [name for name in sales.columns if name not in recency_columns]
    sort_order = [
        *map(F.desc_nulls_last, recency_columns),
        *map(F.asc_nulls_last, tiebreakers),
    ]
    return sales.orderBy(*sort_order).limit(num_rows)


def profile_source_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each column's position, null count, exact distinct count and maximum string length.

    Metrics are per view and snapshot. A jump between snapshots usually indicates a changed export.
    """
    histories = SnapshotFolder(spark, source_dir).histories(views.LIVE_VIEWS)
    unpivoted = union_by_name(
        _unpivot_values(view, history) for view, history in histories.items()
    )
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("table_name", SNAPSHOT_TS, "column_name", "column_position")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("is_null"), F.col("count")).otherwise(0)).alias(
                "null_count"
            ),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
            F.max(F.length("string_value")).alias("max_length"),
        )
    )


def snapshot_load_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count duplicate rows and null, conflicting, new and missing keys per view and snapshot.

    A snapshot with `keys_clean` merges without ambiguity on the view's key. Many missing keys
    suggest a truncated export, which would close rows that still exist.
    """
    histories = SnapshotFolder(spark, source_dir).histories(views.LIVE_VIEWS)
    versions = union_by_name(
        _count_distinct_rows(view, history) for view, history in histories.items()
    )
    key_stats = versions.groupBy("table_name", SNAPSHOT_TS, "key").agg(
        F.sum("count").alias("rows"), F.count("*").alias("versions")
    )
    has_key = F.isnotnull("key")
    row_count = F.col("rows")

    # Partitions of both windows contain at most one row per snapshot.
    key_window = Window.partitionBy("table_name", "key").orderBy(SNAPSHOT_TS)
    view_window = Window.partitionBy("table_name").orderBy(SNAPSHOT_TS)
    stats_by_last_seen = (
        key_stats.withColumn("last_seen", F.lag(SNAPSHOT_TS).over(key_window))
        .groupBy("table_name", SNAPSHOT_TS, "last_seen")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(has_key, 0).otherwise(row_count)).alias("null_key_rows"),
            F.count("key").alias("key_count"),
            F.sum(F.when(has_key, row_count - F.col("versions")).otherwise(0)).alias(
                "repeated_rows"
            ),
            F.count_if(has_key & (F.col("versions") > 1)).alias("conflicting_keys"),
        )
    )
    count_columns = (
        "row_count",
        "null_key_rows",
        "key_count",
        "repeated_rows",
        "conflicting_keys",
    )
    snapshot_stats = stats_by_last_seen.groupBy("table_name", SNAPSHOT_TS).agg(
        *(F.sum(name).alias(name) for name in count_columns),
        F.max("last_seen").alias("last_seen"),
        F.max_by("key_count", "last_seen").alias("keys_seen_then"),
    )
    seen_in_previous = F.col("last_seen") == F.lag(SNAPSHOT_TS).over(view_window)
    retained_keys = F.when(seen_in_previous, F.col("keys_seen_then")).otherwise(0)
    violation_count = (
        F.col("null_key_rows") + F.col("repeated_rows") + F.col("conflicting_keys")
    )
    return snapshot_stats.select(
        "table_name",
        SNAPSHOT_TS,
        *count_columns,
        (F.col("key_count") - retained_keys).alias("new_keys"),
        (F.lag("key_count", default=0).over(view_window) - retained_keys).alias(
            "missing_keys"
        ),
        (violation_count == 0).alias("keys_clean"),
    )


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find sales and bridge foreign keys missing from the referenced view in the same snapshot."""
    histories = SnapshotFolder(spark, source_dir).histories(views.LIVE_VIEWS)
    references = union_by_name(
        histories[view]
        .filter(F.isnotnull(column))
        .select(F.lit(view.name), F.lit(column), SNAPSHOT_TS, column)
        .toDF("table_name", "column_name", SNAPSHOT_TS, "missing_id")
        for view, column, _ in FOREIGN_KEY_RELATIONS
    )
    referenced_views = {
        column: ref_view for _, column, ref_view in FOREIGN_KEY_RELATIONS
    }
    valid_ids = union_by_name(
        histories[ref_view]
        .select(F.lit(column), SNAPSHOT_TS, column)
        .toDF("column_name", SNAPSHOT_TS, "missing_id")
        for column, ref_view in referenced_views.items()
    )
    ref_counts = references.groupBy(*references.columns).agg(
        F.count("*").alias("row_count")
    )
    return ref_counts.join(valid_ids.distinct(), valid_ids.columns, "left_anti").select(
        ref_counts.columns
    )


def _unpivot_values(view: View, history: DataFrame) -> DataFrame:
    """Unpivot a view to one row per value, preserving data types in `<type>_value` columns."""
    fields = [field for field in history.schema if field.name != SNAPSHOT_TS]
    position = F.col("column_position")
    exprs_by_type: dict[str, list[Column]] = {}
    for ordinal, field in enumerate(fields, start=1):
        value_expr = F.when(position == ordinal, F.col(field.name))
        exprs_by_type.setdefault(field.dataType.typeName(), []).append(value_expr)
    column_names = F.lit([field.name.lower() for field in fields])
    null_flags = F.array(*(F.isnull(field.name) for field in fields))
    return history.withColumn(
        "column_position", F.explode(F.sequence(F.lit(1), F.lit(len(fields))))
    ).select(
        F.lit(view.name).alias("table_name"),
        SNAPSHOT_TS,
        F.element_at(column_names, position).alias("column_name"),
        position,
        F.element_at(null_flags, position).alias("is_null"),
        *(
            F.coalesce(*exprs).alias(f"{type_name}_value")
            for type_name, exprs in exprs_by_type.items()
        ),
    )


def _count_distinct_rows(view: View, history: DataFrame) -> DataFrame:
    """Return the `key` and `count` of each distinct row. `key` is null if any key column is."""
    key = F.when(all_not_null(*view.key), F.array(*view.key))
    row_counts = history.groupBy(*history.columns).count()
    return row_counts.select(
        F.lit(view.name).alias("table_name"), SNAPSHOT_TS, key.alias("key"), "count"
    )
