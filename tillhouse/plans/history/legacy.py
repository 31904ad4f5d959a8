"""Jobs for the legacy chain > area > region > district hierarchy and its locations."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import views
from tillhouse.functions.logic import all_not_null
from tillhouse.functions.ordering import first_row
from tillhouse.functions.text import ascii_upper
from tillhouse.operators.joins import lookup_join, union_by_name
from tillhouse.sources.snapshots import SnapshotFolder
from tillhouse.specs import SNAPSHOT_TS, View


class HierarchyLevel(NamedTuple):
    """A hierarchy level with its source view and its ancestor levels, nearest first."""

    name: str
    view: View
    above: tuple[str, ...]


LEVELS = (
    HierarchyLevel(
        "district", views.LEGACY_DISTRICT, above=("region", "area", "chain")
    ),
    HierarchyLevel("region", views.LEGACY_REGION, above=("area", "chain")),
    HierarchyLevel("area", views.LEGACY_AREA, above=("chain",)),
)


def legacy_hierarchy_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find districts and regions with a missing parent or ancestor ids that conflict with it."""
    source = SnapshotFolder(spark, source_dir)
    return union_by_name(
        _find_hierarchy_conflicts(source, level, parent)
        for level, parent in zip(LEVELS, LEVELS[1:])
    )


def legacy_hierarchy_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a closure table of (unit, ancestor) pairs per snapshot, for rollups to any level.

    Ancestors are resolved through parent links because the denormalized ids may be wrong.
    """
    source = SnapshotFolder(spark, source_dir)
    closures, parent_closure = [], None
    for level in reversed(LEVELS):
        unit_col = f"{level.name}_id"
        parent_col = f"{level.above[0]}_id"
        edges = source.history(level.view).filter(all_not_null(unit_col, parent_col))
        edges = edges.select(SNAPSHOT_TS, unit_col, parent_col).distinct()
        ancestors = edges.select(
            SNAPSHOT_TS,
            unit_col,
            F.lit(level.above[0]).alias("ancestor_level"),
            F.col(parent_col).alias("ancestor_id"),
            F.lit(1).alias("distance"),
        )
        if parent_closure is not None:
            inherited = (
                lookup_join(edges, parent_closure, [SNAPSHOT_TS, parent_col], "inner")
                .drop(parent_col)
                .distinct()
            )
            inherited = inherited.withColumn("distance", F.col("distance") + 1)
            ancestors = ancestors.unionByName(inherited)
        parent_closure = ancestors
        closures.append(
            ancestors.withColumnRenamed(unit_col, "unit_id").withColumn(
                "unit_level", F.lit(level.name)
            )
        )
    return union_by_name(closures).select(
        SNAPSHOT_TS,
        "unit_level",
        "unit_id",
        "ancestor_level",
        "ancestor_id",
        "distance",
    )


def legacy_location_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full outer join legacy and live locations to support migrating the stockholding indicator.

    Uses each location's latest row from each view. Names that differ only in padding or ASCII
    case are classified as `same`.
    """
    source = SnapshotFolder(spark, source_dir)
    legacy = _get_latest_attributes(
        source, views.LEGACY_LOCATION, "unit_name", "stockholding_ind"
    )
    live = _get_latest_attributes(source, views.LOCATION, "loc_name")
    names = (F.col("legacy.unit_name"), F.col("live.loc_name"))
    outcome = (
        F.when(F.isnull("live"), "legacy_only")
        .when(F.isnull("legacy"), "live_only")
        .when(F.equal_null(*(ascii_upper(F.trim(name)) for name in names)), "same")
        .otherwise("renamed")
    )
    joined = legacy.toDF("loc_id", "legacy").join(
        live.toDF("loc_id", "live"), "loc_id", "full"
    )
    return joined.select(
        "loc_id",
        F.col("legacy.unit_name").alias("legacy_name"),
        "legacy.stockholding_ind",
        "live.loc_name",
        outcome.alias("outcome"),
    )


def _find_hierarchy_conflicts(
    source: SnapshotFolder, level: HierarchyLevel, parent_level: HierarchyLevel
) -> DataFrame:
    unit_col = f"{level.name}_id"
    parent_col = f"{parent_level.name}_id"
    join_keys = [SNAPSHOT_TS, *(f"{name}_id" for name in level.above)]
    units = source.history(level.view).filter(F.isnotnull(unit_col))
    parents = source.history(parent_level.view).filter(F.isnotnull(parent_col))
    parent_paths = parents.select(join_keys).distinct()
    unmatched = lookup_join(
        units, parent_paths, join_keys, "left_anti", match_nulls=True
    )
    known_parents = parents.select(
        SNAPSHOT_TS, parent_col, F.lit("mismatch").alias("problem")
    ).distinct()
    return (
        lookup_join(unmatched, known_parents, [SNAPSHOT_TS, parent_col])
        .select(
            SNAPSHOT_TS,
            F.lit(level.view.name.upper()).alias("view_name"),
            F.col(unit_col).alias("unit_id"),
            F.col(parent_col).alias("parent_id"),
            F.coalesce("problem", F.lit("no_parent")).alias("problem"),
        )
        .distinct()
    )


def _get_latest_attributes(
    source: SnapshotFolder, view: View, *columns: str
) -> DataFrame:
    """Return each key with a struct of `columns` from the latest snapshot that contains it."""
    history = source.history(view).filter(all_not_null(*view.key))
    return history.groupBy(*view.key).agg(first_row(*columns, newest=SNAPSHOT_TS))
