"""A catalog of named tables stored under one root folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from tillhouse.folders import Folder
from tillhouse.scratch import COMPACT_CODEC, new_scratch_folder
from tillhouse.sources.landing import LandingZone, list_superseded_extracts
from tillhouse.sources.statements import run_sql
from tillhouse.sources.tables import Table
from tillhouse.specs import Target

# Fact tables are partitioned by the load that inserted the row. Unlike a date, the load number is
# never corrected, and a partition stops changing once its line items have aged out of the source.
LOAD_NO = "load_no"


class Warehouse:
    """The tables under one root folder, named `namespace/table`, such as `star/location`.

    Without a root, the warehouse uses an empty scratch folder that lasts until the application ends.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = Folder(spark, root) if root else new_scratch_folder(spark)

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ) -> Table:
        """Open a table, creating it if it does not exist and a schema is given."""
        return Table(self.root / name, schema, partition_by, COMPACT_CODEC)

    def target(self, target: Target) -> Table:
        """Open a target's table, creating it if it does not exist."""
        if not target.is_fact:
            return self.table(target.table, target.schema)
        schema = StructType([*target.schema, StructField(LOAD_NO, IntegerType())])
        return self.table(target.table, schema, LOAD_NO)

    def read(self, target: Target) -> DataFrame:
        """Read the latest version of a target's table."""
        return self.target(target).read().select(target.schema.names)

    def landing(self, view_name: str, columns: Sequence[str]) -> LandingZone:
        """Return a view's landing zone, located at or under `landing/<view>`."""
        return LandingZone(self.root / "landing" / view_name, columns)

    def save(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Create or replace a table from `df`, and return the stored data."""
        table = self.table(name, df.schema, partition_by)
        if partition_by:
            # Rebalancing writes one file per small partition while still splitting skewed ones.
            df = df.hint("rebalance", partition_by)
        table.recreate(df, partition_by)
        return table.read()

    def query(self, statement: str) -> DataFrame:
        """Run Spark SQL against the stored tables. `star/location` is exposed as `star_location`."""
        tables_by_alias = {name.replace("/", "_"): name for name in self.table_names()}
        return run_sql(
            self.spark,
            statement,
            tables_by_alias,
            lambda name: self.table(tables_by_alias[name]).read(),
        )

    def table_names(self) -> list[str]:
        names = (
            f"{namespace}/{name}"
            for namespace in self.root.names()
            for name in (self.root / namespace).names()
        )
        return [name for name in names if (self.root / name / "versions").names()]

    def unused_paths(self, keep_versions: int = 1) -> list[str]:
        """List superseded extracts and folders not referenced by the retained table versions."""
        landing = self.root / "landing"
        path_lists = [
            self.table(name).unused_folders(keep_versions)
            for name in self.table_names()
        ]
        path_lists += [
            list_superseded_extracts(landing / name) for name in landing.names()
        ]
        return [path for paths in path_lists for path in paths]
