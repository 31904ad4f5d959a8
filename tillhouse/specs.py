"""Declarative specs for extraction and loading. A new table needs a `View` and a `Target`."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, NamedTuple

from pyspark.sql.types import DataType, StringType, StructField, StructType, VarcharType

SNAPSHOT_TS = "snapshot_ts"
REJECT_REASON = "reason"


def layout(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


@dataclass(frozen=True, eq=False)
class View:
    """A source view and its staging schema. Source columns map to `layout` by position.

    Attributes:
        name: Lower-case name of the view in the source.
        layout: The staging schema. A `VarcharType` sets the maximum string length.
        key: Natural key columns. The source does not enforce uniqueness.
        stacked_in: The table that this view shares with others, distinguished by `view_name`.
    """

    name: str
    layout: StructType
    key: tuple[str, ...]
    stacked_in: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.layout.fieldNames()

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]

    @property
    def text_limits(self) -> dict[str, int]:
        return {
            column.name: column.dataType.length
            for column in self.layout
            if isinstance(column.dataType, VarcharType)
        }

    @property
    def types(self) -> dict[str, DataType]:
        """The storage type of each column, with `VarcharType` mapped to `StringType`."""
        return {
            column.name: (
                StringType() if column.name in self.text_limits else column.dataType
            )
            for column in self.layout
        }


@dataclass(frozen=True)
class MergeRules:
    """Edge-case handling for a merge. The defaults match a classic SQL `MERGE`.

    Attributes:
        null_safe: Use null-safe comparison, so that changes to or from null are detected.
        reopen: When to reopen a closed row whose ID reappears in the source.
        restamp_closed: Update the end timestamp of already closed rows on every load.
        key_base: Start ranked keys after the snapshot's maximum natural key, which can produce
            duplicates, or after the target's maximum surrogate key, which cannot.
        screen: Deduplicate identical rows, and exclude null IDs and IDs with conflicting rows
            from the merge. This prevents ambiguous matches.
        reject_null_ids: Reject a snapshot that contains a null ID.
        reject_empty: Reject an empty snapshot instead of closing every row.
    """

    null_safe: bool = False
    reopen: Literal["never", "on_change", "always"] = "never"
    restamp_closed: bool = True
    key_base: Literal["source", "target"] = "source"
    screen: bool = False
    reject_null_ids: bool = False
    reject_empty: bool = False


CLASSIC_RULES = MergeRules()
CORRECTED_RULES = MergeRules(
    null_safe=True,
    reopen="always",
    restamp_closed=False,
    key_base="target",
    screen=True,
    reject_empty=True,
)


class RankedKey(NamedTuple):
    """A surrogate key: an offset plus the row's rank by `ids`. Unless `dense`, ties leave gaps."""

    name: str
    ids: tuple[str, ...]
    dense: bool = False


class MappedKey(NamedTuple):
    """A stable surrogate key for each value of `id`, assigned from 1 in order of first arrival."""

    name: str
    id: str


class ForeignKey(NamedTuple):
    """A fact column `name`, looked up by natural key in a dimension loaded with `screen` enabled."""

    name: str
    dimension: Target


class CloseFlags(NamedTuple):
    """The values of `rec_close_flg`."""

    open: bool | str
    closed: bool | str


@dataclass(frozen=True, eq=False)
class Target:
    """A warehouse table and the configuration for merging view snapshots into it.

    Attributes:
        load_name: Name of this target's loads in the audit table.
        table: Name of the table in the warehouse.
        view: The source view.
        schema: The table schema, including keys and audit columns.
        match_on: Merge key columns for matching source and target rows. Null keys never match.
        tracked: Columns whose change triggers an update.
        also_updated: Columns that are updated with the row but never trigger an update.
        derived: SQL expressions that compute derived columns from the staged columns.
        concatenate_ids: Match on the concatenated IDs instead of on each ID separately.
        close_flags: Set for a dimension, which has audit columns and closes (soft-deletes) rows
            missing from the source. A fact table has no audit columns or soft deletes.
    """

    load_name: str
    table: str
    view: View
    schema: StructType
    match_on: tuple[str, ...]
    tracked: tuple[str, ...]
    also_updated: tuple[str, ...] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    concatenate_ids: bool = False
    close_flags: CloseFlags | None = None
    ranked_keys: tuple[RankedKey, ...] = ()
    mapped_keys: tuple[MappedKey, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    rules: MergeRules = CLASSIC_RULES

    @property
    def updated(self) -> tuple[str, ...]:
        return self.tracked + self.also_updated

    @property
    def fed_types(self) -> dict[str, DataType]:
        """The type of each column copied or derived from the view, in target schema order."""
        source_columns = {*self.view.columns, *self.derived}
        return {
            column.name: column.dataType
            for column in self.schema
            if column.name in source_columns
        }

    @property
    def is_fact(self) -> bool:
        return self.close_flags is None
