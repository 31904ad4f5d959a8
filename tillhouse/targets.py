"""Target tables of the retail star schema, in three separately stored groups.

`STAR_TARGETS` follows classic SQL `MERGE` rules, including known defects, for reports whose figures
must not change. `SYNCED_TARGETS` is the same star schema with those defects corrected.
`LEGACY_TARGETS` is the retired hierarchy.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql.types import StringType

from tillhouse import views
from tillhouse.specs import (
    CORRECTED_RULES,
    CloseFlags,
    ForeignKey,
    MappedKey,
    MergeRules,
    RankedKey,
    Target,
    View,
    layout,
)
from tillhouse.views import FLAG, ID, MEASURE, MEASURE_COLUMNS, TIME


def dimension(name: str, view: View, surrogate_key: str, **renames: str) -> Target:
    """Build an SCD Type 1 target that merges on the view's first key column and tracks the rest.

    `renames` maps staged column names to target column names where they differ.
    """
    columns = {
        renames.get(column, column): dtype for column, dtype in view.types.items()
    }
    merge_keys = view.key[:1]
    return Target(
        load_name=f"load_{name}",
        table=f"star/{name}",
        view=view,
        schema=layout(
            **{surrogate_key: ID},
            **columns,
            rec_start_ts=TIME,
            rec_end_ts=TIME,
            rec_close_flg=FLAG,
        ),
        match_on=merge_keys,
        tracked=tuple(column for column in columns if column not in merge_keys),
        derived={
            target_name: staged_name for staged_name, target_name in renames.items()
        },
        close_flags=CloseFlags(open=False, closed=True),
        ranked_keys=(RankedKey(surrogate_key, merge_keys),),
    )


def with_corrected_rules(target: Target) -> Target:
    """Copy a target with the corrected rules, merged and keyed on its view's full natural key."""
    name = target.table.rpartition("/")[2]
    merge_keys = target.view.key
    return replace(
        target,
        load_name=f"sync_{name}",
        table=f"synced/{name}",
        match_on=merge_keys,
        concatenate_ids=False,
        tracked=tuple(column for column in target.tracked if column not in merge_keys),
        ranked_keys=tuple(
            RankedKey(key.name, merge_keys) for key in target.ranked_keys
        ),
        rules=CORRECTED_RULES,
    )


def _build_legacy_target(
    level: str,
    view: View,
    columns: tuple[str, ...],
    also_updated: tuple[str, ...],
    description: str = "unit_name",
) -> Target:
    """Build the target for a legacy hierarchy level. Only a name change updates and reopens a row."""
    return Target(
        load_name=f"load_legacy_{level}",
        table=f"legacy/{level}",
        view=view,
        schema=layout(
            **{f"{level}_key": ID},
            **{column: view.types[column] for column in columns},
            **{f"{level}_desc": StringType()},
            rec_start_ts=TIME,
            rec_end_ts=TIME,
            rec_close_flg=StringType(),
        ),
        match_on=view.key,
        tracked=(f"{level}_desc",),
        also_updated=also_updated,
        derived={f"{level}_desc": description},
        close_flags=CloseFlags(open="N", closed="Y"),
        ranked_keys=(RankedKey(f"{level}_key", view.key),),
        rules=MergeRules(reopen="on_change"),
    )


LOCATION = dimension("location", views.LOCATION, "loc_key")
REGION = dimension("region", views.REGION, "region_key")
DISTRICT = dimension("district", views.DISTRICT, "district_key")
CHANNEL = dimension("channel", views.CHANNEL, "channel_key")
AREA = dimension("area", views.AREA, "area_key")
ORG_LOC = dimension(
    "org_loc", views.ORG_LOC, "org_key", org_is_active_flag="org_is_active_flg"
)
REGION_LOC = dimension("region_loc", views.REGION_LOC, "region_loc_key")
DISTRICT_LOC = dimension("district_loc", views.DISTRICT_LOC, "district_loc_key")
CHANNEL_LOC = dimension("channel_loc", views.CHANNEL_LOC, "channel_loc_key")
SALES = Target(
    load_name="load_sales",
    table="star/sales",
    view=views.SALES,
    schema=layout(
        txn_dt=TIME,
        business_dt=TIME,
        day_key=TIME,
        txn_id=ID,
        txn_key=ID,
        item_id=ID,
        txn_line_item_key=ID,
        loc_id=ID,
        loc_key=ID,
        txn_typ=StringType(),
        **dict.fromkeys(MEASURE_COLUMNS, MEASURE),
    ),
    match_on=views.SALES.key,
    concatenate_ids=True,
    tracked=("txn_dt", "business_dt", "loc_id", "txn_typ", *MEASURE_COLUMNS),
    derived={
        "txn_dt": "to_date(txn_dt)",
        "business_dt": "to_date(business_dt)",
        "day_key": "to_date(txn_dt)",
    },
    ranked_keys=(
        RankedKey("txn_key", ("txn_id",)),
        RankedKey("txn_line_item_key", ("item_id",), dense=True),
        RankedKey("loc_key", ("loc_id",)),
    ),
)
STAR_TARGETS = (
    LOCATION,
    REGION,
    DISTRICT,
    CHANNEL,
    AREA,
    ORG_LOC,
    REGION_LOC,
    DISTRICT_LOC,
    CHANNEL_LOC,
    SALES,
)

SYNCED_LOCATION = with_corrected_rules(LOCATION)
SYNCED_LOOKUPS = (
    with_corrected_rules(REGION),
    with_corrected_rules(DISTRICT),
    with_corrected_rules(CHANNEL),
)
SYNCED_LINK_BRIDGES = (
    with_corrected_rules(REGION_LOC),
    with_corrected_rules(DISTRICT_LOC),
    with_corrected_rules(CHANNEL_LOC),
)
SYNCED_DESCRIBED_BRIDGES = (with_corrected_rules(AREA), with_corrected_rules(ORG_LOC))
SYNCED_SALES = replace(
    with_corrected_rules(SALES),
    also_updated=("day_key",),
    ranked_keys=(),
    mapped_keys=(
        MappedKey("txn_key", "txn_id"),
        MappedKey("txn_line_item_key", "item_id"),
    ),
    foreign_keys=(ForeignKey("loc_key", SYNCED_LOCATION),),
)
SYNCED_TARGETS = (
    SYNCED_LOCATION,
    *SYNCED_LOOKUPS,
    *SYNCED_LINK_BRIDGES,
    *SYNCED_DESCRIBED_BRIDGES,
    SYNCED_SALES,
)

LEGACY_AREA = _build_legacy_target(
    "area",
    views.LEGACY_AREA,
    columns=("chain_id", "area_id"),
    also_updated=("chain_id",),
)
LEGACY_REGION = _build_legacy_target(
    "region",
    views.LEGACY_REGION,
    columns=("area_id", "region_id", "chain_id"),
    also_updated=("area_id", "chain_id"),
    description="upper(unit_name)",
)
LEGACY_DISTRICT = _build_legacy_target(
    "district",
    views.LEGACY_DISTRICT,
    columns=("chain_id", "area_id", "region_id", "district_id"),
    also_updated=("area_id", "chain_id"),
)
LEGACY_LOCATION = _build_legacy_target(
    "location",
    views.LEGACY_LOCATION,
    columns=("stockholding_ind", "location_id"),
    also_updated=("stockholding_ind",),
)
LEGACY_TARGETS = (LEGACY_AREA, LEGACY_REGION, LEGACY_DISTRICT, LEGACY_LOCATION)

BY_NAME = {
    target.load_name: target
    for target in (*STAR_TARGETS, *SYNCED_TARGETS, *LEGACY_TARGETS)
}
