"""Row-by-row Python reference implementations of the loads, used to verify the Spark jobs.

This module is independent of the library, including its table definitions.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from typing import NamedTuple

import pyarrow.parquet as pq

OPEN_END_TS = datetime(2199, 12, 31, 23, 59, 59, 999999)
MAX_TEXT_LENGTHS = defaultdict(lambda: 40, txn_typ=5, stockholding_ind=4)

# (snapshot timestamp, rows) pairs, oldest first.
Snapshots = list[tuple[datetime, list[dict]]]


class LoadSpec(NamedTuple):
    """A classic load's source table, merge key columns, and the id ranked for each surrogate key."""

    table: str
    ids: tuple[str, ...]
    keys: dict[str, str]


STAR_LOADS = {
    "load_location": LoadSpec("v_location_tr", ("loc_id",), {"loc_key": "loc_id"}),
    "load_area": LoadSpec("v_area_tr", ("area_id",), {"area_key": "area_id"}),
    "load_org_loc": LoadSpec("v_org_loc", ("org_id",), {"org_key": "org_id"}),
    **{
        f"load_{name}": LoadSpec(
            table, (f"{level}_id",), {f"{name}_key": f"{level}_id"}
        )
        for level in ("region", "district", "channel")
        for name, table in (
            (level, f"v_{level}_tr"),
            (f"{level}_loc", f"v_{level}_loc"),
        )
    },
    "load_sales": LoadSpec(
        "v_sales_txn_day",
        ("txn_id", "item_id"),
        {"txn_key": "txn_id", "txn_line_item_key": "item_id", "loc_key": "loc_id"},
    ),
}

# Columns of each legacy hierarchy level, excluding its id and name.
LEGACY_PARENT_IDS = {
    "area": ("chain_id",),
    "region": ("chain_id", "area_id"),
    "district": ("chain_id", "area_id", "region_id"),
    "location": ("stockholding_ind",),
}


def read(source_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()


def read_snapshots(source_dir: str, table: str) -> Snapshots:
    return _group_by_snapshot(read(source_dir, table))


def group_rows_by(rows, key_func) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return dict(groups)


def get_current_sales_lines(source_dir: str) -> list[dict]:
    lines = []
    for line_key, rows in group_rows_by(
        read(source_dir, "v_sales_txn_day"), line_ids
    ).items():
        latest_ts = max(row["snapshot_ts"] for row in rows)
        if None not in line_key:
            lines += _deduplicate(
                row for row in rows if row["snapshot_ts"] == latest_ts
            )
    return lines


@cache
def classic_load(source_dir: str, name: str) -> tuple[list[dict], list[dict]]:
    """Return the final target rows of a classic load and one audit row per snapshot."""
    return apply_classic_load(read_snapshots(source_dir, STAR_LOADS[name].table), name)


def apply_classic_load(
    snapshots: Snapshots, name: str
) -> tuple[list[dict], list[dict]]:
    spec, target, audit = STAR_LOADS[name], [], []
    close_flags = None if name == "load_sales" else (False, True)
    for snapshot_ts, source_rows in snapshots:
        valid_rows = [_cast_row(row) for row in source_rows if fits(row)]
        compare_cols = [
            column for column in _cast_row(source_rows[0]) if column not in spec.ids
        ]
        counts = _merge_snapshot(
            target,
            valid_rows,
            spec,
            snapshot_ts,
            compare_cols,
            compare_cols,
            close_flags,
        )
        audit.append(
            dict(load_name=name, snapshot_ts=snapshot_ts, source_rows=len(source_rows))
            | dict(rejected_rows=len(source_rows) - len(valid_rows), **counts)
        )
    return target, audit


def build_legacy_dimension(source_dir: str, level: str) -> list[dict]:
    id_col = f"{level}_id"
    desc_col = f"{level}_desc"
    target = []
    spec = LoadSpec("legacy_views", (id_col,), {f"{level}_key": id_col})
    update_cols = [
        desc_col,
        *(column for column in LEGACY_PARENT_IDS[level] if column != "region_id"),
    ]
    view_rows = [
        row
        for row in read(source_dir, spec.table)
        if row["view_name"] == f"V_{level.upper()}"
    ]
    for snapshot_ts, source_rows in _group_by_snapshot(view_rows):
        rows = []
        for row in filter(fits, source_rows):
            unit_name = row["unit_name"]
            desc_field = {
                desc_col: (
                    unit_name.upper() if unit_name and level == "region" else unit_name
                )
            }
            rows.append(
                {column: row[column] for column in (id_col, *LEGACY_PARENT_IDS[level])}
                | desc_field
            )
        _merge_snapshot(
            target, rows, spec, snapshot_ts, [desc_col], update_cols, ("N", "Y")
        )
    return target


def build_synced_dimension(
    source_dir: str, table: str, id_cols: tuple[str, ...], key_col: str
) -> list[dict]:
    return apply_synced_dimension(read_snapshots(source_dir, table), id_cols, key_col)


def apply_synced_dimension(
    snapshots: Snapshots, id_cols: tuple[str, ...], key_col: str
) -> list[dict]:
    target = {}
    for snapshot_ts, source_rows in snapshots:
        valid_rows, source_keys = screen(source_rows, id_cols)
        for natural_key, row in sorted(valid_rows.items()):
            target_row = target.setdefault(
                natural_key, {key_col: len(target) + 1, "rec_close_flg": True}
            )
            if target_row["rec_close_flg"] or any(
                target_row[name] != row[name] for name in row
            ):
                target_row.update(
                    row,
                    rec_start_ts=snapshot_ts,
                    rec_end_ts=OPEN_END_TS,
                    rec_close_flg=False,
                )
        for natural_key, target_row in target.items():
            if natural_key not in source_keys and not target_row["rec_close_flg"]:
                target_row.update(rec_end_ts=snapshot_ts, rec_close_flg=True)
    return list(target.values())


def build_synced_sales(source_dir: str) -> list[dict]:
    locations = build_synced_dimension(
        source_dir, "v_location_tr", ("loc_id",), "loc_key"
    )
    return apply_synced_sales(read_snapshots(source_dir, "v_sales_txn_day"), locations)


def apply_synced_sales(snapshots: Snapshots, locations: list[dict]) -> list[dict]:
    loc_keys = {row["loc_id"]: row["loc_key"] for row in locations}
    lines, txn_keys, item_keys = {}, {}, {}
    for _, source_rows in snapshots:
        valid_rows, _ = screen(source_rows, ("txn_id", "item_id"))
        lines.update(valid_rows)
        for key_map, ids in zip((txn_keys, item_keys), zip(*valid_rows)):
            for value in sorted(ids):
                key_map.setdefault(value, len(key_map) + 1)
    return [
        dict(row, day_key=row["txn_dt"], loc_key=loc_keys.get(row["loc_id"]))
        | dict(txn_key=txn_keys[txn_id], txn_line_item_key=item_keys[item_id])
        for (txn_id, item_id), row in lines.items()
    ]


def _merge_snapshot(
    target, rows, spec, snapshot_ts, compare_cols, update_cols, close_flags
) -> dict:
    """Upsert one snapshot into `target` with SQL `MERGE` and `UPDATE ... NOT IN` semantics."""

    def merge_key(row):
        ids = [row[name] for name in spec.ids]
        return None if None in ids else "".join(map(str, ids))

    def has_changed(target_row, source_row):
        pairs = ((target_row[name], source_row[name]) for name in compare_cols)
        return any(None not in pair and pair[0] != pair[1] for pair in pairs)

    source_by_key = group_rows_by(rows, merge_key)
    matchable_rows = [
        target_row for target_row in target if merge_key(target_row) is not None
    ]
    updates = [
        (target_row, changes)
        for target_row in matchable_rows
        if (
            changes := [
                row
                for row in source_by_key.get(merge_key(target_row), [])
                if has_changed(target_row, row)
            ]
        )
    ]
    existing_keys = set(map(merge_key, matchable_rows))
    inserts = [dict(row) for row in rows if merge_key(row) not in existing_keys]
    merge_failed = any(len(changes) > 1 for _, changes in updates)
    if merge_failed:
        updates, inserts = [], []

    validity_period = (
        dict(rec_start_ts=snapshot_ts, rec_end_ts=OPEN_END_TS) if close_flags else {}
    )
    for target_row, (change,) in updates:
        target_row.update(
            {name: change[name] for name in update_cols}, **validity_period
        )
        if close_flags == ("N", "Y"):
            target_row["rec_close_flg"] = "N"
    for key_col, id_col in spec.keys.items():
        key_offset = max([0, *(row[id_col] for row in rows if row[id_col] is not None)])
        ids = [row[id_col] for row in inserts]
        ids = list(set(ids)) if key_col == "txn_line_item_key" else ids
        ids.sort(key=lambda value: (value is None, value or 0))
        ranks = {value: rank for rank, value in reversed(list(enumerate(ids, start=1)))}
        for row in inserts:
            row[key_col] = key_offset + ranks[row[id_col]]
    for row in inserts:
        row.update(
            dict(validity_period, rec_close_flg=close_flags[0])
            if close_flags
            else dict(day_key=row["txn_dt"])
        )
    target += inserts

    should_close = close_flags and rows and None not in source_by_key
    rows_to_close = [
        target_row
        for target_row in matchable_rows
        if should_close and merge_key(target_row) not in source_by_key
    ]
    for target_row in rows_to_close:
        target_row.update(rec_end_ts=snapshot_ts, rec_close_flg=close_flags[1])
    change_counts = dict(
        inserted_rows=len(inserts),
        updated_rows=len(updates),
        closed_rows=len(rows_to_close),
    )
    unchanged_count = len(target) - sum(change_counts.values())
    return dict(
        merge_failed=merge_failed,
        **change_counts,
        unchanged_rows=unchanged_count,
        target_rows=len(target),
    )


def screen(source_rows: list[dict], id_cols: tuple[str, ...]) -> tuple[dict, set]:
    """Return the valid, deduplicated rows by natural key, and the set of all keys in the snapshot."""
    groups = group_rows_by(
        map(_cast_row, source_rows), lambda row: tuple(row[name] for name in id_cols)
    )
    valid_rows = {
        natural_key: rows[0]
        for natural_key, rows in groups.items()
        if None not in natural_key and len(_deduplicate(rows)) == 1 and fits(rows[0])
    }
    return valid_rows, set(groups)


def _group_by_snapshot(rows: list[dict]) -> Snapshots:
    return sorted(group_rows_by(rows, lambda row: row.pop("snapshot_ts")).items())


def fits(row: dict) -> bool:
    return all(
        len(v) <= MAX_TEXT_LENGTHS[name]
        for name, v in row.items()
        if isinstance(v, str)
    )


def _cast_row(row: dict) -> dict:
    typed_row = {}
    for name, value in row.items():
        if value is None:
            pass
        elif "_is_" in name:
            value = value != 0
        elif name in ("txn_dt", "business_dt"):
            value = datetime(value.year, value.month, value.day)
        elif name == "sales_quantity":
            value = float(Decimal(value).quantize(Decimal(1), ROUND_HALF_UP))
        typed_row["loc_is_active" if name == "loc_is_active_flg" else name] = value
    return typed_row


def line_ids(row: dict) -> tuple:
    return row["txn_id"], row["item_id"]


def _deduplicate(rows) -> list[dict]:
    return list({tuple(row.values()): row for row in rows}.values())
