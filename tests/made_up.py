"""Generate small synthetic source datasets with far more data quality issues than real ones."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ID = pa.int64()
TEXT = pa.string()
FLAG = pa.int32()
MEASURE = pa.float64()
TIMESTAMP = pa.timestamp("us")

COLUMNS = {
    "v_sales_txn_day": {
        **dict(
            txn_dt=TIMESTAMP,
            business_dt=TIMESTAMP,
            txn_id=ID,
            item_id=ID,
            loc_id=ID,
            txn_typ=TEXT,
        ),
        **{
            f"sales_{name}": MEASURE
            for name in ("amount", "quantity", "cost", "discount")
        },
    },
    "v_location_tr": {
        **dict(loc_id=ID, loc_name=TEXT, loc_desc=TEXT),
        **dict(loc_is_active_flg=FLAG, loc_start_date=TIMESTAMP, loc_is_open=FLAG),
    },
    "v_region_tr": dict(region_id=ID, region_desc=TEXT),
    "v_district_tr": dict(district_id=ID, district_desc=TEXT),
    "v_channel_tr": dict(channel_id=ID, channel_desc=TEXT),
    "v_area_tr": dict(loc_id=ID, area_id=ID, area_desc=TEXT, area_is_active_flg=FLAG),
    "v_org_loc": dict(loc_id=ID, org_id=ID, org_desc=TEXT, org_is_active_flg=FLAG),
    "v_region_loc": dict(loc_id=ID, region_id=ID),
    "v_district_loc": dict(loc_id=ID, district_id=ID),
    "v_channel_loc": dict(loc_id=ID, channel_id=ID),
    "legacy_views": {
        **dict(view_name=TEXT, chain_id=ID, area_id=ID, region_id=ID, district_id=ID),
        **dict(location_id=ID, unit_name=TEXT, stockholding_ind=TEXT),
    },
}
SCHEMAS = {
    name: pa.schema({**columns, "snapshot_ts": TIMESTAMP})
    for name, columns in COLUMNS.items()
}
SCHEMAS["raw_stage"] = pa.schema(
    dict(file_name=TEXT, line_no=ID, view_name=TEXT, line_text=TEXT)
)

# Weekly runs. The second falls in New York's daylight saving time gap.
RUN_TIMES = [datetime(2025, 3, 2, 2, 30) + timedelta(weeks=week) for week in range(4)]

# Synthetic strings that cover whitespace, quoting, escaping and Unicode edge cases.
EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        " padded ",
        "Padded",
        "PADDED",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash",
        "\\N",
    ),
    *(
        "two\nlines",
        "carriage\rreturn",
        "both\r\nends\r\n",
        "\ttab",
        "#hash",
        "null",
        "\x00",
    ),
    *("Straße", "STRASSE", "東京", "🛒" * 40, "\uffee", "\ufeffmark", "x" * 40),
]
OVERLONG_STRINGS = ["y" * 41, "z" * 40 + " "]


def write_source(folder: Path, **tables: list[tuple]) -> str:
    """Write each table's rows, given in schema column order, to a Parquet file in the source folder."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_sale(txn_id, item_id, snapshot_ts=RUN_TIMES[0], **values) -> tuple:
    """Build a sales row from default values and the given overrides."""
    row = {
        **dict(txn_dt=datetime(2025, 3, 1, 10, 15), business_dt=datetime(2025, 3, 1)),
        **dict(txn_id=txn_id, item_id=item_id, loc_id=1, txn_typ="SALE"),
        **dict(
            sales_amount=10.0, sales_quantity=1.0, sales_cost=6.0, sales_discount=0.0
        ),
    }
    return (*{**row, **values}.values(), snapshot_ts)


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all source tables with nulls, duplicates, conflicting values, gaps and ID collisions."""
    rng = random.Random(seed)
    names = [*EDGE_CASE_STRINGS, *OVERLONG_STRINGS, None, None]
    flags = [0, 1, 1, 2, -1, None]
    start = datetime(2025, 3, 9, 2, 10)
    timestamps = [
        None,
        *(start + timedelta(days=days, hours=days % 5) for days in range(-50, 12, 3)),
    ]
    timestamps += [start, start + timedelta(microseconds=250)]
    amounts = [None, 0.0, -0.0, 0.005, 1.1, 2.2, -3.3, 19.99, 1e9 + 0.01]
    quantities = [None, 0.0, 0.25, -0.5, 0.5, 1.0, 1.25, 2.5, -2.5]
    location_ids = [-1, *range(14)]
    parent_ids = [-3, *range(1, 10)]
    legacy_parent_ids = [1, 2, 3, None]

    def generate_snapshots(keys: list[tuple], *choices: list) -> list[tuple]:
        return _generate_snapshot_rows(rng, keys, choices)

    def to_keys(values: list) -> list[tuple]:
        return [(value,) for value in values]

    sales_keys = [
        (txn, item) for txn in (-1, 1, 2, 5, 11, 12, 112) for item in (1, 2, 12, 21, 23)
    ]
    sales = generate_snapshots(
        rng.sample(sales_keys, 30),
        *(
            timestamps,
            timestamps,
            [*location_ids[:5], 99, None],
            ["SALE", "sale", "SALE ", "REFUND", "", None],
        ),
        *(amounts, quantities, amounts, amounts),
    )
    areas = generate_snapshots(to_keys([1, 2]), legacy_parent_ids, names)
    regions = generate_snapshots(
        to_keys([1, 2, 4, 5]), legacy_parent_ids, legacy_parent_ids, names
    )
    districts = generate_snapshots(
        to_keys(parent_ids),
        legacy_parent_ids,
        legacy_parent_ids,
        legacy_parent_ids,
        names,
    )
    locations = generate_snapshots(
        to_keys([*location_ids[3:], 50]), names, ["Y", "N", "MAYBE", None]
    )
    legacy_rows = [
        (
            view,
            *ancestor_ids,
            unit_id,
            *[None] * (4 - len(ancestor_ids)),
            name,
            None,
            snapshot_ts,
        )
        for view, units in (
            ("V_AREA", areas),
            ("V_REGION", regions),
            ("V_DISTRICT", districts),
        )
        for unit_id, *ancestor_ids, name, snapshot_ts in units
    ]
    legacy_rows += [("V_LOCATION", None, None, None, None, *row) for row in locations]
    return {
        "v_sales_txn_day": [(*row[2:4], *row[:2], *row[4:]) for row in sales],
        "v_location_tr": generate_snapshots(
            to_keys(location_ids), names, names, flags, timestamps, flags
        ),
        "v_region_tr": generate_snapshots(to_keys(parent_ids), names),
        "v_district_tr": generate_snapshots(to_keys(parent_ids), names),
        "v_channel_tr": generate_snapshots(to_keys(parent_ids), names),
        "v_area_tr": generate_snapshots(
            to_keys(location_ids), [*range(30), None], names, flags
        ),
        "v_org_loc": generate_snapshots(
            to_keys(list(range(150))), [1, 1, 1, 2], ["Main", None], [1, None]
        ),
        "v_region_loc": generate_snapshots(to_keys(location_ids), [*parent_ids, None]),
        "v_district_loc": generate_snapshots(to_keys(location_ids), list(range(1, 25))),
        "v_channel_loc": generate_snapshots(to_keys(location_ids), [1, 2, 3]),
        "legacy_views": legacy_rows,
        "raw_stage": _generate_landed_records(rng),
    }


def _generate_snapshot_rows(
    rng: random.Random, keys: list[tuple], choices: tuple[list, ...]
) -> list[tuple]:
    """Generate snapshots for three of the runs, with keys randomly inserted, updated and deleted."""
    values = {key: [rng.choice(options) for options in choices] for key in keys}

    def resample_one_column(key: tuple) -> list:
        column = rng.randrange(len(choices))
        return [
            *values[key][:column],
            rng.choice(choices[column]),
            *values[key][column + 1 :],
        ]

    rows = []
    for snapshot_ts in sorted(rng.sample(RUN_TIMES, 3)):
        duplicate_rate = rng.choice([0, 0.05, 0.3])
        for key in rng.sample(keys, round(0.8 * len(keys))):
            if rng.random() < 0.3:
                values[key] = resample_one_column(key)
            rows.append((*key, *values[key], snapshot_ts))
            while rng.random() < duplicate_rate:
                rows.append(
                    (
                        *key,
                        *rng.choice([values[key], resample_one_column(key)]),
                        snapshot_ts,
                    )
                )
        if rng.random() < 0.3:
            rows.append(
                (None, *keys[0][1:], *resample_one_column(keys[0]), snapshot_ts)
            )
    return rows


def _generate_landed_records(rng: random.Random) -> list[tuple]:
    """Generate synthetic CSV records, about half of which are corrupted."""
    timestamps = ["2025-03-09 02:30:00", '"2024-02-29 23:59:59"', ""]
    numbers = [
        "1",
        "12",
        "-2.5",
        "2.4999",
        "007",
        '"21"',
        "-0.0",
        "123456789012",
        "",
        '""',
    ]
    strings = ["SALE", '"a,b"', '"a""b"', '"a\nb"', " x ", ""]
    flags = ["0", "1", '"1"', ""]
    bad_values = [
        'a"b',
        '"open',
        '"a"b',
        "1,2",
        "n/a",
        "1e3",
        "+1",
        " 1",
        "1.",
        ".5",
        "1\n",
        "٣",
        "2",
    ]
    bad_values += [
        "1" * 19,
        "2025-02-30 00:00:00",
        "2025-03-01 24:00:00",
        "2025-3-1 0:00:00",
        "w" * 41,
    ]
    layouts = {
        "V_SALES_TXN_DAY": [
            timestamps,
            timestamps,
            *[numbers] * 3,
            strings,
            *[numbers] * 4,
        ],
        "V_LOCATION_TR": [numbers, strings, strings, flags, timestamps, flags],
    }
    records = [("other.csv", 2, "V_OTHER", "1,2")]
    for view, layout in layouts.items():
        header = ",".join(COLUMNS[view.lower()])
        for file_index, header_line in enumerate(
            [header, header.upper(), f"{header} ", None]
        ):
            file_name = f"{view}/{file_index}.csv"
            records += [(file_name, 1, view, header_line)] if header_line else []
            for line_no in range(2, 2 + 25 * file_index):
                fields = [rng.choice(options) for options in layout]
                if file_index > 1 and rng.random() < 0.6:
                    fields[rng.randrange(len(fields))] = rng.choice(bad_values)
                    fields = fields[: rng.choice([0, -1, *[None] * 10])]
                records.append((file_name, line_no, view, ",".join(fields)))
    return records
