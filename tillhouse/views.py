"""Source views of the retail warehouse and their staging schemas."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
    VarcharType,
)

from tillhouse.specs import View, layout

ID = LongType()
TEXT = StringType()
NAME = VarcharType(40)
FLAG = BooleanType()
TIME = TimestampNTZType()
MEASURE = DoubleType()

SALES = View(
    "v_sales_txn_day",
    layout(
        txn_dt=TIME,
        business_dt=TIME,
        txn_id=ID,
        item_id=ID,
        loc_id=ID,
        txn_typ=VarcharType(5),
        sales_amount=MEASURE,
        sales_quantity=LongType(),
        sales_cost=MEASURE,
        sales_discount=MEASURE,
    ),
    key=("txn_id", "item_id"),
)
MEASURE_COLUMNS = ("sales_amount", "sales_quantity", "sales_cost", "sales_discount")

LOCATION = View(
    "v_location_tr",
    layout(
        loc_id=ID,
        loc_name=NAME,
        loc_desc=NAME,
        loc_is_active=FLAG,
        loc_start_date=TIME,
        loc_is_open=FLAG,
    ),
    key=("loc_id",),
)

REGION = View("v_region_tr", layout(region_id=ID, region_desc=NAME), key=("region_id",))
DISTRICT = View(
    "v_district_tr", layout(district_id=ID, district_desc=NAME), key=("district_id",)
)
CHANNEL = View(
    "v_channel_tr", layout(channel_id=ID, channel_desc=NAME), key=("channel_id",)
)

# A bridge table links a location to a parent. The parent ID is the first column of its key.
AREA = View(
    "v_area_tr",
    layout(loc_id=ID, area_id=ID, area_desc=NAME, area_is_active_flg=FLAG),
    key=("area_id", "loc_id"),
)
ORG_LOC = View(
    "v_org_loc",
    layout(loc_id=ID, org_id=ID, org_desc=NAME, org_is_active_flag=FLAG),
    key=("org_id", "loc_id"),
)
REGION_LOC = View(
    "v_region_loc", layout(loc_id=ID, region_id=ID), key=("region_id", "loc_id")
)
DISTRICT_LOC = View(
    "v_district_loc", layout(loc_id=ID, district_id=ID), key=("district_id", "loc_id")
)
CHANNEL_LOC = View(
    "v_channel_loc", layout(loc_id=ID, channel_id=ID), key=("channel_id", "loc_id")
)

# The lookup view for each bridge's parents. Area and organisation attributes are stored inline.
PARENT_LOOKUPS = {REGION_LOC: REGION, DISTRICT_LOC: DISTRICT, CHANNEL_LOC: CHANNEL}
BRIDGES = (*PARENT_LOOKUPS, AREA, ORG_LOC)
LIVE_VIEWS = (LOCATION, REGION, DISTRICT, CHANNEL, *BRIDGES, SALES)
BY_NAME = {view.name: view for view in LIVE_VIEWS}

# The retired chain > area > region > district hierarchy, and the retired list of locations.
LEGACY_TABLE = "legacy_views"
LEGACY_AREA = View(
    "v_area",
    layout(chain_id=ID, area_id=ID, unit_name=NAME),
    key=("area_id",),
    stacked_in=LEGACY_TABLE,
)
LEGACY_REGION = View(
    "v_region",
    layout(chain_id=ID, area_id=ID, region_id=ID, unit_name=NAME),
    key=("region_id",),
    stacked_in=LEGACY_TABLE,
)
LEGACY_DISTRICT = View(
    "v_district",
    layout(chain_id=ID, area_id=ID, region_id=ID, district_id=ID, unit_name=NAME),
    key=("district_id",),
    stacked_in=LEGACY_TABLE,
)
LEGACY_LOCATION = View(
    "v_location",
    layout(location_id=ID, unit_name=NAME, stockholding_ind=VarcharType(4)),
    key=("location_id",),
    stacked_in=LEGACY_TABLE,
)

# CSV files from an earlier export, stored as one row per record. Record 1 is the header.
LANDED_RECORDS_TABLE = "raw_stage"
LANDED_RECORDS_SCHEMA = layout(
    file_name=TEXT, line_no=LongType(), view_name=TEXT, line_text=TEXT
)

# Snapshot schemas with the source's column names and types. Streaming reads need these up front.
SALES_HISTORY_SCHEMA = layout(
    **{**SALES.types, "sales_quantity": MEASURE}, snapshot_ts=TIME
)
LOCATION_HISTORY_SCHEMA = layout(
    loc_id=ID,
    loc_name=TEXT,
    loc_desc=TEXT,
    loc_is_active_flg=IntegerType(),
    loc_start_date=TIME,
    loc_is_open=IntegerType(),
    snapshot_ts=TIME,
)


def parent_id(bridge: View) -> str:
    """Return the name of a bridge table's parent ID column."""
    return bridge.key[0]
