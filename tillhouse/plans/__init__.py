"""The batch jobs.

Every job takes a session and a folder of source snapshots, and returns a DataFrame. Jobs that store
tables also take `warehouse_dir`; without it they work in an empty, temporary warehouse.
"""

from tillhouse.plans.checks.estimates import (
    approx_basket_quantiles,
    approx_distinct_sales_counts,
    approx_hot_keys,
    approx_snapshot_overlap,
)
from tillhouse.plans.checks.merges import (
    ambiguous_bridge_matches,
    ambiguous_sales_matches,
    location_load_differences,
    reissued_location_keys,
    sales_key_collisions,
    stale_sales_keys,
)
from tillhouse.plans.checks.sales import (
    daily_sales_restatements,
    late_sales_profile,
    missing_trading_days,
    reconcile_sales_fact,
)
from tillhouse.plans.checks.source import (
    orphan_references,
    preview_sales,
    profile_source_columns,
    run_source_query,
    snapshot_load_gate,
)
from tillhouse.plans.history.legacy import (
    legacy_hierarchy_closure,
    legacy_hierarchy_conflicts,
    legacy_location_migration,
)
from tillhouse.plans.history.locations import (
    location_attribute_changes,
    location_history,
)
from tillhouse.plans.history.sales import sales_change_feed, soft_close_sales
from tillhouse.plans.loading.backfill import backfill_sales_from_files
from tillhouse.plans.loading.extract import (
    extract_area,
    extract_channel,
    extract_channel_loc,
    extract_district,
    extract_district_loc,
    extract_location,
    extract_org_loc,
    extract_region,
    extract_region_loc,
    extract_sales,
)
from tillhouse.plans.loading.from_staging import load_from_staging
from tillhouse.plans.loading.landed_files import (
    audit_landed_files,
    stage_location_files,
    stage_sales_files,
)
from tillhouse.plans.loading.migration import migrate_sales_fact
from tillhouse.plans.loading.reconciliation import reconcile_extracts
from tillhouse.plans.loading.recovery import resume_refresh
from tillhouse.plans.loading.replay import replay_quarantined_sales
from tillhouse.plans.loading.star import (
    load_area,
    load_audit,
    load_channel,
    load_channel_loc,
    load_district,
    load_district_loc,
    load_legacy_area,
    load_legacy_district,
    load_legacy_location,
    load_legacy_region,
    load_location,
    load_org_loc,
    load_region,
    load_region_loc,
    load_sales,
    refresh_warehouse,
)
from tillhouse.plans.loading.work_table import append_sales_work_table
from tillhouse.plans.marts.baskets import frequent_item_sets, item_pair_affinity
from tillhouse.plans.marts.dimensions import (
    build_day_dimension,
    build_item_dimension,
    district_lineage_groups,
    flatten_location_hierarchy,
    infer_late_locations,
)
from tillhouse.plans.marts.sales import (
    channel_org_sales_cube,
    daily_location_sales,
    district_sales_as_was,
    publish_sales_mart,
    sales_hierarchy_rollup,
    top_items_per_region,
    transaction_baskets,
)
from tillhouse.plans.models.anomalies import score_unusual_transactions
from tillhouse.plans.models.costs import impute_sales_cost
from tillhouse.plans.models.forecast import forecast_location_sales
from tillhouse.plans.models.segments import segment_locations

__all__ = [
    "ambiguous_bridge_matches",
    "ambiguous_sales_matches",
    "append_sales_work_table",
    "approx_basket_quantiles",
    "approx_distinct_sales_counts",
    "approx_hot_keys",
    "approx_snapshot_overlap",
    "audit_landed_files",
    "backfill_sales_from_files",
    "build_day_dimension",
    "build_item_dimension",
    "channel_org_sales_cube",
    "daily_location_sales",
    "daily_sales_restatements",
    "district_lineage_groups",
    "district_sales_as_was",
    "extract_area",
    "extract_channel",
    "extract_channel_loc",
    "extract_district",
    "extract_district_loc",
    "extract_location",
    "extract_org_loc",
    "extract_region",
    "extract_region_loc",
    "extract_sales",
    "flatten_location_hierarchy",
    "forecast_location_sales",
    "frequent_item_sets",
    "impute_sales_cost",
    "infer_late_locations",
    "item_pair_affinity",
    "late_sales_profile",
    "legacy_hierarchy_closure",
    "legacy_hierarchy_conflicts",
    "legacy_location_migration",
    "load_area",
    "load_audit",
    "load_channel",
    "load_channel_loc",
    "load_district",
    "load_district_loc",
    "load_from_staging",
    "load_legacy_area",
    "load_legacy_district",
    "load_legacy_location",
    "load_legacy_region",
    "load_location",
    "load_org_loc",
    "load_region",
    "load_region_loc",
    "load_sales",
    "location_attribute_changes",
    "location_history",
    "location_load_differences",
    "migrate_sales_fact",
    "missing_trading_days",
    "orphan_references",
    "preview_sales",
    "profile_source_columns",
    "publish_sales_mart",
    "reconcile_extracts",
    "reconcile_sales_fact",
    "refresh_warehouse",
    "reissued_location_keys",
    "replay_quarantined_sales",
    "resume_refresh",
    "run_source_query",
    "sales_change_feed",
    "sales_hierarchy_rollup",
    "sales_key_collisions",
    "score_unusual_transactions",
    "segment_locations",
    "snapshot_load_gate",
    "soft_close_sales",
    "stage_location_files",
    "stage_sales_files",
    "stale_sales_keys",
    "top_items_per_region",
    "transaction_baskets",
]
