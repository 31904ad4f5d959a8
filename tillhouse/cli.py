"""Command-line interface. Run `python -m tillhouse --help` to list the commands."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame

from tillhouse import plans, streaming, targets, views
from tillhouse.errors import FailedLoadsError
from tillhouse.plans.loading.csv_folder import stage_csv_folder
from tillhouse.plans.loading.extract import extract_snapshot
from tillhouse.plans.loading.from_staging import load_staged
from tillhouse.plans.loading.refresh import refresh
from tillhouse.session import build_session
from tillhouse.sources.database import Database
from tillhouse.sources.snapshots import SnapshotFolder, Source
from tillhouse.sources.warehouse import Warehouse

TARGET_FAMILIES = {
    "star": targets.STAR_TARGETS,
    "synced": targets.SYNCED_TARGETS,
    "legacy": targets.LEGACY_TARGETS,
}
STREAMING_JOBS = {
    job.name: job
    for job in (
        streaming.SalesUpsert,
        streaming.LocationDimension,
        streaming.LandedSales,
        streaming.HourlySales,
        streaming.RegionSales,
    )
}

# Exit codes for a command that ran to completion but rejected a merge or an entire input batch.
EXIT_MERGE_REJECTED = 3
EXIT_DATA_REJECTED = 4


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except FailedLoadsError:
        return EXIT_DATA_REJECTED


def _refresh(options: Namespace) -> int:
    """Extract and load every snapshot that the warehouse has not yet processed."""
    selected_targets = [
        targets.BY_NAME[name] for name in options.target
    ] or TARGET_FAMILIES[options.family]
    outcomes = refresh(
        _source(options),
        _warehouse(options),
        options.run_time,
        targets=selected_targets,
    )
    return (
        EXIT_MERGE_REJECTED if any(outcome.merge_failed for outcome in outcomes) else 0
    )


def _extract(options: Namespace) -> None:
    """Extract one view and overwrite its staging table, without loading any target."""
    source = _source(options)
    view = views.BY_NAME[options.view]
    times = [
        time for time in source.snapshot_times(view) if options.run_time in (None, time)
    ]
    if not times:
        raise SystemExit(f"the source has no such snapshot of {view.name}")
    extract_snapshot(
        _warehouse(options), view, source.snapshot(view, times[-1]), times[-1]
    )


def _stage_csv(options: Namespace) -> int:
    """Overwrite one view's staging table from a folder of CSV files."""
    file_status_df = stage_csv_folder(
        _warehouse(options), options.view, options.folder, options.run_time
    )
    _write_or_show(file_status_df, options)
    return (
        0
        if file_status_df.filter("status = 'failed'").isEmpty()
        else EXIT_DATA_REJECTED
    )


def _load(options: Namespace) -> int:
    """Load one target from its staging table, without reading the source."""
    return (
        EXIT_MERGE_REJECTED
        if load_staged(_warehouse(options), options.target).merge_failed
        else 0
    )


def _list_jobs(options: Namespace) -> None:
    """List the batch jobs."""
    for name in plans.__all__:
        print(f"{name:30} {inspect.getdoc(getattr(plans, name)).splitlines()[0]}")


def _run_batch_job(options: Namespace) -> None:
    """Run one batch job."""
    job = getattr(plans, options.job)
    accepts_warehouse_dir = "warehouse_dir" in inspect.signature(job).parameters
    job_kwargs = {"warehouse_dir": options.warehouse} if accepts_warehouse_dir else {}
    _write_or_show(job(build_session(), options.source, **job_kwargs), options)


def _run_streaming_job(options: Namespace) -> None:
    """Run one streaming job on the Parquet files that arrive in the inbox folder."""
    spark = build_session()
    warehouse = Warehouse(spark, options.warehouse)
    if options.job != streaming.RegionSales.name:
        job = STREAMING_JOBS[options.job](warehouse)
    elif options.source:
        job = streaming.RegionSales.using(
            SnapshotFolder(spark, options.source), warehouse
        )
    else:
        raise SystemExit(
            f"{options.job} needs --source, for the regions of the locations"
        )
    stream_df = streaming.read_inbox(spark, options.inbox, job.input_schema)
    job.start(stream_df, options.interval).awaitTermination()


def _run_sql(options: Namespace) -> None:
    """Query the warehouse. The table star/location is exposed as star_location."""
    _write_or_show(_warehouse(options).query(options.statement), options)


def _list_unused_files(options: Namespace) -> None:
    """List files and folders no longer referenced by any table or extract. Nothing is deleted."""
    for path in _warehouse(options).unused_paths(options.keep_versions):
        print(path)


def _warehouse(options: Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _source(options: Namespace) -> Source:
    if not options.database:
        return SnapshotFolder(build_session(), options.source)
    jdbc_options = json.loads(Path(options.database).read_text(encoding="utf-8"))
    url = jdbc_options.pop("url")
    range_columns = jdbc_options.pop("range_columns", None)
    return Database(
        build_session(),
        url,
        jdbc_options,
        options.connections,
        options.run_time,
        range_columns,
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillhouse", description="Maintain a retail warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    source_help = "folder of source snapshots"
    output_help = (
        "new folder for the result as Parquet; without it, the first rows are shown"
    )

    def add_command(
        name: str, handler: Callable[[Namespace], int | None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    def add_source_command(
        name: str, handler: Callable[[Namespace], int | None]
    ) -> ArgumentParser:
        subparser = add_command(name, handler)
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--source", help=source_help)
        source_group.add_argument(
            "--database", help='JSON file: "url", "range_columns", JDBC options'
        )
        subparser.add_argument("--warehouse", required=True)
        subparser.add_argument("--run-time", type=datetime.fromisoformat)
        subparser.add_argument(
            "--connections", type=int, default=8, help="per database view"
        )
        return subparser

    target_kwargs = {"choices": targets.BY_NAME, "metavar": "TARGET"}
    target_group = add_source_command(
        "refresh", _refresh
    ).add_mutually_exclusive_group()
    target_group.add_argument("--family", choices=TARGET_FAMILIES, default="star")
    target_group.add_argument(
        "--target", nargs="+", default=[], help="such as load_sales", **target_kwargs
    )

    add_source_command("extract", _extract).add_argument(
        "view", choices=views.BY_NAME, metavar="VIEW"
    )

    stage_parser = add_command("stage-csv", _stage_csv)
    stage_parser.add_argument("view", choices=views.BY_NAME, metavar="VIEW")
    stage_parser.add_argument("folder")
    stage_parser.add_argument("--warehouse", required=True)
    stage_parser.add_argument("--run-time", type=datetime.fromisoformat)
    stage_parser.add_argument("--output", help=output_help)

    load_parser = add_command("load", _load)
    load_parser.add_argument("target", **target_kwargs)
    load_parser.add_argument("--warehouse", required=True)

    add_command("jobs", _list_jobs)

    run_parser = add_command("run", _run_batch_job)
    run_parser.add_argument("job", choices=plans.__all__, metavar="JOB")
    run_parser.add_argument("--source", required=True, help=source_help)
    run_parser.add_argument(
        "--warehouse", help="without it, stored tables are thrown away"
    )
    run_parser.add_argument("--output", help=output_help)

    stream_parser = add_command("stream", _run_streaming_job)
    stream_parser.add_argument("job", choices=STREAMING_JOBS)
    stream_parser.add_argument("--inbox", required=True)
    stream_parser.add_argument("--warehouse", required=True)
    stream_parser.add_argument("--source", help=source_help)
    stream_parser.add_argument(
        "--interval", help='such as "1 minute"; without it, stop when done'
    )

    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--warehouse", required=True)
    sql_parser.add_argument("--output", help=output_help)

    unused_parser = add_command("unused", _list_unused_files)
    unused_parser.add_argument("--warehouse", required=True)
    unused_parser.add_argument(
        "--keep-versions", type=int, default=1, help="newest versions to spare"
    )
    return parser
