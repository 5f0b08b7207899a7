"""The command line: ``python -m orderloom <command>``, or ``spark-submit orderloom/__main__.py``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from orderloom.audits.load import orphan_units, post_load_reports, reconcile
from orderloom.config import (
    DEFAULT_KEYS,
    FALLBACK_KEYS,
    LOAD_KEYS,
    Conventions,
    KeySpec,
)
from orderloom.operators.discovery import Scope
from orderloom.plans import retraction
from orderloom.plans.convert import convert_to_jsonl
from orderloom.plans.ingest import RunOptions, run_ingest, summarize_by_source
from orderloom.plans.inputs import LandedWorkbooks, ListedSheets
from orderloom.plans.staged import load_jsonl
from orderloom.queries.catalog import QUERIES
from orderloom.queries.common import keeping_outputs
from orderloom.scratch import materialize
from orderloom.session import apply_defaults
from orderloom.sources.dataset import Dataset
from orderloom.sources.landing import list_landed
from orderloom.sources.reports import publish
from orderloom.sources.tables import (
    BY_DAY,
    BY_MONTH,
    BY_SOURCE,
    BY_SOURCE_AND_MONTH,
    MONTHLY,
    SOURCE_BUCKETS,
    YEARLY,
    Warehouse,
    make_bucketed_layout,
)
from orderloom.streaming.listings import DeltaIngest

KEYS = {"load": LOAD_KEYS, "default": DEFAULT_KEYS, "fallback": FALLBACK_KEYS}
BUCKET_PERIODS = {"bucket-year": YEARLY, "bucket-month": MONTHLY}
LAYOUTS = {
    "month": BY_MONTH,
    "day": BY_DAY,
    "source": BY_SOURCE,
    "source-month": BY_SOURCE_AND_MONTH,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    args.command(args)


def ingest(args: argparse.Namespace) -> None:
    """Load new, changed and failed tabs into the warehouse."""
    if args.landing:
        sheets = LandedWorkbooks(list_landed(_session(), args.landing, args.source))
    else:
        sheets = ListedSheets.of(Dataset(_session(), args.dataset))
    report = run_ingest(
        sheets,
        _warehouse(args),
        replace(_options(args), mode=args.mode, dry_run=args.dry_run),
    )
    publish(report, args.warehouse, "run_report")
    publish(summarize_by_source(report), args.warehouse, "run_summary")


def follow(args: argparse.Namespace) -> None:
    """Keep the warehouse current from a dataset's stream of listings."""
    data = Dataset(_session(), args.dataset)
    job = DeltaIngest(
        f"{args.warehouse}/stream", _warehouse(args), data, _options(args), args.now
    )
    if args.every is None:
        job.catch_up(data.stream("listing_polls"))
    else:
        job.start(data.stream("listing_polls"), args.every)
        _session().streams.awaitAnyTermination()


def convert(args: argparse.Namespace) -> None:
    """Convert landed workbooks to JSON lines, touching no table."""
    landed = LandedWorkbooks(list_landed(_session(), args.landing))
    conversion = convert_to_jsonl(
        landed, args.output, args.now or datetime.now(UTC), _conventions(args)
    )
    publish(conversion.report, args.output, "converted_tabs")


def load(args: argparse.Namespace) -> None:
    """Load a folder of JSON-lines files into the warehouse."""
    outcomes = load_jsonl(
        _warehouse(args), args.lines, args.now or datetime.now(UTC), _keys(args)
    )
    publish(outcomes, args.warehouse, "loaded_tabs")


def retract(args: argparse.Namespace) -> None:
    """Archive the rows of files that a dataset no longer lists, and restore their keys from the others."""
    data = Dataset(_session(), args.dataset)
    warehouse = _warehouse(args).create()
    tables = warehouse.main.read(), warehouse.manifest.read()
    orphans = materialize(
        orphan_units(
            *tables, data["drive_files"], data["workbook_exports"], _conventions(args)
        ),
        "gone",
    )
    now = args.now or datetime.now(UTC)
    retraction.retract(
        orphans, ListedSheets.of(data), warehouse, now, _keys(args), _conventions(args)
    )
    publish(orphans, args.warehouse, "retracted_tabs")


def audit(args: argparse.Namespace) -> None:
    """Write the post-load reports on the warehouse."""
    warehouse = _warehouse(args)
    # Empty reports on a mistyped path would read as a clean bill of health.
    if not (warehouse.manifest.is_written() or args.start_from):
        raise SystemExit(f"nothing has been loaded into {args.warehouse}")
    tables = warehouse.main.read(), warehouse.manifest.read()
    for name, report in (
        post_load_reports(*tables) | {"reconciliation": reconcile(*tables)}
    ).items():
        publish(report, args.warehouse, name)


def queries(args: argparse.Namespace) -> None:
    """List the ready-made queries and what each returns."""
    for name, function in QUERIES.items():
        print(f"{name}: {function.__doc__}")


def query(args: argparse.Namespace) -> None:
    """Run a ready-made query on a dataset and write its result as Parquet."""
    with keeping_outputs(f"{args.output.rstrip('/')}_files"):
        QUERIES[args.name](_session(), args.dataset).write.parquet(args.output)


def _session() -> SparkSession:
    return apply_defaults(SparkSession.builder.appName("orderloom").getOrCreate())


def _warehouse(args: argparse.Namespace) -> Warehouse:
    seeds = {}
    if args.start_from:
        data = Dataset(_session(), args.start_from)
        seeds = {"main": data["main_rows"], "manifest": data["load_manifest"]}
    layout = LAYOUTS.get(args.layout) or make_bucketed_layout(
        args.buckets, BUCKET_PERIODS[args.layout]
    )
    return Warehouse(_session(), args.warehouse, layout, **seeds)


def _keys(args: argparse.Namespace) -> KeySpec:
    return replace(KEYS[args.keys], strict=args.strict_keys)


def _conventions(args: argparse.Namespace) -> Conventions:
    return Conventions(
        **(
            json.loads(args.conventions.read_text(encoding="utf-8"))
            if args.conventions
            else {}
        )
    )


def _options(args: argparse.Namespace) -> RunOptions:
    scope = Scope(args.source, args.from_yyyymm, args.to_yyyymm)
    return RunOptions(
        scope=scope,
        now=args.now or datetime.now(UTC),
        keys=_keys(args),
        conventions=_conventions(args),
    )


def _instant(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    if time.tzinfo is None:
        raise argparse.ArgumentTypeError("end the time with Z or an offset")
    return time


def _build_parser() -> argparse.ArgumentParser:
    tables, keys, names, clock, scope = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    tables.add_argument(
        "--warehouse",
        required=True,
        help="folder of the main, staging and manifest tables",
    )
    layouts = [*BUCKET_PERIODS, *LAYOUTS]
    tables.add_argument(
        "--layout",
        choices=layouts,
        default=layouts[0],
        help="how the tables are partitioned",
    )
    tables.add_argument(
        "--buckets",
        type=int,
        default=SOURCE_BUCKETS,
        help="groups of shops in the bucket layouts",
    )
    tables.add_argument(
        "--start-from",
        metavar="DATASET",
        help="take over this main table and manifest if new",
    )
    keys.add_argument(
        "--keys",
        choices=KEYS,
        default="load",
        help="which business keys to check and merge on",
    )
    keys.add_argument(
        "--strict-keys",
        action="store_true",
        help="reject tabs whose key times do not parse",
    )
    names.add_argument(
        "--conventions",
        type=Path,
        help="JSON file of name_pattern, titles or header_aliases",
    )
    clock.add_argument(
        "--now",
        type=_instant,
        help="stamp rows with this ISO time instead of the clock",
    )
    scope.add_argument("--source", help="only this shop")
    scope.add_argument("--from-yyyymm", help="first month to load")
    scope.add_argument("--to-yyyymm", help="last month to load")

    parser = argparse.ArgumentParser(
        prog="orderloom", description="Load monthly order spreadsheets with Spark."
    )
    commands = parser.add_subparsers(required=True)

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=command.__doc__, parents=parents
        )
        added.set_defaults(command=command)
        return added

    landing_help = "folder with a folder of XLSX files per shop"
    dataset_help = "folder of Parquet extracts"
    ingesting = add(ingest, tables, keys, names, clock, scope)
    origin = ingesting.add_mutually_exclusive_group(required=True)
    origin.add_argument("--landing", help=landing_help)
    origin.add_argument("--dataset", help=dataset_help)
    ingesting.add_argument(
        "--mode",
        choices=("delta", "full"),
        default="delta",
        help="full ignores the manifest",
    )
    ingesting.add_argument(
        "--dry-run", action="store_true", help="export JSON lines and change no table"
    )

    following = add(follow, tables, keys, names, clock, scope)
    following.add_argument("--dataset", required=True, help=dataset_help)
    following.add_argument(
        "--every", help="keep running, with a batch every interval such as '10 minutes'"
    )

    converting = add(convert, names, clock)
    converting.add_argument("--landing", required=True, help=landing_help)
    converting.add_argument(
        "--output", required=True, help="folder that gets the lines and a report"
    )

    add(load, tables, keys, clock).add_argument(
        "--lines", required=True, help="folder of JSON-lines files"
    )
    add(retract, tables, keys, names, clock).add_argument(
        "--dataset", required=True, help=dataset_help
    )
    add(audit, tables)
    add(queries)

    querying = add(query)
    querying.add_argument(
        "name",
        choices=QUERIES,
        metavar="NAME",
        help="one that the queries command lists",
    )
    querying.add_argument("--dataset", required=True, help=dataset_help)
    querying.add_argument(
        "--output",
        required=True,
        help="new folder for the result; reports go to OUTPUT_files",
    )
    return parser
