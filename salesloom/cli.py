"""Command-line interface for scheduled batch runs, chart requests and warehouse maintenance."""

from __future__ import annotations

import argparse
import datetime as dt
import json
import logging
import uuid
from collections.abc import Sequence

from salesloom.documents.assembly import IncompleteDocumentError
from salesloom.documents.requests import RANGE
from salesloom.plans.batch_run import PUBLISH_STAGES, BatchRun, StageFailed
from salesloom.plans.chart_publish import rebuild_stale_ranges
from salesloom.plans.intake import land_sheets
from salesloom.plans.maintenance import (
    backfill_geography,
    import_history,
    compact_and_vacuum_table,
)
from salesloom.plans.rollback import WithdrawalUnfinished, withdraw_run
from salesloom.plans.serving import (
    BadRequest,
    ChartRequest,
    serve_request,
    serve_request_as_files,
)
from salesloom.schemas import TABLES
from salesloom.session import build_session
from salesloom.settings import CHANNELS, TARGETS, WEB
from salesloom.sources import upkeep
from salesloom.sources.commit_log import CommitConflictError
from salesloom.sources.csv_files import read_sheet_files
from salesloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("salesloom").setLevel(logging.INFO)
    try:
        options.command(
            Warehouse(build_session(), options.warehouse, options.input), options
        )
    except BadRequest as error:
        log.error("bad request: %s", error)
        return 2
    except IncompleteDocumentError as error:
        log.error("cannot serve a whole document: %s", error)
        return 1
    except (CommitConflictError, WithdrawalUnfinished) as error:
        log.error("%s; start this command again afterwards", error)
        return 1
    except StageFailed:
        log.exception("the run stopped; start it again with the same date to finish it")
        return 1
    return 0


def _run(warehouse: Warehouse, options: argparse.Namespace) -> None:
    run = BatchRun(warehouse, options.input, options.date)
    for stage, outcome in run.execute(
        options.publish, one_by_one=options.one_by_one
    ).items():
        print(f"{stage}: {outcome}")


def _request(warehouse: Warehouse, options: argparse.Namespace) -> None:
    request = ChartRequest.parse(
        options.target,
        options.category,
        options.preset,
        options.from_date,
        options.to_date,
    )
    if options.whole:
        bodies = serve_request_as_files(warehouse, request, options.date).orderBy(
            "graph_type", "copy_no"
        )
        for body in bodies.select(
            "graph_type", "copy_no", "byte_count", "parts"
        ).toLocalIterator():
            print(json.dumps(body.asDict(), ensure_ascii=False))
    else:
        for page in serve_request(warehouse, request, options.date).response():
            print(page.as_json())


def _land(warehouse: Warehouse, options: argparse.Namespace) -> None:
    exports = read_sheet_files(warehouse.spark, options.folder)
    landed = land_sheets(warehouse, exports, f"{options.date}-{uuid.uuid4().hex[:8]}")
    print(f"{landed.count()} rows landed")


def _backfill(warehouse: Warehouse, _: argparse.Namespace) -> None:
    for channel in CHANNELS:
        print(
            f"{channel}: {backfill_geography(warehouse, channel).count()} buyers placed"
        )


def _import(warehouse: Warehouse, _: argparse.Namespace) -> None:
    totals = import_history(warehouse).groupBy("table_name").sum("row_count")
    for table, row_count in sorted(totals.collect()):
        print(f"{table}: {row_count} rows")


def _rebuild(warehouse: Warehouse, options: argparse.Namespace) -> None:
    pages = rebuild_stale_ranges(warehouse, options.date)
    print(f"{pages.select(*RANGE).distinct().count()} ranges rebuilt")


def _rollback(warehouse: Warehouse, options: argparse.Namespace) -> None:
    changed = withdraw_run(warehouse, options.run_date)
    print(f"withdrawn from {', '.join(changed)}" if changed else "nothing to withdraw")


def _compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    retention = dt.timedelta(hours=options.grace_hours)
    for table in options.table or [f"sales_{channel}" for channel in CHANNELS]:
        for folder in compact_and_vacuum_table(
            warehouse, table, options.target_mb << 20, retention
        ).left:
            print(folder)


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--input", required=True, help="folder of uploads and earlier tables"
    )
    shared.add_argument(
        "--warehouse", required=True, help="folder that the jobs write to"
    )
    shared.add_argument(
        "--date",
        type=dt.date.fromisoformat,
        default=dt.date.today(),
        help="default: today",
    )
    parser = argparse.ArgumentParser(prog="salesloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    run_parser = commands.add_parser(
        "run", parents=[shared], help="do or finish the run of a date"
    )
    run_parser.add_argument(
        "--load-only",
        dest="publish",
        action="store_const",
        const=(),
        default=PUBLISH_STAGES,
        help="publish nothing yet",
    )
    run_parser.add_argument(
        "--one-by-one", action="store_true", help="run no stage beside another"
    )
    run_parser.set_defaults(command=_run)

    request_parser = commands.add_parser(
        "request", parents=[shared], help="print pages as JSON lines"
    )
    request_parser.add_argument("category", help="direct, distributor or rfm")
    request_parser.add_argument("--target", choices=TARGETS, default=WEB)
    request_parser.add_argument(
        "--preset", default="6_month", help="used when no dates are given"
    )
    request_parser.add_argument("--from-date")
    request_parser.add_argument("--to-date")
    request_parser.add_argument(
        "--whole",
        action="store_true",
        help="write one body per chart, and print its files",
    )
    request_parser.set_defaults(command=_request)

    land_parser = commands.add_parser(
        "land", parents=[shared], help="land CSV sheets for the next run"
    )
    land_parser.add_argument("folder", help="holds one WORKBOOK/SHEET.csv per sheet")
    land_parser.set_defaults(command=_land)

    backfill_parser = commands.add_parser(
        "backfill", parents=[shared], help="place sales without a city"
    )
    backfill_parser.set_defaults(command=_backfill)

    import_parser = commands.add_parser(
        "import", parents=[shared], help="take earlier tables over"
    )
    import_parser.set_defaults(command=_import)

    rebuild_parser = commands.add_parser(
        "rebuild", parents=[shared], help="renew outdated custom ranges"
    )
    rebuild_parser.set_defaults(command=_rebuild)

    rollback_parser = commands.add_parser(
        "rollback", parents=[shared], help="withdraw a faulty run"
    )
    rollback_parser.add_argument(
        "run_date", type=dt.date.fromisoformat, help="later runs go with it"
    )
    rollback_parser.set_defaults(command=_rollback)

    compact_parser = commands.add_parser(
        "tidy",
        parents=[shared],
        help="merge small files, and print the folders no longer used",
    )
    compact_parser.add_argument(
        "--table", action="append", choices=TABLES, help="default: both sales tables"
    )
    compact_parser.add_argument(
        "--target-mb", type=int, default=upkeep.TARGET_FILE_BYTES >> 20
    )
    compact_parser.add_argument(
        "--grace-hours",
        type=float,
        default=upkeep.RETENTION_PERIOD / dt.timedelta(hours=1),
    )
    compact_parser.set_defaults(command=_compact)
    return parser
