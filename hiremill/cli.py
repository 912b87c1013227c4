"""Command-line interface: ``python -m hiremill <command>``. Exits with status 1 if the job fails."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremill import storage
from hiremill.board import JobBoard
from hiremill.execution import STEP_ERRORS
from hiremill.frames import create_empty_df
from hiremill.models.industry import train_industry_model
from hiremill.models.pay import train_pay_model
from hiremill.models.roles import train_role_model
from hiremill.operators.enrich import build_current_postings
from hiremill.operators.records import normalize_snapshots
from hiremill.operators.repair import repair_jobs
from hiremill.operators.snapshots import get_latest_snapshot
from hiremill.operators.worklist import in_range, preview_worklists, slice_directory
from hiremill.plans import history, loading
from hiremill.plans.append import append_job_files
from hiremill.plans.backfill import backfill_jobs, unusable_files_dataset
from hiremill.plans.batches import load_in_batches
from hiremill.plans.crawl import crawl_runs
from hiremill.plans.enrich import enrich_latest_jobs
from hiremill.plans.export import export_folders
from hiremill.plans.full_run import full_run
from hiremill.plans.imports import import_feed, import_jobs
from hiremill.plans.ingest import UNUSABLE_FEEDS, ingest_feeds
from hiremill.plans.late_pages import apply_late_pages, read_merged
from hiremill.plans.merge import merge_files, merge_saved_datasets
from hiremill.plans.output import Output
from hiremill.plans.publish import publish_files, publish_saved
from hiremill.plans.scrape import scrape_jobs
from hiremill.plans.snapshot_tables import build_snapshot_tables
from hiremill.plans.update import update
from hiremill.plans.upkeep import compact_pages
from hiremill.plans.validate import validate_jobs
from hiremill.queries import catalog
from hiremill.schemas import TABLES
from hiremill.session import build_session
from hiremill.sinks.daily_jobs import write_export
from hiremill.sinks.database import JdbcTarget
from hiremill.sinks.serving import (
    SERVING_TABLES,
    FolderTarget,
    ServingTarget,
    max_length,
)
from hiremill.sinks.stamped import make_stamp
from hiremill.sources.feeds import extract_feeds_from_files
from hiremill.sources.result_files import read_workspace_folder, read_workspace_folders
from hiremill.sources.tables import (
    CrawlInputs,
    read_documents,
    read_table_with_all_columns,
    stream_table,
    table_path,
)
from hiremill.streaming import companies, crawl_monitor, pages
from hiremill.streaming.job import StreamJob

log = logging.getLogger(__name__)

ALL_WORKSPACES = "all"
PREVIEW_COMPANIES = 10
SCREEN_ROWS = 1_000


@dataclass(frozen=True)
class Invocation:
    """Parsed CLI arguments, with accessors for the inputs and outputs they specify."""

    spark: SparkSession
    args: argparse.Namespace
    stamp: str

    @property
    def board(self) -> JobBoard:
        return JobBoard(**self.args.board)

    @property
    def inputs(self) -> CrawlInputs:
        return CrawlInputs.from_folder(self.spark, self.args.data)

    @property
    def output(self) -> Output:
        return Output(self.spark, self.args.output)

    @property
    def target(self) -> ServingTarget:
        if self.args.target.startswith("jdbc:"):
            return JdbcTarget(self.spark, self.args.target, **self.args.jdbc)
        return FolderTarget(self.spark, self.args.target)

    @property
    def files(self) -> DataFrame:
        if self.args.workspace == ALL_WORKSPACES:
            return read_workspace_folders(self.spark, self.args.data)
        if self.args.workspace is not None:
            return read_workspace_folder(
                self.spark, self.args.data, self.args.workspace
            )
        return read_documents(self.spark, self.args.data, "result_files")

    @property
    def jobs(self) -> DataFrame:
        return read_table_with_all_columns(self.spark, self.args.data, "job_snapshots")

    @property
    def companies(self) -> DataFrame:
        return read_table_with_all_columns(
            self.spark, self.args.data, "company_snapshots"
        )

    @property
    def worklists(self) -> DataFrame:
        worklists = preview_worklists(self.output.companies.read_newest())
        return (
            worklists
            if self.args.only is None
            else worklists.filter(F.col("workspace_id") == self.args.only)
        )

    def pages_if_any(self, table: str) -> DataFrame:
        if storage.exists(self.spark, table_path(self.args.data, table)):
            return read_documents(self.spark, self.args.data, table)
        return create_empty_df(self.spark, TABLES[table])

    def show(self, rows: DataFrame, min_rows: int = 0) -> None:
        """Print up to ``max(min_rows, SCREEN_ROWS)`` rows, and write the full result if ``--save`` is set."""
        if self.args.save:
            rows.write.parquet(self.args.save)
        rows.show(max(min_rows, SCREEN_ROWS), truncate=False)

    def stream(self, table: str) -> DataFrame:
        return stream_table(self.spark, self.args.data, table)


HISTORY_BUILDERS: dict[str, Callable[[Invocation], DataFrame]] = {
    "postings": lambda ctx: history.upsert_weekly_postings(ctx.jobs, ctx.args.output),
    "served-jobs": lambda ctx: history.sync_jobs(ctx.jobs, ctx.args.output),
    "companies": lambda ctx: history.merge_company_snapshots(
        ctx.companies, ctx.args.output
    ),
}

MODEL_TRAINERS = {
    "pay": lambda ctx, root: train_pay_model(
        build_current_postings(ctx.jobs, ctx.companies), root
    ),
    "industry": lambda ctx, root: train_industry_model(ctx.companies, root),
    "roles": lambda ctx, root: train_role_model(ctx.jobs, root),
}

STREAM_BUILDERS: dict[str, Callable[[Invocation, str], StreamJob]] = {
    "jobs": lambda ctx, _: pages.ingest_jobs(
        ctx.stream("listing_pages"), ctx.stream("detail_pages"), ctx.output, ctx.board
    ),
    "alerts": lambda ctx, root: pages.posting_alerts(
        ctx.stream("listing_pages"), root, ctx.board
    ),
    "pairs": lambda ctx, root: pages.paired_links(
        ctx.stream("listing_pages"), ctx.stream("detail_pages"), root, ctx.board
    ),
    "companies": lambda ctx, root: companies.company_directory(
        ctx.stream("company_feeds"), root
    ),
    "counters": lambda ctx, root: crawl_monitor.run_counters(
        ctx.stream("crawl_tasks"), root
    ),
    "health": lambda ctx, root: crawl_monitor.site_health(
        ctx.stream("fetch_attempts"), root
    ),
    "refetch": lambda ctx, root: crawl_monitor.refetch_queue(
        ctx.stream("fetch_attempts"), root
    ),
}


def run_ingest(ctx: Invocation) -> None:
    """Save the downloaded company feeds as dated JSON and CSV snapshots."""
    feeds = (
        ctx.inputs.feeds()
        if ctx.args.workspace is None
        else extract_feeds_from_files(ctx.files)
    )
    ingested_df = ingest_feeds(feeds, ctx.output, ctx.stamp)
    ctx.output.stamped(UNUSABLE_FEEDS).read(ctx.stamp).groupBy("problem").count().show(
        truncate=False
    )
    if ingested_df.isEmpty():
        raise RuntimeError("no feed was usable, so no snapshot was written")


def run_preview(ctx: Invocation) -> None:
    """Preview the companies in each workspace's latest saved feed, with remaining and total counts."""
    offset = ctx.args.start_index or 0
    limit = ctx.args.max_companies or PREVIEW_COMPANIES
    preview_df = ctx.worklists.filter(
        in_range(F.col("position"), F.lit(offset), F.lit(limit))
    )
    columns = ["workspace_id", "number", "position", "slug", "name"]
    ctx.show(preview_df.select(columns).orderBy(columns), limit)
    _get_worklist_totals(ctx).withColumn(
        "more", F.greatest(F.col("total") - offset - limit, F.lit(0))
    ).show(SCREEN_ROWS)


def run_count(ctx: Invocation) -> None:
    """Show the number of companies to crawl in each workspace's latest saved feed."""
    ctx.show(_get_worklist_totals(ctx))


def _get_worklist_totals(ctx: Invocation) -> DataFrame:
    return (
        ctx.worklists.select("workspace_id", "snapshot_date", "total")
        .distinct()
        .orderBy("workspace_id")
    )


def run_slice(ctx: Invocation) -> None:
    """Show a slice of the latest company directory and its company count."""
    offset = ctx.args.start_index or 0
    limit = ctx.args.max_companies or PREVIEW_COMPANIES
    slice_df = slice_directory(
        get_latest_snapshot(ctx.companies), {"preview": (offset, limit)}
    )
    slice_df.drop("slice_name").orderBy("position").show(limit, truncate=False)


def run_scrape(ctx: Invocation) -> None:
    """Extract and save jobs from all captured listing pages, or for a single company."""
    listings = ctx.inputs.listing_pages()
    details = ctx.inputs.detail_pages()
    jobs = scrape_jobs(
        listings, details, ctx.output, ctx.args.company_url, ctx.args.append, ctx.board
    )
    jobs.groupBy("status").count().show()


def run_crawl(ctx: Invocation) -> None:
    """Process the feed range assigned to each crawl run. Rerun the command to resume."""
    crawl_runs(
        ctx.inputs,
        ctx.output,
        ctx.stamp,
        ctx.args.start_index,
        ctx.args.max_companies,
        ctx.board,
    ).show()


def run_merge(ctx: Invocation) -> None:
    """Merge each workspace's latest jobs and companies, from saved results or the files in --data."""
    result = (
        merge_files(ctx.files, ctx.output, ctx.stamp)
        if ctx.args.data
        else merge_saved_datasets(ctx.output, ctx.stamp)
    )
    report = result.report
    report.show()
    if report.filter("problem IS NULL").isEmpty():
        raise RuntimeError("no workspace could be merged")


def run_full_run(ctx: Invocation) -> None:
    """Ingest the feeds, extract all jobs and merge them with their companies."""
    report = full_run(ctx.inputs, ctx.output, ctx.stamp, ctx.board)
    for stage, error in report.errors.items():
        print(f"{stage}: {'succeeded' if error is None else 'failed'}")
    report.raise_on_failure()


def run_late(ctx: Invocation) -> None:
    """Apply late-arriving pages in --data to the saved full run, reprocessing only the affected companies."""
    if not storage.exists(ctx.spark, ctx.args.data):
        raise FileNotFoundError(f"there is no folder {ctx.args.data}")
    listings, details = map(ctx.pages_if_any, ("listing_pages", "detail_pages"))
    apply_late_pages(listings, details, ctx.output, ctx.stamp, ctx.board).groupBy(
        "outcome"
    ).count().show()
    if ctx.args.save:
        read_merged(ctx.output).write.parquet(ctx.args.save)


def run_export_folders(ctx: Invocation) -> None:
    """Export each workspace's saved companies, jobs and merged data as single dated .csv and .json files."""
    export_folders(ctx.output, ctx.args.into, ctx.stamp)


def run_backfill(ctx: Invocation) -> None:
    """Backfill the job snapshot table from saved result files, using the best copy for each date."""
    backfill_jobs(ctx.files, ctx.args.into, ctx.stamp)
    unusable_files_dataset(ctx.spark, ctx.args.into).read(ctx.stamp).groupBy(
        "problem"
    ).count().show()


def run_import_jobs(ctx: Invocation) -> None:
    """Import one job CSV file of any size as a typed table."""
    import_jobs(ctx.args.file, ctx.output, ctx.stamp)


def run_import_feed(ctx: Invocation) -> None:
    """Import one JSON Lines feed of any size as an ordered worklist, quarantining invalid lines."""
    import_feed(ctx.args.file, ctx.output, ctx.stamp, ctx.board).set_aside.groupBy(
        "state"
    ).count().show()


def run_append(ctx: Invocation) -> None:
    """Append saved JSON job files to each workspace's daily jobs."""
    append_job_files(ctx.files, ctx.args.output, ctx.stamp)


def run_export(ctx: Invocation) -> None:
    """Export the job snapshots as 17-column CSV, partitioned by date."""
    write_export(normalize_snapshots(ctx.jobs), f"{ctx.args.output}/export")


def run_validate(ctx: Invocation) -> None:
    """Validate the job snapshots and split them into accepted and quarantined records."""
    validate_jobs(ctx.jobs, ctx.args.output, ctx.stamp, ctx.board).counts.show()


def run_repair(ctx: Invocation) -> None:
    """Forward-fill failed job snapshot records from each posting's last intact record and save the result."""
    ctx.output.stamped("repaired_jobs").save(repair_jobs(ctx.jobs), ctx.stamp).groupBy(
        "state"
    ).count().show()


def run_enrich(ctx: Invocation) -> None:
    """Join the latest job snapshot to the latest company snapshot on company name."""
    enrich_latest_jobs(ctx.jobs, ctx.companies, ctx.args.output, ctx.stamp)


def run_check(ctx: Invocation) -> None:
    """Check that all serving tables are readable, and show their sizes and columns."""
    report = loading.check_tables(ctx.target)
    report.show()
    if not report.first().healthy:
        raise RuntimeError("some serving table cannot be read")


def run_publish(ctx: Invocation) -> None:
    """Refresh the serving tables from each workspace's latest saved results, or its files in --data."""
    if ctx.args.data:
        report = publish_files(ctx.files, ctx.target, ctx.output, ctx.stamp)
    else:
        report = publish_saved(ctx.output, ctx.target, ctx.stamp)
    report = ctx.output.stamped("reports/publishing").save(report, ctx.stamp)
    report.groupBy("table_name", "status").sum("n_loaded", "n_failed").show()
    if report.filter("run_passed").isEmpty():
        raise RuntimeError("no table passed")


def run_refresh(ctx: Invocation) -> None:
    """Overwrite the jobs table with the latest job snapshot."""
    ctx.target.check()
    loading.refresh_table(
        ctx.target,
        SERVING_TABLES["jobs"],
        loading.served_form(get_latest_snapshot(ctx.jobs)),
    )


def run_load(ctx: Invocation) -> None:
    """Load the job snapshots into the jobs table in batches, skipping those that the target rejects."""
    audit = load_in_batches(ctx.jobs, ctx.target, f"{ctx.args.output}/load_audit")
    audit.groupBy("error").sum("n_rows", "n_loaded").show(truncate=False)


def run_update(ctx: Invocation) -> None:
    """Run the full pipeline on each workspace's latest crawl and refresh all serving tables."""
    report = update(ctx.inputs, ctx.output, ctx.target, ctx.stamp, ctx.board)
    report.groupBy("table_name").sum("n_rows", "n_failed").show()


def run_limit(ctx: Invocation) -> None:
    """Add a max-length column constraint to a folder target, which then rejects violating batches like a database."""
    if not isinstance(ctx.target, FolderTarget):
        raise ValueError("a database's constraints are declared in the database")
    ctx.target.add_constraint(max_length(ctx.args.header, ctx.args.length))


def run_tables(ctx: Invocation) -> None:
    """Build the job and company snapshot tables used by the reports from the saved crawl results."""
    build_snapshot_tables(ctx.output, ctx.args.into)


def run_compact(ctx: Invocation) -> None:
    """Compact each company's current jobs into a new folder, dropping superseded updates."""
    ctx.output.company_jobs.compact_into(ctx.args.into)


def run_compact_pages(ctx: Invocation) -> None:
    """Compact the page store, page usage index and merge revisions, dropping superseded records."""
    compact_pages(ctx.output, ctx.args.buckets, ctx.board).show()


def run_history(ctx: Invocation) -> None:
    """Incrementally update a stored table with unprocessed snapshots."""
    HISTORY_BUILDERS[ctx.args.table](ctx)


def run_train(ctx: Invocation) -> None:
    """Train a model and save it along with its predictions."""
    model_dir = ctx.output.stamped(f"models/{ctx.args.model}").folder(ctx.stamp)
    result = MODEL_TRAINERS[ctx.args.model](ctx, model_dir)
    if result.report is None:
        raise RuntimeError("there is nothing to learn from")
    result.scored.write.parquet(f"{model_dir}/predictions")
    result.report.show(truncate=False)


def run_stream(ctx: Invocation) -> None:
    """Run a streaming job once over the available data, or on the trigger interval set by --every."""
    job = STREAM_BUILDERS[ctx.args.stream](
        ctx, f"{ctx.args.output}/streams/{ctx.args.stream}"
    )
    if ctx.args.every:
        job.start(processingTime=ctx.args.every).awaitTermination()
    else:
        job.drain()


def run_query(ctx: Invocation) -> None:
    """Show or save the result of a predefined query."""
    result = catalog()[ctx.args.query](ctx.spark, ctx.args.data)
    if ctx.args.save:
        result.write.parquet(ctx.args.save)
    else:
        result.show()


def _workspace(text: str) -> int | str:
    return text if text == ALL_WORKSPACES else int(text)


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


ARGUMENTS = {
    "--data": {"required": True, "help": "folder that holds the crawler's tables"},
    "--output": {"required": True, "help": "folder under which results are saved"},
    "--target": {"required": True, "help": "folder or jdbc: URL of the serving tables"},
    "--jdbc": {
        "type": _json_file,
        "default": {},
        "metavar": "FILE",
        "help": "JSON with further JdbcTarget fields",
    },
    "--board": {
        "type": _json_file,
        "default": {},
        "metavar": "FILE",
        "help": "JSON with JobBoard fields",
    },
    "--workspace": {
        "type": _workspace,
        "metavar": "ID",
        "help": "read --data as the plain files of this workspace, or with 'all' as one such folder per id",
    },
    "--start-index": {"type": int, "help": "first work-list position, from 0"},
    "--max-companies": {"type": int, "help": "number of positions"},
    "--buckets": {
        "type": int,
        "metavar": "N",
        "help": "buckets of the page store; by default as its size needs",
    },
    "--append": {
        "action": "store_true",
        "help": "add to the days' jobs instead of replacing them",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch this often, as in '1 minute'",
    },
    "--only": {"type": int, "metavar": "ID", "help": "show only this workspace"},
    "--into": {"required": True, "metavar": "PATH", "help": "folder to write to"},
    "--save": {"metavar": "PATH", "help": "write the result there as Parquet"},
    "company_url": {"nargs": "?", "help": "the company's page on the board"},
    "file": {"help": "the file to import"},
    "header": {"help": "the column's header in the published files"},
    "length": {"type": int, "help": "the most characters allowed"},
    "table": {"choices": HISTORY_BUILDERS},
    "model": {"choices": MODEL_TRAINERS},
    "stream": {"choices": STREAM_BUILDERS},
    "query": {
        "choices": catalog(),
        "metavar": "name",
        "help": "one of the queries below",
    },
}

# Maps each command to its handler and arguments. Brackets make an argument optional for that command.
COMMANDS = {
    "ingest": (run_ingest, "--data --workspace --output"),
    "preview": (run_preview, "--output --only --start-index --max-companies --save"),
    "count": (run_count, "--output --only --save"),
    "slice": (run_slice, "--data --start-index --max-companies"),
    "scrape": (run_scrape, "company_url --data --output --append --board"),
    "crawl": (run_crawl, "--data --output --start-index --max-companies --board"),
    "merge": (run_merge, "[--data] --workspace --output"),
    "full-run": (run_full_run, "--data --output --board"),
    "late": (run_late, "--data --output --board --save"),
    "export-folders": (run_export_folders, "--output --into"),
    "backfill": (run_backfill, "--data --workspace --into"),
    "import-jobs": (run_import_jobs, "file --output"),
    "import-feed": (run_import_feed, "file --output --board"),
    "append": (run_append, "--data --workspace --output"),
    "export": (run_export, "--data --output"),
    "validate": (run_validate, "--data --output --board"),
    "repair": (run_repair, "--data --output"),
    "enrich": (run_enrich, "--data --output"),
    "check": (run_check, "--target --jdbc"),
    "publish": (run_publish, "[--data] --workspace --output --target --jdbc"),
    "refresh": (run_refresh, "--data --target --jdbc"),
    "load": (run_load, "--data --output --target --jdbc"),
    "update": (run_update, "--data --output --target --jdbc --board"),
    "limit": (run_limit, "header length --target --jdbc"),
    "tables": (run_tables, "--output --into"),
    "compact": (run_compact, "--output --into"),
    "compact-pages": (run_compact_pages, "--output --buckets --board"),
    "history": (run_history, "table --data --output"),
    "train": (run_train, "model --data --output"),
    "stream": (run_stream, "stream --data --output --every --board"),
    "query": (run_query, "query --data --save"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hiremill", description="Spark jobs for job-board crawl data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        if handler is run_query:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = "\n".join(
                f"{query.__name__:<28} {query.__doc__}" for query in catalog().values()
            )
        subparser.set_defaults(handler=handler)
        for argument in arguments.split():
            option = argument.strip("[]")
            subparser.add_argument(
                option,
                **ARGUMENTS[option]
                | ({} if option == argument else {"required": False}),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hiremill").setLevel(logging.INFO)
    try:
        args.handler(Invocation(build_session(), args, make_stamp()))
    except STEP_ERRORS:
        log.exception("%s failed", args.command)
        return 1
    return 0
