"""Store for data extracted from captured pages, so that each page's HTML is read only once.

Listings and details are each a Parquet table bucketed by run and URL (the page key). Selecting the latest
capture, detecting new pages and joining links to their details therefore never shuffle the stored side.
The tables are append-only and the latest capture wins, so repeated or partial writes are safe.
Compaction writes a new directory, which becomes active once the table's layout metadata points to it.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremill import storage
from hiremill.board import JobBoard
from hiremill.execution import materialize, materialize_as_table, materialize_and_count
from hiremill.frames import to_struct_type, create_empty_df
from hiremill.operators.jobs import (
    PAGE_KEY,
    CAPTURE_ORDER,
    DETAIL_COLUMNS,
    get_latest_captures,
    page_details,
    page_listings,
    with_details,
)
from hiremill.operators.keyed import (
    join_skewed,
    build_pushdown_predicate,
    prefilter_by_keys,
)
from hiremill.schemas import JOB_FIELDS
from hiremill.sinks.buckets import compute_bucket_count, get_rows_per_bucket

NUM_BUCKETS_SETTING = "spark.hiremill.buckets"
# A page key is hot only if more than 1 / MAX_HOT_KEYS of all links reference it, which bounds the number of hot keys.
MAX_HOT_KEYS = 10_000

_CAPTURE_SCHEMA = (
    "run_id bigint, url string, fetched_at timestamp, page_id bigint, sitting int"
)
_LINK_SCHEMA = "job_name string, title_source string, link_url string"
_LISTING_SCHEMA = (
    f"has_html boolean, company string, links array<struct<{_LINK_SCHEMA}>>"
)
_DETAILS_SCHEMA = ", ".join(
    [
        *(
            f"{name} {data_type}"
            for name, _, data_type in JOB_FIELDS
            if name in DETAIL_COLUMNS
        ),
        "status string",
    ]
)


class PageLookup(NamedTuple):
    """Materialized page keys (``addresses``) and their ``build_run_predicate`` filter (``near``)."""

    addresses: DataFrame
    near: Column


def build_run_predicate(rows: DataFrame) -> Column:
    """Build a pushdown predicate on ``run_id`` that lets scans skip the pages of most other runs."""
    return build_pushdown_predicate(rows.select("run_id"))


class CaptureTable:
    """Bucketed table of each page's ``extract`` output, tagged with the crawl session (``sitting``) it arrived for.

    A new table takes its bucket count from ``NUM_BUCKETS_SETTING``, defaulting to the number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: str,
        extract: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.root = root
        self.extract = extract
        self.schema = f"{_CAPTURE_SCHEMA}, {columns}"
        n_buckets = int(
            spark.conf.get(
                NUM_BUCKETS_SETTING, spark.conf.get("spark.sql.shuffle.partitions")
            )
        )
        self._layout = storage.VersionedJsonStore(
            spark, f"{root}/_layout", {"n_buckets": n_buckets, "folder": "first"}
        )

    def exists(self) -> bool:
        return self._layout.newest()["version"] > 0

    def read(self) -> DataFrame:
        """Read all stored captures, including superseded ones."""
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        with self._registered(self._layout.newest()) as table_name:
            return self.spark.table(table_name)

    def current(self, predicate: Column) -> DataFrame:
        """Return the latest capture of each page key matching ``predicate``, which is pushed down to the scan."""
        return get_latest_captures(self.read().filter(predicate).drop("sitting"))

    def add_new(
        self, pages: DataFrame, sitting: int, lookup: PageLookup | None = None
    ) -> None:
        """Add the pages that are newer than their key's stored capture, restricted to ``lookup`` if given.

        New pages are identified without reading any HTML, which is then read only from the files that contain them.
        """
        if not self.exists():
            return self.add(
                prefilter_by_keys(pages, *lookup) if lookup else pages, sitting
            )
        pages = pages.withColumn("landed", _file_modification_time(pages))
        candidates = pages.select(*PAGE_KEY, *CAPTURE_ORDER, "landed")
        if lookup:
            run_predicate = lookup.near
            candidates = join_skewed(
                candidates.filter(run_predicate),
                lookup.addresses.distinct(),
                PAGE_KEY,
                "left_semi",
            )
        else:
            candidates = materialize(candidates.filter("run_id IS NOT NULL"))
            run_predicate = build_run_predicate(candidates)
        latest_stored = (
            self.read()
            .filter(run_predicate)
            .groupBy(PAGE_KEY)
            .agg(F.max(F.struct(*CAPTURE_ORDER)).alias("known"))
        )
        is_new = F.isnull("known") | (F.struct(*CAPTURE_ORDER) > F.col("known"))
        new_captures, n_new = materialize_and_count(
            get_latest_captures(candidates)
            .join(latest_stored, PAGE_KEY, "left")
            .filter(is_new)
        )
        if n_new:
            self.add(
                prefilter_by_keys(
                    pages.filter(
                        build_pushdown_predicate(new_captures.select("landed"))
                    ),
                    new_captures.select("page_id"),
                ),
                sitting,
            )

    def add(self, pages: DataFrame, sitting: int) -> None:
        """Extract and store the latest capture of each page key in ``pages``, in a single scan."""
        if not self.exists():
            self._layout.record(self._layout.newest())
        rows = (
            self.extract(pages)
            .withColumn("sitting", F.lit(sitting))
            .select(to_struct_type(self.schema).names)
        )
        # Deduplication has already hash-partitioned the rows by page key into the session's shuffle partitions.
        self._write(
            rows,
            int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            self._layout.newest(),
        )

    def compact(
        self, n_buckets: int | None = None, keep_traces: bool = False
    ) -> tuple[int, int]:
        """Keep the latest capture of each page key, in one file per bucket. Return the row counts before and after.

        With ``keep_traces``, superseded captures are retained with their extracted columns set to null. By default
        the bucket count grows with the number of keys but never shrinks. Rows are shuffled only if it changes.
        """
        if not self.exists():
            return 0, 0
        old_layout = self._layout.newest()
        captures = self.read()
        n_rows, n_keys = (
            captures.groupBy(PAGE_KEY)
            .count()
            .select(F.zeroifnull(F.sum("count")), F.count("*"))
            .first()
        )
        new_layout = old_layout | {
            "n_buckets": n_buckets
            or max(old_layout["n_buckets"], compute_bucket_count(self.spark, n_keys)),
            "folder": f"{old_layout['version'] + 1:010d}-{uuid.uuid4().hex}",
        }
        # Each write adds at most one row per page key, so window partitions stay small.
        latest_first = Window.partitionBy(PAGE_KEY).orderBy(
            *map(F.desc, [*CAPTURE_ORDER, "sitting"])
        )
        flagged = captures.withColumn(
            "_is_last", F.row_number().over(latest_first) == 1
        )
        extracted_columns = [
            name
            for name in captures.columns
            if name not in to_struct_type(_CAPTURE_SCHEMA).names
        ]
        with_history = flagged.withColumns(
            {name: F.when(F.col("_is_last"), F.col(name)) for name in extracted_columns}
        )
        self._write(
            (with_history if keep_traces else flagged.filter("_is_last")).drop(
                "_is_last"
            ),
            old_layout["n_buckets"],
            new_layout,
        )
        self._layout.record(new_layout)
        return n_rows, n_rows if keep_traces else n_keys

    def _write(self, rows: DataFrame, n_partitions: int, layout: dict) -> None:
        """Append ``rows``, already hash-partitioned by page key into ``n_partitions``, to the layout's directory."""
        if n_partitions != layout["n_buckets"]:
            rows = rows.repartition(layout["n_buckets"], *PAGE_KEY)
        with self._registered(layout) as table_name:
            rows.write.insertInto(table_name)

    @contextmanager
    def _registered(self, layout: dict) -> Iterator[str]:
        """Temporarily register the table and yield its name, since Spark reads bucketing only from the catalog.

        The table is external, so dropping it deletes no files.
        """
        table_name = f"hiremill_pages_{uuid.uuid4().hex}"
        bucket_columns = ", ".join(PAGE_KEY)
        location = re.sub(
            r"(['\\])",
            r"\\\1",
            storage.qualify_path(self.spark, f"{self.root}/{layout['folder']}"),
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.schema}) USING parquet CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) "
            f"INTO {layout['n_buckets']} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


class PageStore:
    """The extracted ``listings`` and ``details`` tables, stored per board because extraction depends on its rules."""

    def __init__(self, spark: SparkSession, root: str, board: JobBoard):
        root = f"{root}/{hashlib.sha256(repr(board).encode()).hexdigest()[:12]}"
        self.listings = CaptureTable(
            spark,
            f"{root}/listings",
            _LISTING_SCHEMA,
            partial(page_listings, board=board),
        )
        self.details = CaptureTable(
            spark,
            f"{root}/details",
            _DETAILS_SCHEMA,
            partial(page_details, board=board),
        )

    def attach_details(
        self, links: DataFrame, predicate: Column, n_links: int = 0
    ) -> DataFrame:
        """Build jobs by joining links to the detail pages matching ``predicate``. Only the links are shuffled.

        Spark cannot split a skewed bucket across tasks. If ``n_links``, the row count of the materialized links,
        is given, hot keys that would each fill a task are handled in a separate join that Spark can split.
        """
        details = self.details.current(predicate)
        skew_threshold = max(
            get_rows_per_bucket(links.sparkSession), n_links / MAX_HOT_KEYS
        )
        if n_links <= skew_threshold:
            return with_details(links, details, DataFrame.join)
        key_counts = links.groupBy(_page_key_hash("link_url").alias("_hot")).count()
        hot_keys, n_hot_keys = materialize_and_count(
            key_counts.filter(F.col("count") > skew_threshold).select("_hot")
        )
        if not n_hot_keys:
            return with_details(links, details, DataFrame.join)

        def join_hot_keys(rows: DataFrame, url_column: str, how: str) -> DataFrame:
            return rows.join(
                F.broadcast(hot_keys), _page_key_hash(url_column) == F.col("_hot"), how
            )

        hot_pages = materialize_as_table(join_hot_keys(details, "url", "left_semi"))
        non_skewed_jobs = with_details(
            join_hot_keys(links, "link_url", "left_anti"), details, DataFrame.join
        )
        return non_skewed_jobs.unionByName(
            with_details(join_hot_keys(links, "link_url", "left_semi"), hot_pages)
        )

    def arrived_after(self, sitting: int) -> DataFrame:
        """Return each page key with a capture added after ``sitting``, with its latest ``capture`` and ``is_listing``."""

        def get_recent_captures(table: CaptureTable) -> DataFrame:
            recent = table.read().filter(F.col("sitting") > sitting)
            latest = recent.groupBy(PAGE_KEY).agg(
                F.max(F.struct(*CAPTURE_ORDER)).alias("capture")
            )
            return latest.withColumn("is_listing", F.lit(table is self.listings))

        return get_recent_captures(self.listings).union(
            get_recent_captures(self.details)
        )


def _page_key_hash(url_column: str) -> Column:
    return F.xxhash64(F.col("run_id").cast("bigint"), url_column)


def _file_modification_time(pages: DataFrame) -> Column:
    """Return each page's file modification time, used for file pruning, or a constant for non-file sources."""
    try:
        return F.unix_micros(
            pages.metadataColumn("_metadata")["file_modification_time"]
        )
    except AnalysisException:
        return F.lit(0)
