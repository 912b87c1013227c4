"""Tests that each streaming job matches its batch result despite out-of-order input, a failure and restarts."""

from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from hiremill import storage
from hiremill.plans.output import Output
from hiremill.sinks import files
from hiremill.sources.tables import stream_table
from hiremill.streaming import companies, crawl_monitor, pages
from tests import brute_force
from tests.pages import pad_page, detail, listing
from tests.support import (
    assert_rows_equal,
    read_csv_records,
    failing,
    file_traffic,
    load,
    parsed_detail_pages,
    get_data_size,
    run_equivalent_sql,
    to_sorted_tuples,
    write_tables,
)

NUM_BATCHES = 3


class StreamFeeder:
    """Writes the edge-case tables, one batch at a time, to the landing folder that the streams read."""

    def __init__(self, spark, source: str, folder):
        self.spark = spark
        self.source = source
        self.folder = folder / "landing"
        self.root = str(folder / "stream")

    def land(self, batch_id: int, *names: str) -> None:
        for name in names:
            rows = load(self.source, name)
            Random(name).shuffle(rows)
            write_tables(self.folder, {name: rows[batch_id::NUM_BATCHES]}, batch_id)

    def stream(self, name: str):
        return stream_table(self.spark, str(self.folder), name, files_per_batch=1)

    def replay(self, make_job, *names: str):
        """Restart the job for each batch. The second batch fails partway through and is then applied twice."""

        def drain():
            return make_job(*map(self.stream, names), self.root).drain()

        for batch_id in range(NUM_BATCHES):
            self.land(batch_id, *names)
            if batch_id == 1:
                with failing(storage, "create_text"), pytest.raises(
                    StreamingQueryException
                ):
                    drain()
                drain()
                self.forget_commit(batch_id)
            result = drain()
        return result

    def forget_commit(self, batch_id: int) -> None:
        """Delete a batch's checkpoint commit to simulate a crash after the sink write but before Spark commits."""
        commits_dir = self.folder.with_name("stream") / "progress" / "commits"
        for name in (str(batch_id), f".{batch_id}.crc"):
            (commits_dir / name).unlink()


@pytest.fixture
def arrivals(spark, data_dirs, tmp_path) -> StreamFeeder:
    return StreamFeeder(spark, data_dirs["awkward"], tmp_path)


@pytest.mark.parametrize(
    "make_job, source, query",
    [
        (crawl_monitor.run_counters, "crawl_tasks", "stream_crawl_counters"),
        (crawl_monitor.site_health, "fetch_attempts", "stream_fetch_health"),
        (crawl_monitor.refetch_queue, "fetch_attempts", "stream_refetch_queue"),
    ],
)
def test_crawl_monitors_match_batch_results(arrivals, make_job, source, query):
    assert_rows_equal(
        arrivals.replay(make_job, source), run_equivalent_sql(arrivals.source, query)
    )


def test_company_directory_matches_batch_result(spark, arrivals):
    directory_df = arrivals.replay(companies.company_directory, "company_feeds")
    assert_rows_equal(
        directory_df, run_equivalent_sql(arrivals.source, "stream_company_upsert")
    )
    assert_rows_equal(
        companies.get_rejected_feeds_table(spark, arrivals.root).read(),
        run_equivalent_sql(arrivals.source, "unusable_company_feeds"),
    )


def test_links_join_detail_pages_regardless_of_arrival_order(arrivals):
    joined_df = arrivals.replay(pages.paired_links, "listing_pages", "detail_pages")
    assert_rows_equal(joined_df, brute_force.stream_attach_pages(arrivals.source))


def test_alerts_are_emitted_once_and_never_updated(arrivals):
    alerts = []
    for batch_id in range(NUM_BATCHES):
        arrivals.land(batch_id, "listing_pages")
        previous_alerts, alerts = alerts, to_sorted_tuples(
            pages.posting_alerts(
                arrivals.stream("listing_pages"), arrivals.root
            ).drain()
        )
        assert set(previous_alerts) < set(alerts)
    postings = {
        (link["company"], link["link_url"])
        for link in brute_force.discover_job_links(arrivals.source)
    }
    assert [alert[:2] for alert in alerts] == sorted(postings)


def test_job_ingest_picks_up_late_detail_pages_and_recovers_after_restart(
    spark, arrivals
):
    output = Output(spark, arrivals.root)

    def make_job():
        return pages.ingest_jobs(
            arrivals.stream("listing_pages"), arrivals.stream("detail_pages"), output
        )

    write_tables(
        arrivals.folder, {"listing_pages": [], "detail_pages": []}, part=NUM_BATCHES
    )
    query = make_job().start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        for batch_id in range(NUM_BATCHES):
            arrivals.land(batch_id, "detail_pages")
        arrivals.land(0, "listing_pages")
        query.processAllAvailable()
    finally:
        query.stop()

    arrivals.land(1, "listing_pages")
    with failing(files, "write_csv"), pytest.raises(StreamingQueryException):
        make_job().drain()
    arrivals.land(2, "listing_pages")
    jobs_df = make_job().drain()

    expected = brute_force.scrape_company_jobs(arrivals.source)
    assert_rows_equal(
        jobs_df.drop("workspace_id", "feed_id", "position", "sitting"), expected
    )
    assert len(read_csv_records(output.jobs.csv_path)) == len(expected)
    assert_rows_equal(
        output.company_jobs.read(), brute_force.refresh_company_files(arrivals.source)
    )


def test_each_detail_page_is_read_once_across_micro_batches_and_restart(
    spark, arrivals
):
    with parsed_detail_pages(spark) as parse_count, file_traffic(spark) as io_stats:
        for batch_ids in (range(5), range(5, 10)):
            detail_rows = [
                pad_page(detail(f"firm{batch_id}", posting))
                for batch_id in batch_ids
                for posting in "ab"
            ]
            write_tables(
                arrivals.folder, {"detail_pages": detail_rows}, batch_ids.start
            )
            for batch_id in batch_ids:
                listing_rows = [listing(f"firm{batch_id}", "a", "b", page_id=batch_id)]
                write_tables(arrivals.folder, {"listing_pages": listing_rows}, batch_id)
            streams = map(arrivals.stream, ("listing_pages", "detail_pages"))
            jobs_df = pages.ingest_jobs(*streams, Output(spark, arrivals.root)).drain()
    assert (
        to_sorted_tuples(jobs_df.groupBy("status").count()) == [("ok", 20)]
        and parse_count.value == 20
    )
    assert (
        1
        <= io_stats["read"] / get_data_size(arrivals.folder / "detail_pages.parquet")
        < 1.3
    )
