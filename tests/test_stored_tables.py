"""Tests for stored tables and the jobs that sync them with the snapshots."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from hiremill import storage
from hiremill.plans import history
from hiremill.plans.enrich import enrich_latest_jobs
from hiremill.plans.validate import validate_jobs
from hiremill.sinks import stored_table
from hiremill.sinks.stamped import StampedDataset, make_stamp
from hiremill.sinks.stored_table import KeyedTable, StoredTable
from hiremill.sources.tables import read_table
from tests.support import (
    SITE,
    assert_rows_equal,
    failing,
    collect_dicts,
    count_scanned_rows,
    to_sorted_tuples,
)


@pytest.fixture
def awkward(data_dirs) -> str:
    return data_dirs["awkward"]


def test_write_is_not_visible_without_manifest_commit(spark, tmp_path):
    writer = StoredTable(spark, str(tmp_path))
    reader = StoredTable(spark, str(tmp_path))
    writer.append(spark.range(2), {"step": 1})
    with failing(storage, "create_text"), pytest.raises(OSError):
        writer.replace(spark.range(5), {"step": 2})
    assert (reader.read().count(), reader.progress) == (2, {"step": 1})
    writer.append(spark.range(1))
    assert (reader.read().count(), reader.progress) == (3, {"step": 1})


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_CHANGE_FOLDERS", 2)
    table, expected = (
        KeyedTable(spark, str(tmp_path), ["key"], "key int, value int"),
        {},
    )
    for change in [{1: 1, 2: 2}, {1: None}, {3: 3}, {1: 4, 2: None}, {3: 5, 9: None}]:
        table.upsert(
            spark.createDataFrame(change.items(), table.schema),
            deleted=F.isnull("value"),
        )
        expected = {key: value for key, value in (expected | change).items() if value}
        assert dict(to_sorted_tuples(table.read())) == expected
        assert len(StoredTable(spark, str(tmp_path)).folder_sizes) <= 2


def test_compacting_small_changes_preserves_base_files_and_deletes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_CHANGE_FOLDERS", 2)
    table = KeyedTable(spark, str(tmp_path), ["id"], "id bigint, value int")
    table.upsert(spark.range(100).withColumn("value", F.lit(0)))
    base_files = set(table.read().inputFiles())
    for key in range(3):
        table.upsert(
            spark.range(key, key + 1).withColumn("value", F.lit(1)),
            deleted=F.col("id") == 0,
        )
    assert (
        base_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) == 2
    )
    assert to_sorted_tuples(table.read().groupBy("value").count()) == [(0, 97), (1, 2)]


def test_sparse_key_lookup_scans_small_fraction_of_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["url"], "url string, id bigint")
    df = spark.range(200_000).withColumn(
        "url", F.expr(f"'{SITE}/companies/' || sha2(string(id), 256)")
    )
    table.upsert(df)
    matched_df = table.read(matching=df.filter("id % 2000 = 7").select("url"))
    assert count_scanned_rows(matched_df) < 20_000
    assert to_sorted_tuples(matched_df, "id") == [
        (number,) for number in range(7, 200_000, 2000)
    ]
    assert table.read(matching=df.filter("id % 100 = 7").select("url")).count() == 2000


def test_replace_by_key_preserves_other_rows_and_drops_empty_folders_from_manifest(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MIN_FILE_ROWS", 10)
    table = StoredTable(spark, str(tmp_path), cluster_by=["key", "id"])
    table.append(
        spark.range(90).selectExpr(
            "CASE WHEN id < 30 THEN 0 WHEN id < 89 THEN id END AS key", "id"
        )
    )
    assert (
        len(
            table.read()
            .filter("key = 0")
            .select(F.input_file_name())
            .distinct()
            .collect()
        )
        > 1
    )
    for new_id in (100, 101):
        keys_df = spark.sql("SELECT explode(array(0L, 50L, 50L, NULL)) AS key")
        table.replace(
            spark.sql(f"SELECT 50L AS key, {new_id}L AS id"), matching=keys_df
        )
        assert to_sorted_tuples(table.read(), "id") == [
            (number,) for number in (*range(30, 50), *range(51, 90), new_id)
        ]
        assert sum(table.folder_sizes.values()) == 60
    table.replace(table.read().limit(0), matching=spark.range(200))
    assert table.folder_sizes == {} and table.read().columns == ["key", "id"]


def test_newest_stamp_ignores_incomplete_writes(spark, tmp_path):
    dataset = StampedDataset(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        dataset.read()
    for n_rows, hour in ((1, 9), (2, 10)):
        dataset.save(
            spark.range(n_rows), make_stamp(datetime(2025, 1, 2, hour, tzinfo=UTC))
        )
    (tmp_path / "20250102_110000").mkdir()
    assert (dataset.newest_stamp(), dataset.read().count()) == ("20250102_100000", 2)


def test_late_arriving_record_for_synced_date_does_not_hide_posting(
    spark, table, tmp_path
):
    history.sync_jobs(table("job_snapshots", {"link_url": "early"}), str(tmp_path))
    next_crawl = {"link_url": "late", "snapshot_date": date(2025, 3, 10)}
    history.sync_jobs(
        table("job_snapshots", {"link_url": "early"}, {"link_url": "late"}, next_crawl),
        str(tmp_path),
    )
    assert to_sorted_tuples(
        history.served_jobs_table(spark, str(tmp_path)).read(), "link_url"
    ) == [("late",)]


def test_validation_writes_full_records_partitioned_by_verdict(spark, table, tmp_path):
    jobs_df = table(
        "job_snapshots",
        {"job_name": " ", "visa": "first"},
        {"job_name": "Baker", "visa": "second"},
    )
    validation = validate_jobs(jobs_df, str(tmp_path), "1")
    assert to_sorted_tuples(validation.counts, "reason", "n_records") == [
        ("no_title", 1),
        ("superseded", 1),
    ]
    for verdict, row_id in (("quarantined", 1), ("accepted", 2)):
        partition_df = spark.read.parquet(
            f"{tmp_path}/validated_jobs/1/verdict={verdict}"
        )
        assert_rows_equal(
            partition_df.select(jobs_df.columns),
            collect_dicts(jobs_df.filter(F.col("row_id") == row_id)),
        )


def test_enrichment_passes_through_unknown_columns(table, tmp_path, caplog):
    companies_df = table("company_snapshots", {"name": "Acme", "id": 7}).withColumn(
        "mascot", F.lit("owl")
    )
    with caplog.at_level("INFO", "hiremill"):
        enriched_df = enrich_latest_jobs(
            table("job_snapshots", {"visa": "Yes"}), companies_df, str(tmp_path), "1"
        )
    assert to_sorted_tuples(enriched_df, "visa", "company_id", "mascot") == [
        ("Yes", 7, "owl")
    ]
    assert not {"id", "name", "is_hiring", "url", "api"} & set(enriched_df.columns)
    assert "mascot" in caplog.text
