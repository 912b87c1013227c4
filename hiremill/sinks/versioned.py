"""Versioned JSON Lines datasets with one replaceable set of rows per owner key (e.g. a company) and day.

Writes are append-only, and readers select each owner's latest version. Existing files are never
modified, and each update is atomic because its rows go to a single file, so a failure cannot hide data.

Data is bucketed by owner (see ``buckets``), so looking up a few owners opens few files.
"""

import time
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hiremill.frames import to_struct_type, create_small_df
from hiremill.operators.keyed import join_skewed
from hiremill.sinks import files
from hiremill.sinks.buckets import (
    PARTITION_COLUMNS,
    compute_bucket_count,
    assign_bucket,
    find_partitions_for_keys,
)


@dataclass(frozen=True)
class VersionedJson:
    """A versioned dataset. ``owner``, ``version``, ``order`` and ``nested`` name columns of ``schema``.

    ``version`` orders an owner's updates, with ties broken by latest write time. ``order`` is the row number
    within an update. The optional ``nested`` column holds JSON text, stored as raw JSON rather than a string.
    """

    spark: SparkSession
    root: str
    schema: str
    owner: str
    version: Sequence[str]
    order: str
    nested: str | None = None

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        return self._current(self.read_all_versions(days))

    def read_all_versions(self, days: Sequence[date] | None = None) -> DataFrame:
        return self._parse(files.days_to_partitions(days))

    def read_owners(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows for each owner and ``snapshot_date`` in ``keys_df``, using partition pruning."""
        candidates_df = self._parse(
            find_partitions_for_keys(keys_df, self.owner, self.root)
        )
        return self._current(
            join_skewed(candidates_df, keys_df, keys_df.columns, "left_semi")
        )

    def look_up(self, owner: str | int, day: date) -> DataFrame:
        """Read the current rows for a single owner and day."""
        owner_type = to_struct_type(self.schema)[self.owner].dataType.simpleString()
        return self.read_owners(
            create_small_df(
                self.spark,
                [(owner, day)],
                f"{self.owner} {owner_type}, snapshot_date date",
            )
        )

    def newest(self, rows: DataFrame, *tiebreakers: str) -> DataFrame:
        """Return the latest version for each owner and day. Each task shuffles only its locally latest rows."""
        latest_first_window = Window.partitionBy("snapshot_date", self.owner).orderBy(
            *map(F.desc, (*self.version, *tiebreakers))
        )
        return (
            rows.withColumn("_age", F.rank().over(latest_first_window))
            .filter("_age = 1")
            .drop("_age")
        )

    def update(self, rows: DataFrame) -> None:
        """Append the latest version for each owner and day in ``rows``, which should already be materialized."""
        n_rows = rows.count()
        if n_rows == 0:
            return
        n_buckets = compute_bucket_count(self.spark, n_rows)
        n_tasks = max(2 * n_buckets, self.spark.sparkContext.defaultParallelism)
        key_columns = [*PARTITION_COLUMNS, self.owner, self.order]
        bucketed_df = self.newest(rows).withColumn(
            "bucket", assign_bucket(self.owner, n_buckets)
        )
        output_df = (
            bucketed_df.repartition(n_tasks, *PARTITION_COLUMNS)
            .dropDuplicates(key_columns)
            .sortWithinPartitions(*key_columns)
        )
        files.partitioned_writer(
            output_df.select(self._line(), *PARTITION_COLUMNS),
            PARTITION_COLUMNS,
            append=True,
        ).text(self.root)

    def _line(self) -> Column:
        flat_columns = [
            column
            for column in to_struct_type(self.schema).names
            if column != self.nested
        ]
        line = F.to_json(
            F.struct(*flat_columns, F.lit(time.time_ns()).alias("written_at")),
            files.JSON_OPTIONS,
        )
        if self.nested:
            line = F.concat(
                F.lit(f'{{"{self.nested}":'),
                self.nested,
                F.lit(","),
                F.substr(line, F.lit(2)),
            )
        return line.alias("line")

    def _parse(self, partitions: Iterable[tuple] | None) -> DataFrame:
        """Read ``partitions``, extracting the nested value as text because Spark's JSON reader limits nesting depth."""
        partition_schema = "snapshot_date date, bucket int"
        if not self.nested:
            return files.read_json(
                self.spark,
                self.root,
                f"{self.schema}, written_at bigint, {partition_schema}",
                partitions,
            )
        flat_schema = StructType(
            [
                f
                for f in to_struct_type(f"{self.schema}, written_at bigint")
                if f.name != self.nested
            ]
        )
        prefix = f'{{"{self.nested}":'
        first_key = f'"{flat_schema.names[0]}":'
        flat_json = F.concat(
            F.lit("{" + first_key), F.substring_index("value", f",{first_key}", -1)
        )
        nested_json = F.substr(
            "value",
            F.lit(len(prefix) + 1),
            F.length("value") - len(prefix) - F.length(flat_json),
        )
        lines_df = files.read_partitions(
            self.spark,
            "text",
            self.root,
            f"value string, {partition_schema}",
            partitions,
        )
        parsed_df = lines_df.withColumns(
            {
                self.nested: nested_json,
                "plain": F.from_json(flat_json, flat_schema, {"mode": "FAILFAST"}),
            }
        )
        return parsed_df.select(self.nested, "plain.*", *PARTITION_COLUMNS)

    def _current(self, versions_df: DataFrame) -> DataFrame:
        return self.newest(versions_df, "written_at").drop("written_at", "bucket")
