"""Read the result files saved by crawler workspaces and select the latest file for each dataset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremill.functions.text import matches_fully
from hiremill.operators.keyed import IdFilter
from hiremill.sources.folders import read_folder

# CSV file name pattern for each dataset. The full name must match, so a backup is never mistaken for the jobs file.
DATASET_FILE_PATTERNS = {
    "companies": r"all_hiring_companies_[0-9]{8}\.csv",
    "jobs": r"all_jobs_[0-9]{8}\.csv",
    "merged": r"all_jobs_company_info_[0-9]{8}_[0-9]{6}\.csv",
}
RESULT_FOLDER = "result/"


def read_workspace_folder(
    spark: SparkSession, folder: str, workspace_id: int = 0
) -> DataFrame:
    """Read all files under a folder into the schema of the ``result_files`` table.

    ``file_id`` is a hash of the workspace ID and the file's path, modification time and length, so a
    rewritten file gets a new ID.
    """
    return _to_result_files(
        read_folder(spark, folder).withColumn(
            "workspace_id", F.lit(workspace_id).cast("bigint")
        )
    )


def read_workspace_folders(spark: SparkSession, root: str) -> DataFrame:
    """Like ``read_workspace_folder``, but read every subfolder of ``root`` whose name is a workspace ID."""
    folder_name, relative_path = (
        F.regexp_extract("path", r"(?s)\A(-?[0-9]+)/(.*)", group) for group in (1, 2)
    )
    files = read_folder(spark, root).withColumns(
        {"workspace_id": folder_name.try_cast("bigint"), "path": relative_path}
    )
    return _to_result_files(files.filter("workspace_id IS NOT NULL"))


def _to_result_files(files: DataFrame) -> DataFrame:
    metadata_cols = ["workspace_id", "path", "modified_at"]
    return files.select(
        F.xxhash64(*metadata_cols, "length").alias("file_id"), *metadata_cols, "content"
    )


def _match_dataset(path_col: str, datasets: Sequence[str]) -> Column:
    return F.coalesce(
        *(
            F.when(
                matches_fully(
                    path_col, f"(?:{RESULT_FOLDER})?{DATASET_FILE_PATTERNS[name]}"
                ),
                name,
            )
            for name in datasets
        )
    )


def recency_sort_key() -> Column:
    """Return a key that sorts the most recently modified file first. Ties prefer the result folder, then the smallest path."""
    return F.struct(
        -F.unix_micros("modified_at"),
        ~F.col("path").startswith(RESULT_FOLDER),
        "path",
        "file_id",
    )


def filter_dataset_files(
    files: DataFrame, datasets: Sequence[str] = tuple(DATASET_FILE_PATTERNS)
) -> DataFrame:
    """Keep the files that belong to one of ``datasets`` and add a ``dataset`` column with its name."""
    return files.withColumn("dataset", _match_dataset("path", datasets)).filter(
        "dataset IS NOT NULL"
    )


def summarize_latest_files(files: DataFrame) -> DataFrame:
    """Return the candidate count and the latest file (null if none) for every workspace and dataset."""

    def summarize_dataset(name: str) -> Column:
        in_dataset = F.col("dataset") == name
        latest = F.min_by(
            F.struct("file_id", "path", "modified_at"),
            F.when(in_dataset, recency_sort_key()),
        )
        return F.struct(
            F.lit(name).alias("dataset"),
            F.count_if(in_dataset).alias("n_candidates"),
            latest.alias("file"),
        )

    return (
        files.withColumn("dataset", _match_dataset("path", list(DATASET_FILE_PATTERNS)))
        .groupBy("workspace_id")
        .agg(F.array(*map(summarize_dataset, DATASET_FILE_PATTERNS)).alias("choices"))
        .select("workspace_id", F.inline("choices"))
        .select("workspace_id", "dataset", "n_candidates", "file.*")
    )


def select_current_files(
    files: DataFrame, datasets: Sequence[str] = tuple(DATASET_FILE_PATTERNS)
) -> DataFrame:
    """Return the latest file for each workspace and dataset, with its content. The selection reads only metadata."""
    candidates = filter_dataset_files(files, datasets)
    latest = candidates.groupBy("workspace_id", "dataset").agg(
        F.min_by("file_id", recency_sort_key()).alias("file_id")
    )
    return IdFilter(latest.select("file_id"))(candidates)
