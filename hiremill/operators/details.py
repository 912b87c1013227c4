"""Field extraction for detail pages. Each operator parses ``html`` and adds columns to its input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremill.board import DEFAULT_BOARD, JobBoard
from hiremill.functions import detail_page
from hiremill.functions.job_fields import is_remote
from hiremill.functions.urls import apply_url


def with_job_id(pages: DataFrame, board: JobBoard = DEFAULT_BOARD) -> DataFrame:
    """Add ``job_id`` and the ``apply_url`` built from it."""
    pages_with_id = pages.withColumn("job_id", detail_page.job_id("html", board))
    return pages_with_id.withColumn("apply_url", apply_url("job_id", board))


def with_attributes(pages: DataFrame) -> DataFrame:
    """Add the five embedded attributes. All five are null if any key is null, missing or misplaced."""
    pages_with_block = pages.withColumn(
        "_block", detail_page.extract_attribute_block("html")
    )
    return pages_with_block.withColumns(
        detail_page.parse_attribute_block("_block")
    ).drop("_block")


def with_recovered_attributes(pages: DataFrame) -> DataFrame:
    """Add the five attributes, extracted independently; ``recovered`` flags rows that ``with_attributes`` fails to parse."""
    has_any_attribute = F.coalesce(*detail_page.ATTRIBUTE_KEYS).isNotNull()
    pages_with_attributes = pages.withColumns(
        detail_page.extract_attributes_by_key("html")
    )
    return pages_with_attributes.withColumn(
        "recovered",
        has_any_attribute & detail_page.extract_attribute_block("html").isNull(),
    )


def with_labelled_fields(
    pages: DataFrame, board: JobBoard = DEFAULT_BOARD
) -> DataFrame:
    """Add ``location``, ``job_type`` and ``is_remote``."""
    labels = {"location": board.location_label, "job_type": board.job_type_label}
    pages_with_fields = pages.withColumns(
        {
            name: detail_page.extract_labelled_field("html", label)
            for name, label in labels.items()
        }
    )
    return pages_with_fields.withColumn("is_remote", is_remote("location"))


def with_descriptions(pages: DataFrame, board: JobBoard = DEFAULT_BOARD) -> DataFrame:
    """Add the company's ``hiring_description`` and the ``job_description``."""
    return pages.withColumns(
        {
            "hiring_description": detail_page.hiring_description("html"),
            "job_description": detail_page.job_description("html", board),
        }
    )
