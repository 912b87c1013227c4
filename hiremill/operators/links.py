"""Extract job links from listing pages. All transformations are row-level, so none requires a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremill.board import DEFAULT_BOARD, JobBoard
from hiremill.frames import evaluate_once, posexplode_computed_array
from hiremill.functions.listing_page import extract_page_outline
from hiremill.functions.text import capture, strip, title_case
from hiremill.functions.urls import (
    POSTING_PATH_PATTERN,
    to_absolute_url,
    slug_to_company_name,
    extract_company_slug,
)
from hiremill.schemas import UNTITLED_JOB


def _with_outline(pages: DataFrame, board: JobBoard) -> DataFrame:
    """Replace ``html`` with its parsed ``outline`` and add the company ``slug``."""
    return pages.withColumns(
        {
            "outline": extract_page_outline("html", board),
            "slug": extract_company_slug("url"),
        }
    ).drop("html")


def _build_link_struct(
    title: Column, title_source: Column, href: Column, board: JobBoard
) -> Column:
    return F.struct(
        title.alias("job_name"),
        title_source.alias("title_source"),
        to_absolute_url(href, board).alias("link_url"),
    )


def _extract_card_links(board: JobBoard) -> Column:
    """Extract links from cards that have a title (possibly empty) and an ``href`` on their first anchor."""
    complete_cards = F.filter(
        "outline.cards",
        lambda card: card["title"].isNotNull() & card["href"].isNotNull(),
    )
    return F.transform(
        complete_cards,
        lambda card: _build_link_struct(
            strip(card["title"]), F.lit("card"), card["href"], board
        ),
    )


def _extract_anchor_links(board: JobBoard) -> Column:
    """Extract links from anchors that point to the company's own postings, using the best available title."""

    def is_own_posting(anchor: Column) -> Column:
        return F.lower(
            capture(anchor["href"], f"(?i){POSTING_PATH_PATTERN}")
        ) == F.lower("slug")

    return F.transform(
        F.filter("outline.anchors", is_own_posting),
        lambda anchor: _anchor_to_link(anchor, board),
    )


def _anchor_to_link(anchor: Column, board: JobBoard) -> Column:
    """Build a link struct titled with the first non-empty of: anchor text, nearby heading, URL words, placeholder."""
    href = anchor["href"]
    url_words = F.translate(
        F.regexp_extract(F.substring_index(href, "/", -1), "(?s)-(.*)", 1), "-", " "
    )
    titles_by_source = {
        "text": strip(anchor["text"]),
        "heading": strip(anchor["heading"]),
        "url": title_case(url_words),
        "placeholder": F.lit(UNTITLED_JOB),
    }
    title_and_source = F.coalesce(
        *(
            F.when(title != "", F.array(title, F.lit(source)))
            for source, title in titles_by_source.items()
        )
    )
    return evaluate_once(
        title_and_source, lambda pair: _build_link_struct(pair[0], pair[1], href, board)
    )


def explode_links(pages_with_links: DataFrame) -> DataFrame:
    """Explode ``links`` to one row per link, with its fields and its 0-based ``pos`` in document order."""
    return (
        posexplode_computed_array(pages_with_links, "links", "pos", "link")
        .select("*", "link.*")
        .drop("link")
    )


def job_cards(pages: DataFrame, board: JobBoard = DEFAULT_BOARD) -> DataFrame:
    """Return one row per complete job card."""
    cards = _with_outline(pages, board).select(
        "page_id", _extract_card_links(board).alias("links")
    )
    return explode_links(cards).drop("title_source")


def job_anchors(pages: DataFrame, board: JobBoard = DEFAULT_BOARD) -> DataFrame:
    """Return one row per anchor to the company's own postings, with the origin of its title in ``title_source``."""
    return explode_links(
        _with_outline(pages, board).select(
            "page_id", _extract_anchor_links(board).alias("links")
        )
    )


def with_links(pages: DataFrame, board: JobBoard = DEFAULT_BOARD) -> DataFrame:
    """Replace ``html`` with a ``links`` array built from cards, falling back to anchors if no card is complete.

    ``method`` records which was used; ``slug`` and ``company`` are derived from the page URL.
    """
    has_cards = F.size("links") > 0
    return (
        _with_outline(pages, board)
        .withColumn("links", _extract_card_links(board))
        .withColumns(
            {
                "method": F.when(has_cards, "card").otherwise("anchor"),
                "links": F.when(has_cards, F.col("links")).otherwise(
                    _extract_anchor_links(board)
                ),
                "company": slug_to_company_name("slug"),
            }
        )
        .drop("outline")
    )


def extract_job_links(pages: DataFrame, board: JobBoard = DEFAULT_BOARD) -> DataFrame:
    """Return one row per link from ``with_links``, including duplicates. Supports streaming DataFrames."""
    return explode_links(with_links(pages, board)).select(
        "page_id",
        "pos",
        "run_id",
        "fetched_at",
        "method",
        "slug",
        "company",
        "job_name",
        "link_url",
    )
