"""Five heuristic text quality filters, evaluated in a single scan of the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremill.execution import materialize_as_table
from hiremill.llm.inputs import select_id_and_text, sanitize_text
from hiremill.operators.keyed import join_skewed

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SPECIAL_CHARS_PATTERN = "[#$%&*|]"
FILTERS = ("is_short", "is_repetitive", "is_shouted", "has_stray_signs", "is_copy")

# DuckDB SQL that audits these filters, labelled A to E, against the ``documents`` and ``labels`` tables.
FILTER_STEPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 50, 'A', ''),
        if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts
),
counted AS (
    SELECT part, failed, count(*) AS n, count(*) FILTER (quality = 1) AS n_good, count(*) FILTER (toxic = 1) AS n_toxic
    FROM judged LEFT JOIN labels USING (doc_id) GROUP BY ALL
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
    SELECT '' AS filter_order
    UNION ALL SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
),
met AS (
    SELECT *, strpos(filter_order, letter)::INT AS step, contains(failed, letter) AS fails,
           strpos(translate(filter_order, failed, '!!!!!') || '!', '!') AS removed_at
    FROM counted, orders, letters WHERE length(filter_order) = 5
),
steps AS (
    SELECT part, filter_order, step, letter,
           sum(if(removed_at > step, n, 0))::BIGINT AS kept,
           sum(if(removed_at = step, n, 0))::BIGINT AS removed,
           sum(if(removed_at < step AND fails, n, 0))::BIGINT AS redundant,
           sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
           sum(if(removed_at = step, n_good, 0))::BIGINT AS good_lost,
           sum(if(removed_at = step, n_toxic, 0))::BIGINT AS toxic_lost
    FROM met GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM steps
"""


def evaluate_text_filters(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source"
) -> DataFrame:
    """Return ``doc_id``, ``source`` and a flag for each of ``FILTERS`` that is true if the row's full text fails it.

    Words are split on ASCII whitespace and are case-sensitive. A text is a duplicate (``is_copy``) if a
    document with a smaller id has the same SHA-256 digest. Only digests are shuffled, never the text.

    A null text or source is treated as empty. Rows that share an id are not duplicates of each other, and
    rows with a null id are excluded from duplicate detection. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    text = F.col("text")
    n_words = F.size("words").cast("bigint")
    n_distinct = F.size(F.array_distinct("words")).cast("bigint")
    n_capitals = F.regexp_count(text, F.lit("[A-Z]")).cast("bigint")
    texts = select_id_and_text(
        docs, id_column, text_column, sanitize_text(source_column).alias("source")
    )
    flagged = materialize_as_table(
        texts.withColumn(
            "words", F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)
        ).select(
            "doc_id",
            "source",
            (n_words < MIN_WORDS).alias("is_short"),
            (100 * n_distinct < MIN_DISTINCT_PERCENT * n_words).alias("is_repetitive"),
            (
                100 * n_capitals > MAX_CAPITALS_PERCENT * F.length(text).cast("bigint")
            ).alias("is_shouted"),
            text.rlike(SPECIAL_CHARS_PATTERN).alias("has_stray_signs"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        )
    )
    id_ranges = flagged.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    joined = join_skewed(flagged, id_ranges.filter("first_id < last_id"), ["digest"])
    is_duplicate = (F.col("doc_id") > F.col("first_id")).eqNullSafe(True)
    return joined.withColumn("is_copy", is_duplicate).select(
        "doc_id", "source", *FILTERS
    )
