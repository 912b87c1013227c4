"""Find each company's most similar companies by the Jaccard similarity of their tags.

Among the companies that share a given subset of a company's tags, those with the fewest tags get the
highest similarity from that subset. It is therefore enough to index the top few companies per subset
and join on each company's own subsets. Subsets are enumerated within overlapping windows of the sorted
tags, so the cost scales with the number of tags in distinct tag sets, never with the number of pairs.
The ranking is exact for tag sets that fit in one window and approximate for longer ones;
the reported similarity scores are always exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremill.execution import materialize
from hiremill.functions.text import normalize_tags
from hiremill.operators.keyed import join_skewed, top_n_per_group
from hiremill.operators.snapshots import get_latest_companies

WINDOW_TAGS = 10


def find_similar_companies(
    companies: DataFrame, count: int = 5, window: int = WINDOW_TAGS
) -> DataFrame:
    """Return up to ``count`` other companies with positive similarity per ``company_key``, most similar first."""
    tagged = get_latest_companies(companies, ["tags"]).withColumn(
        "tags", normalize_tags("tags")
    )
    tagged = materialize(tagged).filter("size(tags) > 0")
    # Keep one extra candidate throughout, because each company also matches itself.
    top_n = count + 1
    members = materialize(top_n_per_group(tagged, ["tags"], ["company_key"], top_n))
    tag_sets = members.filter("place = 1").select("company_key", "tags")
    candidate_pool = members.selectExpr(
        "company_key AS other_key", "tags AS other_tags"
    )

    top_matches = _top_candidates(
        _score_candidates(
            _find_candidates_by_subset(tag_sets, candidate_pool, top_n, window)
        ),
        top_n,
    )
    sorted_matches = F.sort_array(
        F.collect_list(F.struct("place", "other_key", "similarity"))
    )
    neighbors = F.slice(
        F.filter("nearest", lambda other: other["other_key"] != F.col("company_key")),
        1,
        count,
    )
    return (
        join_skewed(
            tagged,
            top_matches.groupBy("tags").agg(sorted_matches.alias("nearest")),
            ["tags"],
            "inner",
        )
        .select("company_key", F.posexplode(neighbors).alias("index", "other"))
        .selectExpr(
            "company_key", "index + 1 AS place", "other.other_key", "other.similarity"
        )
    )


def _score_candidates(candidates: DataFrame) -> DataFrame:
    similarity = F.size(F.array_intersect("tags", "other_tags")) / F.size(
        F.array_union("tags", "other_tags")
    )
    return candidates.select("tags", "other_key", similarity.alias("similarity"))


def _top_candidates(scored: DataFrame, top_n: int) -> DataFrame:
    return top_n_per_group(scored, ["tags"], [F.desc("similarity"), "other_key"], top_n)


def _explode_tag_subsets(tag_sets: DataFrame, tags_col: str, window: int) -> DataFrame:
    """Return one row per non-empty ``subset`` of each window of a sorted array. Windows overlap by half."""
    last_start = F.greatest(F.size(tags_col) - window + 1, F.lit(1))
    starts = F.array_union(
        F.sequence(F.lit(1), last_start, F.lit((window + 1) // 2)), F.array(last_start)
    )
    windows = tag_sets.withColumn(
        "window",
        F.explode(F.transform(starts, lambda start: F.slice(tags_col, start, window))),
    )
    masks = F.sequence(F.lit(1), F.pow(F.lit(2), F.size("window")).cast("int") - 1)
    subsets = F.transform(
        masks,
        lambda mask: F.filter("window", lambda _, index: F.bit_get(mask, index) == 1),
    )
    return (
        windows.drop(tags_col).withColumn("subset", F.explode(subsets)).drop("window")
    )


def _find_candidates_by_subset(
    tag_sets: DataFrame, candidate_pool: DataFrame, top_n: int, window: int
) -> DataFrame:
    """Pair each tag set with its candidates. Subsets are shuffled with keys only; tags are joined back afterwards."""
    subset_index = _explode_tag_subsets(
        candidate_pool.withColumn("size", F.size("other_tags")), "other_tags", window
    ).distinct()
    top_per_subset = top_n_per_group(
        subset_index, ["subset"], ["size", "other_key"], top_n
    )
    matches = join_skewed(
        _explode_tag_subsets(tag_sets, "tags", window),
        top_per_subset,
        ["subset"],
        "inner",
    )
    pairs = matches.select("company_key", "other_key").distinct()
    return join_skewed(
        pairs.join(tag_sets, "company_key"), candidate_pool, ["other_key"], "inner"
    )
