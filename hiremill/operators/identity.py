"""Entity resolution for companies and postings whose identifiers change over time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremill.execution import materialize
from hiremill.functions.text import capture, is_digits, null_if_empty
from hiremill.operators.components import connected_components
from hiremill.operators.keyed import join_skewed
from hiremill.operators.snapshots import RECENCY_ORDER

# Parked domains share this host, so it must not be used to link companies.
PLACEHOLDER_HOST = "parked.example"


def extract_website_host(website: Column | str) -> Column:
    """Return the lowercase host without the scheme and ``www.``, or null if it is empty or the placeholder."""
    return F.nullif(
        capture(F.lower(website), r"\A(?:https?://)?+(?:www\.)?+([^/]*)"),
        F.lit(PLACEHOLDER_HOST),
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return join_skewed(rows, components, ["node"]).withColumn(
        "component", F.coalesce("component", "node")
    )


def resolve_company_identities(companies: DataFrame) -> DataFrame:
    """Assign one identity to all company rows connected by shared ids, slugs or hosts.

    Graph nodes are identifiers rather than rows, so the graph does not grow with the number of
    snapshots, and an identifier shared by many rows is still a single node.
    """
    slug_key = null_if_empty(F.lower("slug"))
    identifiers_by_type = {
        "id": F.col("id").cast("string"),
        "slug": slug_key,
        "host": extract_website_host("website"),
    }
    identifiers = F.array_compact(
        F.array(
            *(
                F.concat(F.lit(f"{id_type}:"), value)
                for id_type, value in identifiers_by_type.items()
            )
        )
    )
    rows = companies.select(
        *RECENCY_ORDER,
        "slug",
        slug_key.alias("slug_key"),
        identifiers.alias("identifiers"),
    ).withColumn(
        "node", F.coalesce(F.get("identifiers", 0), F.concat(F.lit("row:"), "row_id"))
    )
    components = connected_components(
        rows.select("node", F.explode_outer("identifiers").alias("other"))
    )
    labelled = materialize(_with_component(rows.drop("identifiers"), components))

    component_stats = labelled.groupBy("component").agg(
        F.min("row_id").alias("group_row_id"),
        F.count("*").alias("n_rows"),
        F.count_distinct("slug_key").alias("n_slugs"),
        F.max_by(
            "slug", F.when(F.isnotnull("slug_key"), F.struct(*RECENCY_ORDER))
        ).alias("current_slug"),
    )
    return join_skewed(
        labelled.select("row_id", "component"), component_stats, ["component"]
    ).drop("component")


def resolve_posting_lineages(jobs: DataFrame) -> DataFrame:
    """Group links connected by shared job ids, so that a moved or retitled posting is counted once."""
    date_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    link_id_pairs = materialize(
        jobs.withColumns(
            {"first_seen": F.col("snapshot_date"), "last_seen": F.col("snapshot_date")}
        )
        .groupBy(
            F.col("link_url").alias("node"),
            F.when(is_digits("job_id"), F.col("job_id")).alias("job_id"),
        )
        .agg(*date_range_aggs)
    )
    # Count each id at its minimum link URL and connect its other links to that one. Most ids have only one link.
    id_stats = (
        link_id_pairs.dropna()
        .groupBy("job_id")
        .agg(F.min("node").alias("least"), F.count("*").alias("n_links"))
    )
    edges = join_skewed(
        link_id_pairs, id_stats.filter("n_links > 1"), ["job_id"], "inner"
    ).select("node", "least")
    links = (
        link_id_pairs.unionByName(
            id_stats.selectExpr("least AS node", "1 AS counts_id"),
            allowMissingColumns=True,
        )
        .groupBy("node")
        .agg(F.count("counts_id").alias("n_job_ids"), *date_range_aggs)
    )
    labelled = materialize(_with_component(links, connected_components(edges)))

    lineages = labelled.groupBy("component").agg(
        F.count("*").alias("n_urls"),
        F.sum("n_job_ids").alias("n_job_ids"),
        *date_range_aggs,
    )
    members = join_skewed(labelled.select("node", "component"), lineages, ["component"])
    return members.withColumnsRenamed({"node": "link_url", "component": "lineage_url"})
