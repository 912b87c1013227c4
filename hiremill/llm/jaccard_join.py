"""Similarity self-join of documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Compute each text's band hashes map-side. Texts with identical n-gram sets are collapsed into one node.
2. Shuffle on the band hashes to find *buckets* with more than one node. These nodes are the candidates.
3. Assign each candidate to its largest bucket (its *home*), and split those into *blocks* of bounded size.
4. Form a *tile* from each pair of blocks that share a bucket. Only then are the texts joined back in, and
   each tile compares the full n-gram sets of its nodes.

A pair belongs to exactly one tile no matter how many bands it shares, so it is verified and counted once.
A heavily skewed bucket is split into many tiles that are processed in parallel.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremill.execution import materialize_as_table, register_pickle_by_value
from hiremill.frames import column_named
from hiremill.llm.inputs import select_id_and_text, deduplicate_by_id, nest_columns
from hiremill.llm.links import (
    LINK_SUMMARY_SCHEMA,
    assign_clusters,
    collapse_exact_duplicates,
    summarize_tile,
    to_summary_batches,
    join_nodes,
)
from hiremill.llm.tasks import to_list_array, iter_sorted_groups, iter_text_chunks
from hiremill.llm.words import index_words
from hiremill.operators.keyed import IdFilter, join_skewed

register_pickle_by_value(__name__)

# Approximate number of n-grams per block. Each node adds a fixed overhead, which also bounds the nodes per block.
NGRAMS_PER_BLOCK = 1 << 18
_NODE_OVERHEAD_NGRAMS = 256
_NGRAM_CHUNK_SIZE = 2048
_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SKETCH_SCHEMA = "id bigint, fingerprint binary, n_grams bigint, buckets array<bigint>"


def choose_lsh_bands(
    threshold: float, recall: float, max_hashes: int
) -> tuple[int, int]:
    """Return the number of bands and rows per band that make a pair at ``threshold`` a candidate with probability ``recall``.

    Among the configurations within ``max_hashes``, picks the one with the most rows to minimize false positives.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


def cluster_by_jaccard(
    docs_df: DataFrame,
    *,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 192,
    block_ngrams: int = NGRAMS_PER_BLOCK,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents by linking pairs whose word ``n``-gram sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``class_id`` (minimum ID in its connected component),
    ``n_links`` (number of directly linked documents, including exact duplicates) and ``kept`` (whether it has
    that minimum ID). A pair exactly at the threshold is found with probability ``recall``, and more similar
    pairs with higher probability. Pairs below the threshold are never linked. N-grams are compared by 64-bit hash.

    Text is lowercased and split on whitespace. A text with fewer than ``n`` words forms a single n-gram.
    Empty and blank texts have no n-grams and are duplicates of each other; null texts are never linked. Long
    texts are not truncated. Rows with a null ID are dropped, duplicate IDs keep the greatest text, and other
    columns are ignored. Empty input produces no rows.
    """
    has_text = column_named(text_column).isNotNull().alias("has_text")
    texts_df = select_id_and_text(
        deduplicate_by_id(docs_df, id_column, text_column),
        id_column,
        text_column,
        has_text,
    )
    bands, rows = choose_lsh_bands(threshold, recall, max_hashes)
    compute_sketches = partial(
        _compute_minhash_sketches, n=n, bands=bands, rows=rows, seed=seed
    )
    sketches_df = materialize_as_table(
        texts_df.mapInArrow(compute_sketches, _SKETCH_SCHEMA)
    )
    nodes_df = materialize_as_table(
        collapse_exact_duplicates(sketches_df, "n_grams", "buckets")
    )

    candidates_df = materialize_as_table(_find_candidates(nodes_df))
    candidate_texts_df = IdFilter(candidates_df.select("node"))(
        texts_df.withColumnRenamed("doc_id", "node")
    )
    tiles_df = _partition_by_tile(
        candidate_texts_df.join(
            _assign_partner_blocks(candidates_df, block_ngrams), "node"
        )
    )
    summaries_df = tiles_df.mapInArrow(
        partial(_verify_candidates, n=n, threshold=threshold), LINK_SUMMARY_SCHEMA
    )

    clusters_df = assign_clusters(
        join_nodes(sketches_df, nodes_df), summaries_df
    ).withColumnRenamed("id", "doc_id")
    return clusters_df.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def drop_near_duplicates(
    docs_df: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Keep the document with the minimum ID in each ``cluster_by_jaccard`` cluster, preserving all columns."""
    deduplicated_df = deduplicate_by_id(docs_df, id_column, text_column)
    clusters_df = cluster_by_jaccard(
        deduplicated_df, id_column=id_column, text_column=text_column, **options
    )
    duplicate_filter = IdFilter(clusters_df.filter(~F.col("kept")).select("doc_id"))
    return duplicate_filter.others(
        nest_columns(deduplicated_df, doc_id=column_named(id_column).cast("bigint"))
    ).select("row.*")


def _find_candidates(nodes_df: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket, with their shared ``buckets`` (at most one per band) and the largest as ``home``."""
    members_df = nodes_df.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets_df = members_df.groupBy("bucket").count().filter("count > 1")
    largest_bucket = F.max(F.struct("count", "bucket"))["bucket"]
    buckets = F.collect_list("bucket")
    grouped_by_node = join_skewed(
        members_df, shared_buckets_df, ["bucket"], "inner"
    ).groupBy("node")
    candidates_df = grouped_by_node.agg(
        largest_bucket.alias("home"), buckets.alias("buckets")
    )
    return candidates_df.join(nodes_df.select("node", "copies", "n_grams"), "node")


def _assign_partner_blocks(candidates_df: DataFrame, block_ngrams: int) -> DataFrame:
    """Assign each candidate a ``block`` and its ``partners``: all blocks with a node in one of its buckets.

    A node's ``home`` is its largest bucket, so the members of a large bucket span few distinct homes.
    """
    n_blocks = F.ceil(
        F.sum(F.col("n_grams") + _NODE_OVERHEAD_NGRAMS) / block_ngrams
    ).alias("n_blocks")
    block = F.xxhash64("home", F.pmod(F.xxhash64("node"), F.col("n_blocks"))).alias(
        "block"
    )
    joined_df = join_skewed(
        candidates_df, candidates_df.groupBy("home").agg(n_blocks), ["home"], "inner"
    )
    members_df = joined_df.select(
        "node", "copies", block, F.explode("buckets").alias("bucket")
    )
    bucket_blocks_df = members_df.groupBy("bucket").agg(
        F.collect_set("block").alias("blocks")
    )
    partners = F.array_distinct(F.flatten(F.collect_set("blocks"))).alias("partners")
    return (
        join_skewed(members_df, bucket_blocks_df, ["bucket"], "inner")
        .groupBy("node", "copies", "block")
        .agg(partners)
    )


def _partition_by_tile(nodes_df: DataFrame) -> DataFrame:
    """Replicate each node once per partner block, then repartition and sort by the tile key (``low``, ``high``)."""
    replicated_df = nodes_df.select(
        "node", "copies", "text", "block", F.explode("partners").alias("partner")
    )
    keyed_df = replicated_df.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    return (
        keyed_df.drop("partner")
        .repartition("low", "high")
        .sortWithinPartitions("low", "high", "block")
    )


def build_ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return each text's distinct n-grams as a sorted array of 64-bit hashes."""
    words = index_words(pc.utf8_split_whitespace(texts))
    vocabulary = (
        pc.utf8_lower(words.distinct).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.codes]
    # Zero-pad each text so that one with fewer than n words still forms a single n-gram.
    padded = np.insert(word_hashes, np.repeat(words.bounds[1:], n - 1), 0)
    ngrams = np.zeros(len(padded) - n + 1, np.uint64)
    for offset in range(n):
        ngrams += padded[offset : offset + len(ngrams)]
        ngrams *= _WORD_HASH_MULTIPLIER
    ngram_sets = []
    for index, (start, stop) in enumerate(pairwise(words.bounds.tolist())):
        padded_start = start + index * (n - 1)
        count = max(stop - start - n + 1, min(stop - start, 1))
        sorted_ngrams = np.sort(ngrams[padded_start : padded_start + count])
        ngram_sets.append(
            np.concatenate(
                [
                    sorted_ngrams[:1],
                    sorted_ngrams[1:][sorted_ngrams[1:] != sorted_ngrams[:-1]],
                ]
            )
        )
    return ngram_sets


def _compute_minhash_sketches(
    batches: Iterator[pa.RecordBatch], n: int, bands: int, rows: int, seed: int
) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(seed)
    permutations = rng.integers(1 << 32, size=(bands * rows, 1), dtype=np.uint32) | 1
    band_weights = rng.integers(1 << 64, size=(bands, rows), dtype=np.uint64) | 1
    for docs in iter_text_chunks(batches):
        ngram_sets = build_ngram_sets(docs["text"], n)
        signatures = np.full(
            (len(ngram_sets), bands * rows), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, ngrams in zip(signatures, ngram_sets):
            odd_hashes = (ngrams >> 32).astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), _NGRAM_CHUNK_SIZE):
                np.minimum(
                    signature,
                    (permutations * odd_hashes[start : start + _NGRAM_CHUNK_SIZE]).min(
                        axis=1
                    ),
                    out=signature,
                )
        buckets = (
            (signatures.reshape(-1, bands, rows) * band_weights)
            .sum(axis=2)
            .view(np.int64)
        )
        fingerprints = pc.if_else(
            docs["has_text"],
            pa.array(map(xxhash.xxh3_128_digest, ngram_sets), pa.binary()),
            None,
        )
        columns = [
            docs["doc_id"],
            fingerprints,
            pa.array(map(len, ngram_sets), pa.int64()),
            to_list_array(buckets),
        ]
        yield pa.record_batch(
            columns, names=["id", "fingerprint", "n_grams", "buckets"]
        )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], n: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    tiles = (
        tile for tile in iter_sorted_groups(batches, ["low", "high"]) if len(tile) > 1
    )
    return to_summary_batches(
        summarize_tile(tile, *_find_similar_pairs(tile, n, threshold)) for tile in tiles
    )


def _find_similar_pairs(
    tile: pa.RecordBatch, n: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs in a tile that meet the threshold, as (low block, high block) arrays."""
    ngram_sets = build_ngram_sets(tile["text"], n)
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    blocks = tile["block"].to_numpy()
    low = np.flatnonzero(blocks == blocks[0])
    high = np.flatnonzero(blocks == blocks[-1])
    intersection_sizes = _compute_intersection_sizes(ngram_sets, low, high)
    is_similar = (
        intersection_sizes / (sizes[low, None] + sizes[high] - intersection_sizes)
        >= threshold
    )
    left, right = np.nonzero(is_similar & (low[:, None] < high))
    return low[left], high[right]


def _compute_intersection_sizes(
    ngram_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes between different n-gram sets as a product of incidence matrices.

    Only n-grams that occur in more than one set get a column, and columns are processed in chunks of a few thousand.
    """
    ngrams = np.concatenate(ngram_sets)
    order = np.argsort(ngrams)
    ngrams = ngrams[order]
    set_ids = np.repeat(
        np.arange(len(ngram_sets)), [len(ngram_set) for ngram_set in ngram_sets]
    )[order]
    equals_previous = np.concatenate([[False], ngrams[1:] == ngrams[:-1], [False]])
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    n_columns = columns.max(initial=-1) + 1

    intersection_sizes = np.zeros((len(left), len(right)))
    chunk_bounds = np.searchsorted(
        columns,
        np.arange(math.ceil(n_columns / _NGRAM_CHUNK_SIZE) + 1) * _NGRAM_CHUNK_SIZE,
    )
    for start, stop in pairwise(chunk_bounds):
        incidence = np.zeros(
            (len(ngram_sets), min(n_columns, _NGRAM_CHUNK_SIZE)), np.float32
        )
        incidence[set_ids[start:stop], columns[start:stop] % _NGRAM_CHUNK_SIZE] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes
