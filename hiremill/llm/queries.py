"""Queries that run the operators with production settings, each ``(spark, data_dir) -> DataFrame``.

``data_dir`` contains the tables ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding), ``pages`` (page_id, url) and ``conversations`` (conv_id, turn, role, text).
Vocabularies are read from ``TOKENIZER_DIR``. Where an operator returns texts or token ids, the query
returns their digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremill.execution import spread
from hiremill.frames import create_small_df, string_array_literal
from hiremill.llm.attention import AttentionModel
from hiremill.llm.byte_bpe import encode_and_decode
from hiremill.llm.chat import expand_replies
from hiremill.llm.chat_audit import audit_examples
from hiremill.llm.embedding_dedup import cluster_embeddings
from hiremill.llm.filter_audit import audit_filters
from hiremill.llm.inputs import is_finite_vector, resolve_tokenizer_path
from hiremill.llm.jaccard_join import cluster_by_jaccard
from hiremill.llm.line_dedup import drop_duplicate_lines
from hiremill.llm.packing import pack_documents
from hiremill.llm.quality import score_quality, train_quality_model
from hiremill.llm.sharding import assign_shards, get_shard_for_key, build_uniform_layout
from hiremill.llm.text_filters import FILTERS, evaluate_text_filters
from hiremill.llm.token_counts import count_tokens
from hiremill.llm.top_k import quantize, top_inner_products
from hiremill.llm.url_filters import ALLOW, BLOCK, apply_url_rules
from hiremill.llm.whitening import fit_whitening, identity_error, whiten
from hiremill.operators.keyed import join_skewed
from hiremill.sources.tables import read_table_with_all_columns

N_SHARDS = 16
URL_RULES = [
    ("org/", ALLOW),
    ("example.org/es/", BLOCK),
    ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW),
    ("com/de/", BLOCK),
]


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, at a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_by_jaccard(_read_documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, using the 32,000 scored pieces as a unigram vocabulary."""
    counts = count_tokens(
        _read_documents(spark, data_dir), resolve_tokenizer_path("piece_bpe_32k.model")
    )
    return counts.select("doc_id", "n_tokens")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out from training."""
    scored = score_quality(
        _read_documents(spark, data_dir), quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into sequences of 2,048 tokens."""
    return packing_report(_read_documents(spark, data_dir)).drop("ids")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and connected component, at a cosine similarity threshold of 0.95."""
    return cluster_embeddings(
        read_table_with_all_columns(spark, data_dir, "embeddings")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the ids and the decoded text."""
    encoded = encode_and_decode(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path("byte_bpe_50k.tiktoken"),
    )
    return encoded.select("doc_id", "bpe.*").select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, number of boilerplate lines dropped, and a digest of the remaining text."""
    cleaned = drop_duplicate_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(_text_bytes(), 256).alias("kept_sha256"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each conversation and its trainable text, reconstructed from one example per reply."""
    return formatting_report(
        read_table_with_all_columns(spark, data_dir, "conversations")
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard documents by id into 16 shards, and return each one's shard, slot, and shard after scaling to 17."""
    size = F.length(_text_bytes()).cast("bigint") + 1
    checksum = F.crc32(_text_bytes()).alias("text_crc32")
    docs = read_table_with_all_columns(spark, data_dir, "documents").select(
        "doc_id", size.alias("size"), checksum
    )
    return assign_shards(docs, build_uniform_layout(N_SHARDS)).select(
        *docs.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        get_shard_for_key(F.col("doc_id"), build_uniform_layout(N_SHARDS + 1)).alias(
            "grown_shard"
        ),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for ids divisible by 20, with embeddings quantised to 1/64."""
    embeddings = read_table_with_all_columns(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("embedding")
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise embeddings to 1/1024 and whiten them along the top eight principal components, with fit diagnostics."""
    quantized = F.when(
        is_finite_vector(F.col("embedding")),
        F.transform("embedding", _to_offset_integers),
    ).alias("embedding")
    vectors = (
        read_table_with_all_columns(spark, data_dir, "embeddings")
        .select("vec_id", quantized)
        .dropna(subset="embedding")
    )
    model = fit_whitening(vectors, n_components=8)
    whitened = whiten(vectors, model).withColumn(
        "deviation", _scaled_squared_distance(vectors, model.n_vectors)
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("index", "whitened")
    ).select(
        "vec_id",
        (F.col("index") + 1).alias("component"),
        F.lit(model.n_vectors).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "index").alias(
            "explained"
        ),
        F.lit(identity_error(whitened, len(model.components))).alias("identity_error"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule. Unmatched URLs are allowed."""
    pages = read_table_with_all_columns(spark, data_dir, "pages").select(
        "page_id", "url"
    )
    return apply_url_rules(
        pages, create_small_df(spark, URL_RULES, "pattern string, verdict string")
    ).drop("url")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five text filters (A to E) remove per source in all 120 orderings, including counts by label."""
    label_flags = (
        F.bool_or(F.col(label) == 1).alias(label) for label in ("quality", "toxic")
    )
    labels = (
        read_table_with_all_columns(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(*label_flags)
    )
    filter_results = join_skewed(
        evaluate_text_filters(_read_documents(spark, data_dir)), labels, ["doc_id"]
    )
    count_conditions = {"good_lost": F.col("quality"), "toxic_lost": F.col("toxic")}
    return audit_filters(
        filter_results,
        dict(zip("ABCDE", map(F.col, FILTERS))),
        tallies=count_conditions,
        separator="",
    )


def quality_model(spark: SparkSession, data_dir: str) -> AttentionModel:
    """Train the quality classifier on the labelled documents in ``data_dir``, holding out a quarter of them."""
    labels = read_table_with_all_columns(spark, data_dir, "labels")
    return train_quality_model(
        _read_documents(spark, data_dir), labels.filter(~_is_held_out())
    )


def formatting_report(turns: DataFrame) -> DataFrame:
    """Return digests of the examples built from ``turns``, including unanswered final turns."""
    return audit_examples(expand_replies(turns, keep_unanswered=True))


def packing_report(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` with the word-level BPE and end-of-document id 1. Return the pieces with their ids and a checksum."""
    pieces = pack_documents(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1, by_word=True
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table_with_all_columns(spark, data_dir, "documents"), "doc_id")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _to_offset_integers(value: Column) -> Column:
    """Quantise a value to an integer and add a large offset, which exposes errors in mean centring."""
    scaled = 1024 * value.cast("double")
    return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled) + 100_000).otherwise(
        F.raise_error("an entry is too large")
    )


def _scaled_squared_distance(vectors: DataFrame, n_vectors: int) -> Column:
    """Return the exact squared distance of ``n_vectors * embedding`` from the sum of ``vectors``, or null on 64-bit overflow."""
    decimal_type = "decimal(38, 0)"
    dimension_sums = (
        vectors.select(F.posexplode("embedding"))
        .groupBy("pos")
        .agg(F.sum(F.col("col").cast(decimal_type)))
    )
    sums = string_array_literal(
        f"{total:f}" for _, total in sorted(dimension_sums.collect())
    ).cast(f"array<{decimal_type}>")
    diffs = F.zip_with(
        "embedding",
        sums,
        lambda x, total: F.zeroifnull(x).cast(decimal_type) * n_vectors - total,
    )
    squares = F.transform(
        diffs.try_cast("array<bigint>"), lambda diff: F.try_multiply(diff, diff)
    )
    return F.aggregate(
        squares, F.lit(0).cast("bigint"), lambda acc, square: F.try_add(acc, square)
    )


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")
