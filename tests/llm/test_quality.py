import codecs
import math
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hiremill.llm.attention import fit, forward, compute_gradients, init_weights
from hiremill.llm.passages import (
    N_BIGRAM_BUCKETS,
    WORDS_PER_PASSAGE,
    Bags,
    describe_passages,
)
from hiremill.llm.quality import (
    drop_low_quality,
    compute_passage_attention,
    score_quality,
    train_quality_model,
)
from hiremill.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    collect_sorted_tuples,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_text_with_spam(seed: int, n_before: int, n_after: int) -> str:
    """Generate one synthetic spam passage with ``n_before`` clean passages before it and ``n_after`` after it."""
    spam = " ".join(
        f"{word.upper()}!!" for word in generate_text(seed, WORDS_PER_PASSAGE).split()
    )
    return f"{generate_text(seed + 1000, n_before * WORDS_PER_PASSAGE)} {spam} {generate_text(seed + 2000, n_after * WORDS_PER_PASSAGE)}"


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        (
            generate_text(seed, 30 + 7 * seed)
            if seed % 2
            else generate_text_with_spam(seed, seed % 5, seed % 7)
        )
        for seed in range(120)
    ]
    return create_df(spark, enumerate(texts)), create_df(
        spark, [(seed, seed % 2) for seed in range(120)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_quality_model(*labelled)


def test_held_out_accuracy_and_no_label_leakage(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    labels = dict(
        collect_sorted_tuples(
            pq.read_table(data_dir / "labels.parquet"), "doc_id", "quality"
        )
    )
    result = collect_sorted_tuples(quality_scores(spark, str(data_dir)))
    held_out_ids = {
        doc_id for doc_id, *_ in result if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert result == [
        (doc_id, doc_id in held_out_ids, score, score >= 0.7)
        for doc_id, _, score, _ in result
    ]
    for label in (0, 1):
        predictions = [
            predicted
            for doc_id, is_held_out, _, predicted in result
            if is_held_out and labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0

    flipped_labels = [
        1 - label if doc_id in held_out_ids else label
        for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    text_only_table = pq.read_table(
        data_dir / "documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(text_only_table, tmp_path / "documents.parquet")
    flipped_result = collect_sorted_tuples(quality_scores(spark, str(tmp_path)))
    assert [row[2] for row in flipped_result] == pytest.approx(
        [row[2] for row in result]
    )


def test_attention_detects_single_spam_passage_at_end_of_long_text(spark, model):
    docs_df = create_df(
        spark,
        [
            (1, generate_text_with_spam(500, 30, 0)),
            (2, generate_text(501, 31 * WORDS_PER_PASSAGE)),
        ],
    )
    scored_df = score_quality(docs_df, model).withColumn(
        "attention", compute_passage_attention(model)
    )
    (_, spam_prediction, attention), (_, clean_prediction, _) = collect_sorted_tuples(
        scored_df, "doc_id", "predicted", "attention"
    )
    assert (spam_prediction, clean_prediction) == (0, 1)
    assert (
        len(attention) == 31
        and sum(attention) == pytest.approx(1)
        and attention[-1] > 0.5
    )


def test_distinguishes_prose_from_rot13_text():
    def build_bags(seeds: range) -> Bags:
        texts = [generate_text(seed, 40 + seed) for seed in seeds]
        return describe_passages(
            pa.array(texts + [codecs.encode(text, "rot13") for text in texts])
        )

    labels = np.repeat([1.0, 0.0], 60)
    assert np.array_equal(
        fit(build_bags(range(60)), labels).apply(build_bags(range(60, 120))).score
        >= 0.7,
        labels,
    )


def test_bigram_frequencies_match_naive_count():
    text = "Ab, abé BA"
    bucket_lookup = np.random.default_rng(0).integers(
        N_BIGRAM_BUCKETS, size=1 << 16, dtype=np.uint8
    )
    buckets = [
        bucket_lookup[256 * a + b]
        for word in text.lower().split()
        for a, b in pairwise(f" {word}".encode())
    ]
    (frequencies,) = describe_passages(pa.array([text])).features[:, -N_BIGRAM_BUCKETS:]
    assert frequencies == pytest.approx(
        [Counter(buckets)[bucket] / len(buckets) for bucket in range(N_BIGRAM_BUCKETS)]
    )


def test_scores_match_naive_forward_pass():
    rng = np.random.default_rng(2)
    bags = Bags(rng.normal(size=(9, 4)), np.array([0, 1, 5, 9]))
    weights = init_weights(4, rng)

    def sigmoid(x):
        return 1 / (1 + np.exp(-x))

    def score_bag(passages: np.ndarray) -> float:
        encoded = [
            np.tanh(passage @ weights.encoder + weights.encoder_bias)
            for passage in passages
        ]
        gated = [
            np.tanh(h @ weights.content) * sigmoid(h @ weights.gate) for h in encoded
        ]
        exp_logits = [math.exp(g @ weights.attention) for g in gated]
        pooled = sum(
            weight / sum(exp_logits) * h for weight, h in zip(exp_logits, encoded)
        )
        return sigmoid(pooled @ weights.classifier + weights.classifier_bias[0])

    assert forward(weights, bags).score == pytest.approx(
        [score_bag(bags.features[start:end]) for start, end in pairwise(bags.bounds)]
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    bags = Bags(rng.normal(size=(9, 4)), np.array([0, 1, 5, 9]))
    labels = np.array([1.0, 0.0, 1.0])
    weights = init_weights(4, rng)

    def compute_perturbed_loss(param: np.ndarray, delta: np.ndarray) -> float:
        param += delta
        score = forward(weights, bags).score
        param -= delta
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for param, gradient in zip(weights, compute_gradients(weights, bags, labels)):
        delta = 1e-6 * rng.normal(size=param.shape)
        assert (gradient * delta).sum() == pytest.approx(
            (
                compute_perturbed_loss(param, delta)
                - compute_perturbed_loss(param, -delta)
            )
            / 2
        )


def test_features_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(1, 200) * 2,
        "word word word",
        "word",
    ]
    unbatched_features = np.vstack(
        [describe_passages(pa.array([text])).features for text in texts]
    )
    assert np.array_equal(
        describe_passages(pa.array(texts)).features, unbatched_features
    )


def test_training_sample_respects_size_limits(labelled, monkeypatch):
    monkeypatch.setattr("hiremill.llm.quality.fit", lambda bags, labels, seed: bags)
    assert len(train_quality_model(*labelled, max_documents=10).bounds) == 11
    bounds = train_quality_model(*labelled, max_passages=50).bounds
    assert bounds[-2] < 50 <= bounds[-1]


def test_ignores_invalid_unmatched_and_duplicate_labels(spark, labelled, model):
    docs_df, labels_df = labelled
    bad_labels_df = create_df(
        spark, [(None, 1), (1, None), (2, 7), (999, 0), (3, 1)], LABEL_SCHEMA
    )
    assert np.allclose(
        train_quality_model(docs_df, labels_df.union(bad_labels_df)).weights.encoder,
        model.weights.encoder,
    )


def test_edge_case_rows(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)]),
        (4, "word"),
        (None, generate_text_with_spam(7, 1, 1)),
    ]
    docs_df = create_df(spark, rows).withColumns(
        {"score": F.lit("old"), "label": F.lit(0)}
    )
    scored = collect_sorted_tuples(score_quality(docs_df, model))
    assert len(scored) == len(rows) and all(
        0 <= score <= 1 for _, _, score, _, _ in scored
    )
    assert (
        len(
            {
                round(score, 9)
                for _, text, score, _, _ in scored
                if not (text or "").strip()
            }
        )
        == 1
    )
    accepted = [
        (doc_id, text, "old", 0)
        for doc_id, text, _, _, predicted in scored
        if predicted
    ]
    assert collect_sorted_tuples(
        drop_low_quality(docs_df, model)
    ) == accepted and 0 < len(accepted) < len(rows)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_data_predicts_that_class(label):
    bags = describe_passages(pa.array([generate_text(seed, 60) for seed in range(4)]))
    assert fit(bags, np.full(4, label)).apply(bags).score == pytest.approx(
        label, abs=0.05
    )


def test_empty_tables(spark):
    untrained_model = train_quality_model(
        create_df(spark, []), create_df(spark, [], LABEL_SCHEMA)
    )
    assert (
        collect_sorted_tuples(score_quality(create_df(spark, []), untrained_model))
        == []
    )
    assert collect_sorted_tuples(
        score_quality(create_df(spark, [(1, "any")]), untrained_model)
    ) == [(1, "any", 1.0, 1)]


def test_training_deduplicates_documents_by_id(spark):
    rows = [(1, "A calm sentence that ends well."), (2, "$$$ 123 !!! 456")]
    labels_df = create_df(spark, [(1, 1), (2, 0)], "doc_id bigint, quality int")
    baseline_model, model_with_duplicates = (
        train_quality_model(
            create_df(spark, training_rows, "doc_id bigint, text string"),
            labels_df,
            max_documents=2,
        )
        for training_rows in (rows, rows + rows[:1] * 500)
    )
    assert np.array_equal(baseline_model.centre, model_with_duplicates.centre)
    assert np.array_equal(
        baseline_model.weights.encoder, model_with_duplicates.weights.encoder
    )
