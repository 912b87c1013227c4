from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hiremill.llm.jaccard_join import (
    choose_lsh_bands,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from hiremill.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    find_connected_components,
    replace_random_words,
    create_df,
    generate_text,
    collect_sorted_tuples,
)


def similarity(left: set, right: set) -> float:
    return 1 if left == right else len(left & right) / len(left | right)


def brute_force(rows, n=5, threshold=0.8):
    ngrams_by_id = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        ngrams_by_id[doc_id] = {
            tuple(words[start : start + n])
            for start in range(max(len(words) - n + 1, bool(words)))
        }
    pairs = combinations([doc_id for doc_id, text in rows if text is not None], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if similarity(ngrams_by_id[a], ngrams_by_id[b]) >= threshold
    ]
    return find_connected_components(list(ngrams_by_id), edges)


def test_sample_data_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    expected = brute_force(
        collect_sorted_tuples(
            pq.read_table(data_dir / "documents.parquet"), "doc_id", "text"
        )
    )
    assert any(n_links for _, _, n_links, _ in expected)
    assert (
        collect_sorted_tuples(near_duplicate_classes(spark, str(data_dir))) == expected
    )


def test_splitting_large_groups_into_blocks_does_not_drop_or_duplicate_links(strained):
    base_text = generate_text(1, 120)
    shared_prefix = generate_text(2, 60)
    chain = [generate_text(3, 200)]
    for step in range(15):
        chain.append(replace_random_words(chain[-1], step, 3))
    texts = [
        *(replace_random_words(base_text, seed, seed % 4) for seed in range(160)),
        *chain,
        *(f"{shared_prefix} {generate_text(100 + seed, seed)}" for seed in range(40)),
    ]
    rows = [(index * 7919 % 1000 - 500, text) for index, text in enumerate(texts)]
    assert collect_sorted_tuples(
        cluster_by_jaccard(create_df(strained, rows), block_ngrams=4000)
    ) == brute_force(rows)


def test_edge_case_rows(spark):
    words = [f"w{index}" for index in range(14)]
    long_text = generate_text(4, 60_000)
    texts = [None, None, "", " \n", "a b", "A  B\n", "a b c", "x " * 9, "x " * 30]
    texts += [" ".join(words), " ".join(words[:12]), " ".join(words[3:])]
    texts += [
        long_text,
        replace_random_words(long_text, 1, 50),
        long_text[:20_000] + generate_text(5, 57_000),
    ]
    rows = list(enumerate(texts))
    result = collect_sorted_tuples(
        cluster_by_jaccard(
            create_df(spark, [*rows, rows[4], (6, "a b"), (None, "a b")])
        )
    )
    assert result == brute_force(rows)
    assert [class_id for _, class_id, _, _ in result] == [
        0,
        1,
        2,
        2,
        4,
        4,
        6,
        7,
        7,
        9,
        9,
        11,
        12,
        12,
        14,
    ]


def test_drop_near_duplicates_preserves_columns_with_conflicting_names(spark):
    text = generate_text(6, 100)
    docs_df = create_df(
        spark,
        [(3, text), (1, replace_random_words(text, 0, 1)), (2, None)],
        "number bigint, body string",
    )
    extra_columns = ["doc_id", "text", "kept", "class_id", "row", "_key", "a.b"]
    deduped_df = drop_near_duplicates(
        docs_df.withColumns({name: F.lit(name) for name in extra_columns}),
        id_column="number",
        text_column="body",
    )
    assert deduped_df.columns == ["number", "body", *extra_columns]
    assert collect_sorted_tuples(deduped_df) == [
        (1, replace_random_words(text, 0, 1), *extra_columns),
        (2, None, *extra_columns),
    ]


def test_empty_table(spark):
    assert collect_sorted_tuples(cluster_by_jaccard(create_df(spark, []))) == []


@pytest.mark.parametrize(
    ("threshold", "recall", "max_hashes"),
    [(0.8, 0.9999, 192), (0.5, 0.99, 128), (1, 0.9, 16)],
)
def test_band_count_is_minimal_for_target_recall(threshold, recall, max_hashes):
    bands, rows = choose_lsh_bands(threshold, recall, max_hashes)
    assert bands * rows <= max_hashes
    assert (
        1 - (1 - threshold**rows) ** (bands - 1)
        < recall
        <= 1 - (1 - threshold**rows) ** bands
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        choose_lsh_bands(0.1, 0.9999, 8)
