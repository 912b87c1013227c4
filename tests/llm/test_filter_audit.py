import math
import random
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hiremill.llm.decision_diagram import Diagram
from hiremill.llm.filter_audit import audit_filters
from hiremill.llm.queries import filter_interactions
from hiremill.llm.text_filters import FILTER_STEPS_SQL, FILTERS, evaluate_text_filters
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import assert_rows_equal, run_sql


def brute_force(docs: list[tuple[str, set, tuple]], filter_names: str) -> list[tuple]:
    """Apply the filters sequentially in every order. Each document is a (group, failed filters, labels) tuple."""
    steps, shapley = [], Counter()
    for group in {group for group, _, _ in docs}:
        group_docs = [
            (failed, labels) for doc_group, failed, labels in docs if doc_group == group
        ]
        for order in permutations(filter_names):
            remaining = group_docs
            for step, name in enumerate(order, 1):
                removed = [labels for failed, labels in remaining if name in failed]
                remaining = [
                    (failed, labels)
                    for failed, labels in remaining
                    if name not in failed
                ]
                n_redundant = sum(
                    name in failed and bool(failed & set(order[: step - 1]))
                    for failed, _ in group_docs
                )
                n_unique = sum(failed == {name} for failed, _ in group_docs)
                removed_by_label = [
                    sum(labels[index] for labels in removed)
                    for index in range(len(group_docs[0][1]))
                ]
                steps.append(
                    (
                        group,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        n_redundant,
                        n_unique,
                        *removed_by_label,
                    )
                )
                shapley[group, name] += len(removed)
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps)


def get_failed_filters(doc_id: int, texts_by_id: dict) -> set[str]:
    text = texts_by_id[doc_id]
    words = text.encode().split()
    failures = [
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * sum("A" <= char <= "Z" for char in text) > 5 * len(text),
        any(char in text for char in "#$%&*|"),
        any(
            other_id < doc_id and text == other_text
            for other_id, other_text in texts_by_id.items()
        ),
    ]
    return {name for name, fails in zip("ABCDE", failures) if fails}


def test_sample_data_matches_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = run_sql(data_dir, FILTER_STEPS_SQL)
    result = filter_interactions(spark, data_dir)
    assert result.columns == list(expected[0]) and len(expected) == 20 * 600
    assert_rows_equal(result, expected)


def test_edge_case_texts_match_brute_force(strained, tmp_path):
    words = [f"w{index}" for index in range(100)]
    boundary_cases = [
        words[:49],
        words[:50],
        words[:65] + words[:35],
        words[:64] + words[:36],
    ]
    boundary_cases += [["A" + "é" * 19], ["A" + "é" * 18]]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, boundary_cases),
        generate_text(1, 100_000),
        *[generate_text(2, 60)] * 9,
        f"{generate_text(3, 60)} |",
    ]
    rng = random.Random(1)
    ids = rng.sample(range(-50, 50), len(texts))
    sources = rng.choices([None, "", "web", "Web"], k=len(texts))
    labels_by_id = {
        doc_id: (rng.choice([None, 0, 1]), rng.choice([None, 0, 1]))
        for doc_id in range(-40, 60)
    }
    documents = pa.table(
        {
            "doc_id": ids,
            "text": texts,
            "source": sources,
            "words": ids,
            "quality": ids,
            "part": ids,
        }
    )
    labels = pa.table(
        [list(labels_by_id), *zip(*labels_by_id.values())],
        ["doc_id", "quality", "toxic"],
    )
    pq.write_table(documents, tmp_path / "documents.parquet")
    pq.write_table(labels, tmp_path / "labels.parquet")

    texts_by_id = {doc_id: text or "" for doc_id, text in zip(ids, texts)}
    docs = [
        (
            source or "",
            get_failed_filters(doc_id, texts_by_id),
            [label == 1 for label in labels_by_id.get(doc_id, (0, 0))],
        )
        for doc_id, source in zip(ids, sources)
    ]
    assert collect_sorted_tuples(
        filter_interactions(strained, str(tmp_path))
    ) == brute_force(docs, "ABCDE")

    pq.write_table(documents[:0], tmp_path / "documents.parquet")
    assert collect_sorted_tuples(filter_interactions(strained, str(tmp_path))) == []


def test_repeated_and_null_ids_are_not_flagged_as_duplicates(spark):
    rows = [
        (2, "a", "x"),
        (2, "a", "x"),
        (3, "a", None),
        (None, "a", "x"),
        (None, "b", "x"),
        (4, "b", "x"),
    ]
    flags_df = evaluate_text_filters(
        create_df(spark, rows, "doc_id bigint, text string, source string")
    )
    assert flags_df.columns == ["doc_id", "source", *FILTERS] and flags_df.count() == 6
    assert collect_sorted_tuples(flags_df.filter("is_copy"), "doc_id", "source") == [
        (3, "")
    ]


@pytest.mark.parametrize("letters", ["A", "ABC", "ABCDEF"])
def test_custom_filters_with_null_flags_and_skewed_group_match_brute_force(
    strained, letters
):
    rng = random.Random(len(letters))
    rows = [
        (group, *rng.choices([True, False, False, None], k=len(letters)))
        for group in ["hot"] * 80 + ["cold"] * 9
    ]
    docs_df = create_df(
        strained,
        rows,
        ", ".join(["mask string", *(f"{name} boolean" for name in letters)]),
    )
    audit_df = audit_filters(
        docs_df,
        {name: F.col(name) for name in letters},
        separator="",
        part_column="mask",
    )
    docs = [
        (group, {name for name, fails in zip(letters, flags) if fails}, ())
        for group, *flags in rows
    ]
    assert collect_sorted_tuples(audit_df) == brute_force(docs, letters)


@given(st.dictionaries(st.integers(0, 15), st.tuples(st.integers(1, 3)), min_size=1))
def test_reordered_diagram_matches_diagram_built_in_same_order(weights):
    diagram, seen_orders = Diagram(weights, 4), set()
    for order in diagram.every_order():
        seen_orders.add(order)
        permuted_weights = {
            sum((mask >> old & 1) << new for new, old in enumerate(order)): weights[
                mask
            ]
            for mask in weights
        }
        expected = Diagram(permuted_weights, 4)
        assert (diagram.level_sizes, list(diagram.all_pass_path())) == (
            expected.level_sizes,
            list(expected.all_pass_path()),
        )
    assert len(seen_orders) == math.factorial(4)


def test_diagram_deduplicates_identical_subgraphs():
    assert Diagram(dict.fromkeys(range(32), (1,)), 5).level_sizes == [1] * 5


@pytest.mark.parametrize("n_filters", [0, 9])
def test_rejects_too_few_or_too_many_filters(spark, n_filters):
    with pytest.raises(ValueError, match="filters"):
        audit_filters(
            create_df(spark, []),
            {str(index): F.lit(True) for index in range(n_filters)},
        )
