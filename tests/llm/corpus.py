"""Small test corpora and helpers. All texts and vectors are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hiremill.frames import create_empty_df, create_small_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "word",
    "  two   spaces  and a tail   ",
    "tabs\tand\nlines \n  indented\r\nnext\x0b\x0cpage",
    "It's 3.14, we'll see; THEY'RE 'quoted' ''s",
    "Ünïcödé ÉCOLE İstanbul ΟΔΟΣ straße é ́x",
    "no break   em space　wide \x85 \x1c\x1f sep",
    "未命名职位，没有空格的一句话。 привет  мир",
    "emoji 🙂👍🏽 𝔘𝔫 \U000e0101 \x00 nul ▁ ▁▁x",
    "<|endoftext|> in<|startoftext|>side",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha ji ko lu ma ne pi ro su ta vi".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 11]) for start in range(0, n_words, 11))
    return " ".join(sentence.capitalize() + "." for sentence in sentences)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    rows = list(rows)
    return (
        create_small_df(spark, rows, schema) if rows else create_empty_df(spark, schema)
    )


def collect_sorted_tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    tuples = zip(
        *(
            column.to_pylist()
            for column in (table.select(columns) if columns else table).columns
        )
    )
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def find_connected_components(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> list[tuple]:
    """Return (id, component's minimum id, degree, is the minimum) for each node, using depth-first search."""
    neighbors = {node: set() for node in ids}
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    component_ids = {}
    for start in sorted(ids):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbors[node]
    return [
        (node, component_ids[node], len(neighbors[node]), component_ids[node] == node)
        for node in sorted(ids)
    ]


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
