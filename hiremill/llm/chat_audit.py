"""Round-trip audit: parse formatted examples back into conversations to verify that no content was lost or added."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremill.llm.chat import ChatTemplate

# Equivalent audit in DuckDB SQL, over a ``conversations`` table. The default template's delimiters add
# 15 characters per turn, and each escape adds four more.
CONVERSATION_DIGESTS_SQL = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
    WHERE conv_id IS NOT NULL
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, text) AS place,
           15 + length(role || text) + 4 * len(regexp_extract_all(
               role || ' ' || text, '&#|</?s>|<\|text\|>|\[/?INST\]|<\|endoftext\|>')) AS width
    FROM turns
),
measured AS (
    SELECT *, sum(width) OVER (PARTITION BY conv_id ORDER BY place) AS reach,
           place = max(place) OVER (PARTITION BY conv_id) AS is_last, if(role = 'assistant', text, '') AS loss
    FROM placed
)
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY place)) AS turns_sha256,
       sum(length(loss))::BIGINT AS loss_chars, sha256(string_agg(loss, '' ORDER BY place)) AS loss_sha256,
       (sum(reach) FILTER (role = 'assistant' OR is_last))::BIGINT AS formatted_chars
FROM measured GROUP BY conv_id
"""


def audit_examples(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation checksums of ``expand_replies`` output, using only formatted text and loss masks.

    ``n_turns`` and ``turns_sha256`` (over role, newline, text, newline for each turn) are derived by parsing
    the last example. ``loss_chars`` and ``loss_sha256`` cover the unescaped text of all loss masks in order,
    and ``formatted_chars`` is the total length of all examples. Single-part conversations are hashed before
    the final aggregation. SHA-256 digests cannot be merged, so the plain text of a multi-part conversation
    is collected into a single row.

    A conversation with no replies gets the digest of the empty string as its ``loss_sha256``. Other columns
    are ignored, and empty input produces no rows.
    """
    turns = F.when(
        F.col("example") == F.col("n_examples") - 1, template.parse(F.col("formatted"))
    )
    loss_text = template.unescape(
        F.substr("formatted", F.col("loss_start") + 1, "loss_length")
    )
    parsed_df = examples_df.withColumns({"turns": turns, "loss": loss_text})
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parts_df = parsed_df.groupBy("conv_id", "part", "n_parts").agg(
        F.sum(F.array_size("turns")).alias("n_turns"),
        _concat_ordered(F.array_join(serialized_turns, ""), "example").alias("turns"),
        F.sum(F.length("loss")).alias("loss_chars"),
        _concat_ordered(F.col("loss"), "example").alias("loss"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )

    def hash_if(condition: Column, text: Column) -> Column:
        return F.when(condition, F.sha2(text, 256)).otherwise(text)

    is_single_part = F.col("n_parts") == 1
    prehashed_df = parts_df.withColumns(
        {name: hash_if(is_single_part, F.col(name)) for name in ("turns", "loss")}
    )
    conversations_df = prehashed_df.groupBy("conv_id", "n_parts").agg(
        F.sum("n_turns").alias("n_turns"),
        hash_if(~is_single_part, _concat_ordered(F.col("turns"), "part")).alias(
            "turns_sha256"
        ),
        F.zeroifnull(F.sum("loss_chars")).alias("loss_chars"),
        hash_if(~is_single_part, _concat_ordered(F.col("loss"), "part")).alias(
            "loss_sha256"
        ),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
    return conversations_df.drop("n_parts")


def _concat_ordered(text: Column, order_column: str) -> Column:
    """Return an aggregate that concatenates a group's non-null texts, sorted by ``order_column``."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_column, text.alias("text"))))[
            "text"
        ],
        "",
    )
