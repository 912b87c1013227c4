"""URL allow/block filtering, using an inverted index to evaluate only a few candidate rules per URL.

Each rule is indexed by a single token: of the alphanumeric tokens that a matching URL must contain,
the one that occurs in the fewest URLs. A URL's tokens are used to look up its candidate rules, and
only those rules' regular expressions are evaluated. Only built-in Spark functions are used.

If the measured index size is small enough, the index is sent to every task as a hash table, which
avoids shuffling the pages. A larger index is joined to the tokens of the distinct (host, path) pairs.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hiremill.execution import materialize_as_table
from hiremill.frames import column_named, evaluate_once
from hiremill.llm.inputs import nest_columns, sanitize_text, unnest_columns
from hiremill.operators.keyed import join_skewed

ALLOW, BLOCK = "allow", "block"
MAX_BROADCAST_BYTES = 4 << 20

_ADDRESS_COLUMNS = ["host", "path"]
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Skip tokens adjacent to a wildcard, since they may be only a substring of the URL's token.
_WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
# Added to every URL's tokens; serves as the index key for rules with no other token.
_CATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    url_column: str = "url",
) -> DataFrame:
    """Add or replace each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has a ``pattern`` and a ``verdict`` (allow or block). A pattern is a host followed by a path
    prefix, e.g. ``example.org/es/``. It matches that host and its subdomains, or any host if it starts
    with ``/``. ``*`` matches any text within the host or path, and a trailing ``$`` anchors the end of
    the path. The longest pattern takes precedence; ties go to block rules, then to the first pattern in
    alphabetical order. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path extends from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Long
    URLs are not truncated. All rows (including duplicates) and other columns are preserved, and empty
    input gives empty output. Rules are deduplicated; a missing pattern or unknown verdict raises an error.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    host, path = split_url(sanitize_text(url_column))
    parsed = nest_columns(pages, host=host, path=path)
    index = index_rules(rules, parsed.select(_ADDRESS_COLUMNS))
    n_rules, n_bytes = index.select(
        F.count("*"), F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    if (n_bytes or 0) <= max_broadcast_bytes:
        with_best_rule = parsed.withColumn(
            "best", _find_best_rule_by_lookup(index, n_slots=2 * n_rules + 1)
        )
    else:
        with_best_rule = join_skewed(
            parsed,
            _find_best_rule_by_join(index, parsed.select(_ADDRESS_COLUMNS).distinct()),
            _ADDRESS_COLUMNS,
        )
    verdict_columns = {
        "rule": F.col("best.pattern"),
        "verdict": F.coalesce("best.verdict", F.lit(default)),
    }
    return unnest_columns(
        with_best_rule,
        {name: F.col(name) for name in _ADDRESS_COLUMNS} | verdict_columns,
    )


def drop_blocked(
    pages: DataFrame, rules: DataFrame, *, default: str = ALLOW, url_column: str = "url"
) -> DataFrame:
    """Return the rows allowed by ``apply_url_rules``, with their original columns unchanged."""
    with_verdict = apply_url_rules(
        nest_columns(pages, url=column_named(url_column)), rules, default=default
    )
    return with_verdict.filter(F.col("verdict") == ALLOW).select("row.*")


def split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into its lowercased host and its path."""
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return _ascii_lower(host), path


def index_rules(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Index each distinct ``rule`` by its least frequent ``token`` in ``addresses`` and materialize the result as a table."""
    is_valid = (F.col("pattern") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    if invalid_rule := rules.filter(~is_valid.eqNullSafe(True)).first():
        raise ValueError(
            f"a rule needs a pattern and the verdict {ALLOW} or {BLOCK}: {invalid_rule}"
        )
    rule_tokens = _compile_rules(rules).select(
        "rule", F.explode("tokens").alias("token")
    )
    url_tokens = addresses.select(
        F.explode(_extract_url_tokens(_TOKEN_PATTERN)).alias("token")
    )
    token_counts = (
        join_skewed(
            url_tokens, rule_tokens.select("token").distinct(), ["token"], "left_semi"
        )
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(F.zeroifnull("count"), -F.length("token"), "token")
    index = (
        join_skewed(rule_tokens, token_counts, ["token"])
        .groupBy("rule")
        .agg(F.min_by("token", sort_key).alias("token"))
    )
    return materialize_as_table(index)


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each rule to a ``rule`` struct (highest precedence sorts first) and the ``tokens`` a match requires."""
    pattern, verdict, host, path = map(F.col, ("pattern", "verdict", *_ADDRESS_COLUMNS))
    raw_host, raw_path = (
        F.regexp_extract(pattern, "(?s)([^/]*)(.*)", group) for group in (1, 2)
    )
    path_without_anchor = F.left(raw_path, F.length(raw_path) - 1)
    globs = {
        "host": F.when(raw_host == "", "*").otherwise(_ascii_lower(raw_host)),
        "path": F.when(raw_path.endswith("$"), path_without_anchor).otherwise(
            F.concat(raw_path, F.lit("*"))
        ),
    }
    regex = F.format_string(
        r"(?s)\A(?:[^/]*\.)?%s(?![^/])%s\z",
        _glob_to_regex(host, "[^/]"),
        _glob_to_regex(path, "."),
    )
    precedence = (-2 * F.length(pattern) - (verdict == BLOCK).cast("int")).alias(
        "precedence"
    )
    rule = F.struct(precedence, pattern, verdict, regex.alias("regex"))
    return rules.withColumns(globs).select(
        rule.alias("rule"), _extract_url_tokens(_WHOLE_TOKEN_PATTERN).alias("tokens")
    )


def _glob_to_regex(glob: Column, char_class: str) -> Column:
    """Convert a glob to a regex. Between wildcards the first match suffices, so atomic groups prevent backtracking."""

    def join_literals(literals: Column) -> Column:
        def to_regex_segment(literal: Column, index: Column) -> Column:
            last_segment = F.concat(F.lit(f"{char_class}*"), literal)
            inner_segment = F.concat(F.lit(f"(?>{char_class}*?"), literal, F.lit(")"))
            return (
                F.when(index == 0, literal)
                .when(index == F.size(literals) - 1, last_segment)
                .otherwise(inner_segment)
            )

        return F.array_join(F.transform(literals, to_regex_segment), "")

    return evaluate_once(
        F.split(F.regexp_replace(glob, r"[\p{Punct}&&[^*]]", r"\\$0"), r"\*"),
        join_literals,
    )


def _extract_url_tokens(token_pattern: str) -> Column:
    """Return the distinct ``host`` tokens, the slash-prefixed ``path`` tokens and the catch-all token."""
    host_tokens, path_tokens = (
        F.regexp_extract_all(column, F.lit(token_pattern), 0)
        for column in _ADDRESS_COLUMNS
    )
    prefixed_path_tokens = F.transform(
        path_tokens, lambda token: F.concat(F.lit("/"), token)
    )
    return F.array_append(
        F.array_union(host_tokens, prefixed_path_tokens), _CATCH_ALL_TOKEN
    )


def _matches_rule(rule: Column) -> Column:
    return F.regexp_like(F.concat(*_ADDRESS_COLUMNS), rule["regex"])


def _find_best_rule_by_lookup(index: DataFrame, n_slots: int) -> Column:
    """Look up the best matching rule in an array of hash buckets, since Spark map lookups are linear scans."""

    def get_bucket_id(token: Column | str) -> Column:
        return F.pmod(F.hash(token), F.lit(n_slots))

    def get_candidate_rules(token: Column) -> Column:
        return F.filter(
            hash_table[get_bucket_id(token)], lambda entry: entry["token"] == token
        )["rule"]

    non_empty_buckets = index.groupBy(get_bucket_id("token").alias("id")).agg(
        F.collect_list(F.struct("token", "rule")).alias("entries")
    )
    buckets = index.sparkSession.range(n_slots).join(non_empty_buckets, "id", "left")
    sorted_buckets = F.sort_array(
        F.collect_list(
            F.struct("id", F.coalesce("entries", F.array()).alias("entries"))
        )
    )
    (buckets_json,) = buckets.select(F.to_json(sorted_buckets["entries"])).first()
    hash_table = F.from_json(
        F.lit(buckets_json), ArrayType(non_empty_buckets.schema["entries"].dataType)
    )
    return F.array_min(
        F.filter(
            F.flatten(
                F.transform(_extract_url_tokens(_TOKEN_PATTERN), get_candidate_rules)
            ),
            _matches_rule,
        )
    )


def _find_best_rule_by_join(index: DataFrame, addresses: DataFrame) -> DataFrame:
    candidates = join_skewed(
        addresses.withColumn("token", F.explode(_extract_url_tokens(_TOKEN_PATTERN))),
        index,
        ["token"],
        "inner",
    )
    return (
        candidates.filter(_matches_rule(F.col("rule")))
        .groupBy(_ADDRESS_COLUMNS)
        .agg(F.min("rule").alias("best"))
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
