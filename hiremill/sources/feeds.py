"""Parse company feeds: JSON arrays of companies, either top-level or wrapped in an object."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremill.functions import json_values
from hiremill.functions.json_leaves import leaves
from hiremill.functions.text import matches_fully
from hiremill.sources.encodings import decode_utf8_files

# Company fields read as typed columns: column name -> (feed key, data type).
COMPANY_FIELDS = {
    "id": ("id", "bigint"),
    "slug": ("slug", "string"),
    "name": ("name", "string"),
    "description": ("description", "string"),
    "long_description": ("long_description", "string"),
    "website": ("website", "string"),
    "batch": ("batch", "string"),
    "team_size": ("team_size", "bigint"),
    "is_hiring": ("isHiring", "boolean"),
    "tags": ("tags", "array<string>"),
}
ALL_FIELDS = tuple(COMPANY_FIELDS)

FEED_FILE_PATTERN = r"(?:result/)?all_hiring_companies_[0-9]{8}\.json"


def extract_feeds_from_files(files_df: DataFrame) -> DataFrame:
    """Return the JSON feed files saved in workspaces, using the schema of the ``company_feeds`` table."""
    feed_files_df = decode_utf8_files(
        files_df.filter(matches_fully("path", FEED_FILE_PATTERN))
    )
    return feed_files_df.selectExpr(
        "file_id AS feed_id",
        "workspace_id",
        "modified_at AS fetched_at",
        "text AS body",
    )


def _members(marked_company: Column, fields: Sequence[str]) -> Column:
    return json_values.members(
        marked_company, [COMPANY_FIELDS[name][0] for name in fields]
    )


def _get_field(members: Column, name: str) -> Column:
    return json_values.get_member(members, *COMPANY_FIELDS[name])


def scan_feeds(feeds_df: DataFrame, fields: Sequence[str] = ALL_FIELDS) -> DataFrame:
    """Explode each feed to one row per JSON object, passing through all feed columns except ``body``.

    ``ord`` is the object's array index. ``position`` is its index among the objects that have a slug
    (its position in the crawler's work list), or null if it has none. Both are computed within the
    feed's row to avoid a shuffle. ``record`` is the full object as JSON text. ``slug`` and the other
    ``fields`` are null when missing or of the wrong type.

    A feed with no companies produces a single row with the reason in ``problem``.
    """
    fields = list(dict.fromkeys([*fields, "slug"]))
    passthrough_columns = [column for column in feeds_df.columns if column != "body"]
    body, company = F.col("body"), F.col("company")

    def parse_company(item: Column, index: Column) -> Column:
        parsed = F.struct(
            index.alias("ord"),
            item.alias("marked"),
            _members(item, fields).alias("members"),
        )
        return F.when(json_values.is_object(item), parsed)

    def has_slug(parsed: Column) -> Column:
        return _get_field(parsed["members"], "slug").isNotNull()

    items = F.coalesce(
        json_values.parse_array_items(body), json_values.parse_wrapped_array_items(body)
    )
    error_reason = (
        F.when(F.col("no_body"), "no body")
        .when(F.isnull("listed"), "malformed or without a list")
        .when(F.size("listed") == 0, "no company in the list")
    )
    slugs_first = F.concat(
        F.filter("listed", has_slug),
        F.filter("listed", lambda parsed: ~has_slug(parsed)),
    )
    return (
        feeds_df.select(
            *passthrough_columns,
            body.isNull().alias("no_body"),
            F.array_compact(F.transform(items, parse_company)).alias("listed"),
        )
        # Evaluate in a separate projection before the explode, or every company row would carry a copy of the array.
        .withColumn("problem", error_reason)
        .select(
            *passthrough_columns,
            "problem",
            F.posexplode_outer(slugs_first).alias("position", "company"),
        )
        .select(
            *passthrough_columns,
            "problem",
            "company.ord",
            F.when(has_slug(company), F.col("position")).alias("position"),
            *(_get_field(company["members"], name).alias(name) for name in fields),
            json_values.strip_type_markers("company.marked").alias("record"),
        )
    )


def scan_feed_lines(lines_df: DataFrame) -> DataFrame:
    """Parse a JSON Lines feed, replacing each ``line`` with its ``state``, ``text`` and the typed fields.

    The state is ``malformed``, ``not_object``, ``no_slug`` or ``company``. Fields are populated only for objects.
    """
    passthrough_columns = [column for column in lines_df.columns if column != "line"]
    line = F.col("line").cast("string")
    marked_json = F.col("marked")
    members = F.col("members")
    parse_error = (
        F.when(
            ~json_values.is_single_json_value(marked_json).eqNullSafe(True)
            | marked_json.isNull(),
            "malformed",
        )
        .when(~marked_json.rlike(r"\A\s*\{"), "not_object")
        .alias("fault")
    )
    state = F.coalesce(
        "fault",
        F.when(_get_field(members, "slug").isNull(), "no_slug").otherwise("company"),
    )
    text = F.regexp_replace(F.make_valid_utf8(line), r"\r\z", "")
    return (
        lines_df.select(
            *passthrough_columns,
            text.alias("text"),
            json_values.add_type_markers(F.try_validate_utf8(line)).alias("marked"),
        )
        .select("*", parse_error)
        .withColumn(
            "members", _members(F.when(F.isnull("fault"), marked_json), ALL_FIELDS)
        )
        .select(
            *passthrough_columns,
            state.alias("state"),
            "text",
            *(_get_field(members, name).alias(name) for name in ALL_FIELDS),
        )
    )


def filter_valid_companies(scanned_df: DataFrame) -> DataFrame:
    """Return only the company rows from ``scan_feeds`` output."""
    return scanned_df.filter("ord IS NOT NULL").drop("problem")


def unusable_feeds(scanned_df: DataFrame) -> DataFrame:
    """Return the feeds in which ``scan_feeds`` found no companies, with the reason."""
    return scanned_df.filter("ord IS NULL").select(
        "feed_id", "workspace_id", "fetched_at", "problem"
    )


def scan_companies(
    feeds_df: DataFrame, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Parse the companies of all feeds with ``scan_feeds``. Invalid feeds are skipped without failing the job."""
    return filter_valid_companies(scan_feeds(feeds_df, fields))


def with_company_fields(records_df: DataFrame) -> DataFrame:
    """Add the typed company fields parsed from ``record``, plus ``careers_url`` from its nested links."""
    members = json_values.members(
        json_values.add_type_markers("record"),
        [*(key for key, _ in COMPANY_FIELDS.values()), "links"],
    )
    members_col = F.col("_members")
    links = json_values.members(
        json_values.get_member(members_col, "links", "object"), ["careers"]
    )
    fields = {name: _get_field(members_col, name) for name in COMPANY_FIELDS}
    fields["careers_url"] = json_values.get_member(links, "careers", "string")
    return (
        records_df.withColumn("_members", members).withColumns(fields).drop("_members")
    )


def with_leaves(companies_df: DataFrame) -> DataFrame:
    """Add a ``leaves`` array containing the JSON leaf values of each company's ``record``."""
    return companies_df.withColumn("leaves", leaves("record"))


def drop_mistyped_leaves(companies_df: DataFrame) -> DataFrame:
    """Drop ``leaves`` of scanned companies whose typed field is null, such as a slug given as a number."""
    rejected_keys = F.array_compact(
        F.array(
            *(F.when(F.isnull(name), key) for name, (key, _) in COMPANY_FIELDS.items())
        )
    )
    valid_leaves = F.filter(
        "leaves", lambda leaf: ~F.array_contains(rejected_keys, leaf["column_name"])
    )
    return companies_df.withColumn("leaves", valid_leaves)


def flatten_records(companies_df: DataFrame) -> DataFrame:
    """Flatten each company's ``record`` to one row per leaf: ``column_name``, ``value_type``, ``value``."""
    return companies_df.select("*", F.inline(leaves("record"))).drop("record")
