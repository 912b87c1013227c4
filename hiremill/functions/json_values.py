"""Strictly typed access to JSON of uncertain shape, with built-in functions only.

``from_json`` reads any value as a string, but then ``"7"`` and ``7`` look alike and numbers lose
their spelling. So a document is first rewritten to *marked* JSON, in which the text of every value
tells its type:

    string "abc"  ->  "'abc"        number 1.50  ->  "1.50'"

Objects, arrays, ``true``, ``false`` and ``null`` stay as they are. Marking keeps valid documents
valid and malformed ones malformed.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StructType

from hiremill.frames import evaluate_once

_STRING_BODY_PATTERN = r'(?:[^"\\]+|\\.)*+'
_NUMBER_PATTERN = (
    r"(?=[-0-9])(?>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?!\s*:)"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(2**31 - 1),
}


def add_type_markers(json_text: Column | str) -> Column:
    return F.regexp_replace(
        json_text, f'"({_STRING_BODY_PATTERN})"|({_NUMBER_PATTERN})', '"$2\'$1"'
    )


def strip_type_markers(marked: Column | str) -> Column:
    """A marked object or array as ordinary JSON text, with its keys and numbers as they were written."""
    return F.regexp_replace(
        marked, f'(")\'({_STRING_BODY_PATTERN}")|"([^\']++)\'"', "$1$2$3"
    )


def _parse_strict(marked: Column, kind: str) -> Column:
    """Parse a document as ``kind``; null unless all of it is valid.

    ``from_json`` stops after the first value and keeps what it read before an error, so the
    document goes into an envelope, whose second key only comes second if nothing is wrong or left over.
    """
    envelope = F.concat(F.lit('{"document":'), marked, F.lit(',"complete":null}'))
    parsed = F.from_json(envelope, f"map<string, {kind}>", _STRICT_JSON_OPTIONS)
    return evaluate_once(
        parsed,
        lambda found: F.when(
            F.get(F.map_keys(found), 1) == "complete", found["document"]
        ),
    )


def is_single_json_value(marked: Column) -> Column:
    """Only a single valid value can stand both in an object and in an array. The parser merely skips over it."""
    envelopes = (
        F.format_string(f'{{"document":{place},"complete":true}}', marked)
        for place in ("%s", "[%s]")
    )
    in_object, in_array = (
        F.from_json(envelope, "complete boolean", _STRICT_JSON_OPTIONS)["complete"]
        for envelope in envelopes
    )
    return in_object & in_array


def _split_top_level(marked: Column) -> Column:
    """The items, or the keys and values, of a valid array or object, found by counting brackets; else null.

    This is the slow way, for what ``from_json`` cannot return as text: values over a thousand levels deep.
    Like that function, it gives compact JSON.
    """

    def advance(state: Column, token: Column) -> Column:
        depth = (
            state["depth"]
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        end = state["end"] + F.octet_length(token)
        separates = (F.least(state["depth"], depth) == 0) | (depth == 1) & token.isin(
            ",", ":"
        )
        cuts = F.when(separates, F.array_append(state["cuts"], end)).otherwise(
            state["cuts"]
        )
        return F.struct(depth.alias("depth"), end.alias("end"), cuts.alias("cuts"))

    def split(text: Column) -> Column:
        def between(left: Column, right: Column) -> Column:
            return F.substr(text.cast("binary"), left + 1, right - left - 1).cast(
                "string"
            )

        def parts(state: Column) -> Column:
            return F.array_compact(
                F.zip_with(F.array_prepend(state["cuts"], None), state["cuts"], between)
            )

        tokens = F.regexp_extract_all(
            text, F.lit(rf'"{_STRING_BODY_PATTERN}"|[^"\[\]{{}},:]+|.'), 0
        )
        start = F.expr(
            "named_struct('depth', 0, 'end', 0, 'cuts', CAST(array() AS array<int>))"
        )
        return F.aggregate(tokens, start, advance, parts)

    compact = F.regexp_replace(marked, rf'("{_STRING_BODY_PATTERN}")|[ \t\r\n]+', "$1")
    return F.when(is_single_json_value(marked), evaluate_once(compact, split))


def _parse_items(marked_array: Column) -> Column:
    return F.coalesce(
        _parse_strict(marked_array, "array<string>"), _split_top_level(marked_array)
    )


def parse_array_items(json_text: Column) -> Column:
    """The marked items of a document that is an array; null for any other text."""
    return F.when(
        json_text.rlike(r"\A\s*\["),
        evaluate_once(add_type_markers(json_text), _parse_items),
    )


def parse_wrapped_array_items(json_text: Column) -> Column:
    """The marked items of the first array directly inside a document that is an object, else null."""

    def first_array(marked: Column) -> Column:
        values = F.coalesce(
            F.map_values(_parse_strict(marked, "map<string, string>")),
            _split_top_level(marked),
        )
        return F.get(F.filter(values, lambda value: value.startswith("[")), 0)

    return F.when(
        json_text.rlike(r"\A\s*\{"),
        evaluate_once(
            evaluate_once(add_type_markers(json_text), first_array), _parse_items
        ),
    )


def is_object(marked: Column) -> Column:
    return marked.startswith("{")


def members(marked_object: Column, keys: Iterable[str]) -> Column:
    """A struct of the marked values under ``keys``, which are case-sensitive. Read it with ``member``."""
    return F.from_json(
        marked_object,
        ", ".join(f"`'{key}` string" for key in keys),
        _STRICT_JSON_OPTIONS,
    )


def get_member(parsed_members: Column, key: str, kind: str) -> Column:
    """The value under ``key`` if its JSON type fits ``kind``, else null. An ``object`` stays marked."""
    return _READERS[kind](parsed_members[f"'{key}"])


def get_typed_member(parsed_members: Column, key: str, kind: DataType) -> Column:
    """Like ``member``, but also for 32-bit integers and for structs, which are read from objects."""
    if isinstance(kind, StructType):
        inner = members(get_member(parsed_members, key, "object"), kind.names)
        fields = (
            get_typed_member(inner, field.name, field.dataType).alias(field.name)
            for field in kind
        )
        return F.when(inner.isNotNull(), F.struct(*fields))
    if isinstance(kind, IntegerType):
        return get_member(parsed_members, key, "bigint").try_cast(kind)
    return get_member(parsed_members, key, kind.simpleString())


def _read_string(marked: Column) -> Column:
    return F.when(marked.startswith("'"), F.substr(marked, F.lit(2)))


def _read_integer(marked: Column) -> Column:
    return F.when(
        marked.rlike(r"\A-?[0-9]+'\z"),
        F.substring_index(marked, "'", 1).try_cast("bigint"),
    )


def _read_boolean(marked: Column) -> Column:
    return F.when(marked.isin("true", "false"), marked == "true")


def _read_string_array(marked: Column) -> Column:
    return F.when(
        marked.startswith("["),
        F.transform(
            F.from_json(marked, "array<string>", _STRICT_JSON_OPTIONS), _read_string
        ),
    )


def _read_object(marked: Column) -> Column:
    return F.when(is_object(marked), marked)


_READERS = {
    "string": _read_string,
    "bigint": _read_integer,
    "boolean": _read_boolean,
    "array<string>": _read_string_array,
    "object": _read_object,
}
