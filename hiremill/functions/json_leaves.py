"""The leaves of a JSON object of any depth, which built-in functions cannot walk."""

import json
import re
from collections.abc import Iterable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hiremill.execution import register_pickle_by_value

register_pickle_by_value(__name__)

LEAF_FIELDS = ("column_name", "value_type", "value")

_ENCODER = json.JSONEncoder(ensure_ascii=False)
_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]+|\\.)*+"|[][{},:]|[^][{},:"\s]+')
_LONE_SURROGATE_PATTERN = re.compile(
    r"\\u[dD](?i:[89ab]..(?!\\ud[c-f])|(?<![^\\]\\ud[89ab]..\\ud)[c-f])"
)
_JSON_LITERALS = {
    "true": ("boolean", "true"),
    "false": ("boolean", "false"),
    "null": ("null", None),
}


def _decode_string_token(token: str) -> str:
    """An escape may name half a surrogate pair, which UTF-8 cannot hold."""
    return (
        json.loads(token).encode(errors="replace").decode()
        if "\\" in token
        else token[1:-1]
    )


def _consume_array_tokens(tokens: Iterator[str]) -> Iterator[str]:
    depth = 1
    while depth:
        token = next(tokens)
        depth += (token == "[") - (token == "]")
        yield _ENCODER.encode(_decode_string_token(token)) if "\\" in token else token


def _parse_typed_value(token: str, tokens: Iterator[str]) -> tuple[str, str | None]:
    if token == "[":
        return "array", "[" + "".join(_consume_array_tokens(tokens))
    return (
        ("string", _decode_string_token(token))
        if token[0] == '"'
        else _JSON_LITERALS.get(token, ("number", token))
    )


def _scan_leaves(text: str) -> list[tuple]:
    """One pass over a valid object. ``path`` has a key for each open object, ``None`` while it is awaited."""
    found = {}
    path = []
    tokens = iter(_TOKEN_PATTERN.findall(text))
    for token in tokens:
        if token == "{":
            path.append(None)
        elif token == "}":
            path.pop()
        elif token == ",":
            path[-1] = None
        elif path[-1] is None:
            path[-1] = _decode_string_token(token)
        elif token != ":":
            name = ".".join(path)
            found[name] = (name, *_parse_typed_value(token, tokens))
    return list(found.values())


def _to_compact_json(value: object) -> str:
    kind = type(value)
    if kind is list:
        return "[" + ",".join(map(_to_compact_json, value)) + "]"
    if kind is tuple:
        return (
            "{"
            + ",".join(":".join(map(_to_compact_json, member)) for member in value)
            + "}"
        )
    return value.decode() if kind is bytes else _ENCODER.encode(value)


def _collect_leaves(
    members: tuple, prefix: str, found: dict[str, tuple]
) -> dict[str, tuple]:
    """Add the leaves of a decoded object, in which objects are tuples of pairs and numbers are bytes."""
    for key, value in members:
        name, kind = prefix + key, type(value)
        if kind is str:
            found[name] = (name, "string", value)
        elif kind is bytes:
            found[name] = (name, "number", value.decode())
        elif kind is list:
            found[name] = (name, "array", _to_compact_json(value))
        elif kind is tuple:
            _collect_leaves(value, f"{name}.", found)
        else:
            found[name] = (
                name,
                *_JSON_LITERALS[
                    "null" if value is None else "true" if value else "false"
                ],
            )
    return found


def _extract_leaves_batch(texts: Iterable[str | None]) -> list[list[tuple]]:
    """The built-in decoder is faster than ``_leaves_of``, which takes very deep or badly escaped objects."""
    as_written = dict.fromkeys(
        ["parse_int", "parse_float", "parse_constant"], str.encode
    )
    decoder = json.JSONDecoder(object_pairs_hook=tuple, **as_written)

    def flatten(text: str) -> list[tuple]:
        if not _LONE_SURROGATE_PATTERN.search(text):
            with suppress(RecursionError, ValueError):
                return list(_collect_leaves(decoder.decode(text), "", {}).values())
        return _scan_leaves(text)

    return [flatten(text or "{}") for text in texts]


def leaves(json_object: Column | str) -> Column:
    """Every value but an object, reached through objects only, as an array of ``LEAF_FIELDS``.

    Names are the keys joined with dots; of two leaves with one name the later wins. Numbers stay as
    written and arrays stay whole, as compact JSON.
    """

    @F.arrow_udf(
        f"array<struct<{', '.join(f'{name}: string' for name in LEAF_FIELDS)}>>"
    )
    def flatten_objects(objects: pa.Array) -> pa.Array:
        leaf = pa.struct([(name, pa.string()) for name in LEAF_FIELDS])
        return pa.array(_extract_leaves_batch(objects.to_pylist()), pa.list_(leaf))

    return flatten_objects(json_object)
