"""Decode the HTML entities and JSON escapes left by extraction, each in a single left-to-right pass."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiremill.frames import evaluate_once

# Supported named HTML entities and single-character JSON escapes.
HTML_ENTITIES = {
    "&amp;": "&",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&apos;": "'",
    "&nbsp;": "\xa0",
}
JSON_ESCAPES = {
    r"\"": '"',
    r"\\": "\\",
    r"\/": "/",
    r"\b": "\b",
    r"\f": "\f",
    r"\n": "\n",
    r"\r": "\r",
    r"\t": "\t",
}

_HTML_TOKEN_PATTERN = r"[^&]+|&(?:[a-z]{2,4}|#0*[0-9]{1,7}|#[xX]0*\p{XDigit}{1,6});|&"
_SURROGATE_PAIR_PATTERN = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_JSON_TOKEN_PATTERN = (
    rf"(?s)[^\\]+|{_SURROGATE_PAIR_PATTERN}|\\u(?![dD][89a-fA-F])\p{{XDigit}}{{4}}|\\.?"
)


def decode_html_entities(text: Column | str) -> Column:
    """Decode ``HTML_ENTITIES`` and numeric entities, except for zero, surrogate and out-of-range code points."""

    def decode_token(token: Column) -> Column:
        digits = F.btrim(token, F.lit("&#xX;"))
        hex_value = F.conv(digits, 16, 10).cast("int")
        code_point = F.when(F.lower(token).startswith("&#x"), hex_value).otherwise(
            digits.try_cast("int")
        )
        decoded_char = F.when(
            token.startswith("&#"), evaluate_once(code_point, _code_point_to_char)
        )
        return F.coalesce(decoded_char, _map_lookup(HTML_ENTITIES, token), token)

    return F.array_join(
        F.transform(
            F.regexp_extract_all(text, F.lit(_HTML_TOKEN_PATTERN), 0), decode_token
        ),
        "",
    )


def decode_json_escapes(text: Column) -> Column:
    """Decode JSON escapes, returning a struct of the decoded ``text`` and an ``is_cut`` truncation flag.

    ``is_cut`` marks a dangling final backslash, which is dropped. Invalid escapes and lone surrogates are left as is.
    """

    def decode_token(token: Column) -> Column:
        utf16_char = F.decode(F.unhex(F.replace(token, F.lit(r"\u"))), "UTF-16BE")
        decoded_char = F.when(token.startswith(r"\u") & (token != r"\u"), utf16_char)
        return F.coalesce(
            decoded_char, _map_lookup(JSON_ESCAPES | {"\\": ""}, token), token
        )

    def decode_tokens(tokens: Column) -> Column:
        decoded = F.array_join(F.transform(tokens, decode_token), "")
        return F.struct(
            decoded.alias("text"),
            F.try_element_at(tokens, F.lit(-1)).eqNullSafe("\\").alias("is_cut"),
        )

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(_JSON_TOKEN_PATTERN), 0), decode_tokens
    )


def _map_lookup(table: Mapping[str, str], key: Column) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(table)), F.lit(list(table.values()))), key
    )


def _code_point_to_char(code_point: Column) -> Column:
    # Prepend a byte order mark (BOM) so that a literal U+FEFF is not consumed as one.
    encoded = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code_point), 8, "0")))
    return F.when(
        code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF),
        F.decode(encoded, "UTF-32"),
    )
