"""Decoding saved files whose encoding nobody recorded."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremill.execution import register_pickle_by_value

register_pickle_by_value(__name__)

ENCODINGS = ("utf-8", "gbk", "latin-1")
BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def decode_files(files: DataFrame) -> DataFrame:
    """Replace ``content`` by ``text`` and its ``encoding``: the first of utf-8, gbk and latin-1 that fits.

    A leading UTF-8 byte order mark is dropped, and all remaining bytes are judged, so none is ever replaced.
    Only the bytes of files that are not UTF-8 leave the JVM.
    """
    content = _strip_byte_order_mark(F.col("content"))
    utf8 = F.col("utf8")
    gbk = F.col("gbk")
    encoding = (
        F.when(utf8.isNotNull(), "utf-8")
        .when(gbk.isNotNull(), "gbk")
        .otherwise("latin-1")
    )
    latin1 = decode_as(content, "latin-1")
    return (
        files.withColumn("utf8", _try_decode_utf8(content))
        .withColumn("gbk", _try_decode_gbk(F.when(utf8.isNull(), content)))
        .withColumns({"encoding": encoding, "text": F.coalesce(utf8, gbk, latin1)})
        .drop("content", "utf8", "gbk")
    )


def decode_utf8_files(files: DataFrame) -> DataFrame:
    """Replace ``content`` by ``text``, which is null for a file that is not valid UTF-8."""
    text = _try_decode_utf8(_strip_byte_order_mark(F.col("content")))
    return files.withColumn("text", text).drop("content")


def decode_as(content: Column, encoding: str) -> Column:
    """Bytes as text in one of ``ENCODINGS``; null if they are not valid in it."""
    if encoding == "latin-1":
        return F.decode(content, "ISO-8859-1")
    return (
        _try_decode_utf8(content) if encoding == "utf-8" else _try_decode_gbk(content)
    )


def has_byte_order_mark(content: Column) -> Column:
    return F.substring(content, 1, len(BYTE_ORDER_MARK)) == F.lit(BYTE_ORDER_MARK)


def _strip_byte_order_mark(content: Column) -> Column:
    return F.when(
        has_byte_order_mark(content), F.substr(content, F.lit(len(BYTE_ORDER_MARK) + 1))
    ).otherwise(content)


def _try_decode_utf8(content: Column) -> Column:
    """The bytes as text; null unless all of them are valid UTF-8."""
    return F.try_validate_utf8(content.cast("string"))


def _decode_gbk_bytes(content: bytes | None) -> str | None:
    try:
        return None if content is None else content.decode("gbk")
    except UnicodeDecodeError:
        return None


def _try_decode_gbk(content: Column) -> Column:
    """The bytes as text; null unless all of them are valid GBK, which ``decode`` does not offer."""

    @F.arrow_udf("string")
    def decode_gbk(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_decode_gbk_bytes(item) for item in contents.to_pylist()], pa.string()
        )

    return decode_gbk(content)
