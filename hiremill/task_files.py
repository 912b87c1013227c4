"""File access from Spark tasks through PyArrow file systems: local and mounted disks, HDFS, S3, GCS and Azure."""

from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

from hiremill.execution import register_pickle_by_value

register_pickle_by_value(__name__)

# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from ``storage.qualify_path`` to a PyArrow file system and the path within it."""
    scheme, _, remainder = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + remainder.lstrip("/")
    authority, _, path = remainder.removeprefix("//").partition("/")
    return fs.FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}://{authority}/{quote(path)}"
    )


def is_accessible_from_tasks(uri: str) -> bool:
    """Return whether PyArrow can access ``uri``. False if only Spark has the required connector or credentials."""
    try:
        file_system, path = resolve_filesystem(uri)
        file_system.get_file_info(path)
    except (OSError, pa.ArrowException):
        return False
    return True
