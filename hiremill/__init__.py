"""Spark jobs that turn company feeds and captured job-board pages into job-posting tables."""

from hiremill.board import JobBoard
from hiremill.session import build_session

__all__ = ["JobBoard", "build_session"]
