"""Clean raw order feeds into a Parquet star schema on Spark, keep it current and report on it."""

from orderlake.lake import Lake, RawInputs
from orderlake.session import build_session

__all__ = ["Lake", "RawInputs", "build_session"]
