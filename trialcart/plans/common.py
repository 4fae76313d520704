"""Shared loading steps for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialcart.sources.requests import ingest_requests, read_request_log, distinct_requests

# Reference time and period for the period reports when none is given.
DEFAULT_AS_OF = "2026-06-17 12:00:00"
DEFAULT_PERIOD = "month"
# Key that payment signatures are checked with when none is given.
DEFAULT_PAYMENT_SECRET = "test-key"


def _log(spark: SparkSession, root: str, paths: tuple[str, ...]) -> DataFrame:
    log = read_request_log(spark, root)
    # Copies of a request are identical, so keeping only the routes a job
    # reads before de-duplicating gives the same rows and shuffles far less;
    # the route filter also reaches the Parquet scan.
    return log.filter(F.col("path").isin(*paths)) if paths else log


def validated_requests(spark: SparkSession, root: str, *paths: str) -> DataFrame:
    """The request log (optionally only ``paths``), one row per request, validated."""
    return ingest_requests(_log(spark, root, paths))


def unique_requests(spark: SparkSession, root: str, *paths: str) -> DataFrame:
    """The request log (optionally only ``paths``), one row per request."""
    return distinct_requests(_log(spark, root, paths))
