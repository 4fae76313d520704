"""Courier earnings jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialcart.operators import earnings as ops
from trialcart.plans.common import DEFAULT_AS_OF, DEFAULT_PERIOD, unique_requests
from trialcart.sources import feeds
from trialcart.sources.requests import EARNINGS_ROUTE, PERIODS
from trialcart.sources.tables import Tables


def orders_in_period(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD,
                     as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return ops.orders_in_period(Tables(spark, root).trynbuys, period, as_of)


def courier_earnings_summary(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD,
                             as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return ops.earnings_summary(t.couriers, t.trynbuys, t.courier_earnings, period, as_of)


def courier_earnings_details(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD,
                             as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return ops.earnings_details(t.trynbuys, t.courier_earnings, period, as_of)


def earnings_request_split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Earnings requests split into answerable ones and rejects with reason."""
    reqs = feeds.earnings_requests(unique_requests(spark, root, EARNINGS_ROUTE))
    reason = (F.when(F.col("partner_id").isNull(), F.lit("missing_partner"))
              .when(~F.coalesce(F.col("period").isin(*PERIODS), F.lit(False)),
                    F.lit("unknown_period")))
    tagged = reqs.withColumn("reason", reason).withColumn("as_of", F.col("received_at"))
    return tagged.filter(F.col("reason").isNull()), tagged.filter(F.col("reason").isNotNull())


def courier_earnings_requests(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    good, _ = earnings_request_split(spark, root)
    return ops.earnings_for_requests(good, t.trynbuys, t.courier_earnings)


def write_earnings_answers(spark: SparkSession, root: str, out_root: str) -> None:
    """Writes the answers to earnings requests and the rejected requests with reason."""
    t = Tables(spark, root)
    good, bad = earnings_request_split(spark, root)
    ops.earnings_for_requests(good, t.trynbuys, t.courier_earnings).write.parquet(f"{out_root}/answers")
    bad.select("request_id", "seq", "partner_id", "period", "reason").write.parquet(f"{out_root}/rejected")
