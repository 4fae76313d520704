"""Courier earnings by calendar period.

Money fields are stored as text; they are parsed once per earnings row,
unparsable values count as null and are reported in ``bad_values``.
Period filters are half-open ranges on ``delivery_time`` so they reach the
Parquet scan.  Aggregation is partial on the map side, so a courier with a
third of all orders costs no more shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialcart.functions.money import is_bad_money, parse_money
from trialcart.functions.periods import period_bounds, period_filter
from trialcart.operators.ordering import bucketed_row_number, time_desc_nulls_first_bucket

MONEY = {"deliverFees": "delivery_fees", "waitingFees": "waiting_fees", "tips": "tips",
         "surge": "surge"}
SUM_COLUMNS = ["delivery_fees", "waiting_fees", "tips", "surge", "distance", "waiting_time",
               "total"]


def parsed_earnings(earnings: DataFrame) -> DataFrame:
    """Earnings rows with money parsed to doubles and a bad-value count."""
    money = [parse_money(F.col(src)).alias(dst) for src, dst in MONEY.items()]
    bad = sum((is_bad_money(F.col(src)) for src in MONEY), F.lit(0))
    return earnings.select("trynbuy_id", *money, "distance", "waiting_time",
                           bad.alias("bad_values"))


def orders_in_period(orders: DataFrame, period: str, as_of: str) -> DataFrame:
    """Orders whose delivery falls in the named period (weeks from Monday).

    ``today`` also admits undelivered orders created that day; unknown
    period names select nothing.
    """
    return (orders.filter(period_filter(period, as_of))
            .select(F.col("id").alias("trynbuy_id"), "delivery_partner_id", "delivery_time",
                    "created_at"))


def _order_money(selected: DataFrame, earnings: DataFrame) -> DataFrame:
    e = parsed_earnings(earnings)
    joined = selected.join(e, "trynbuy_id", "left")
    return joined.withColumn("total", sum(F.coalesce(F.col(c), F.lit(0.0)) for c in MONEY.values()))


def _totals(df: DataFrame, key: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("deliveries")]
    aggs += [F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in SUM_COLUMNS]
    aggs += [F.coalesce(F.sum("bad_values"), F.lit(0)).cast("bigint").alias("bad_values")]
    return df.groupBy(key).agg(*aggs)


def earnings_summary(couriers: DataFrame, orders: DataFrame, earnings: DataFrame,
                     period: str, as_of: str) -> DataFrame:
    """Per courier totals for one period; couriers without orders get zeros.

    ``deliveries`` counts orders of any status, with or without an earnings
    row.  ``total`` is the sum of the four money fields.
    """
    selected = (orders_in_period(orders, period, as_of)
                .filter(F.col("delivery_partner_id").isNotNull())
                .select("trynbuy_id", F.col("delivery_partner_id").alias("partner_id")))
    totals = _totals(_order_money(selected, earnings), "partner_id")
    out = couriers.select(F.col("id").alias("partner_id")).join(totals, "partner_id", "left")
    return out.select("partner_id",
                      F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"),
                      *[F.coalesce(c, F.lit(0.0)).alias(c) for c in SUM_COLUMNS],
                      F.coalesce("bad_values", F.lit(0)).cast("bigint").alias("bad_values"))


def earnings_details(orders: DataFrame, earnings: DataFrame, period: str, as_of: str) -> DataFrame:
    """Per order money of every courier in one period beside the courier total.

    Money nulls show as 0; distance and waiting time stay as stored.  Rows
    are ranked per courier by delivery time, latest (and undelivered) first.
    """
    selected = (orders.filter(period_filter(period, as_of) & F.col("delivery_partner_id").isNotNull())
                .select(F.col("id").alias("trynbuy_id"), F.col("delivery_partner_id").alias("partner_id"),
                        "order_number", "order_status", "delivery_time"))
    money = _order_money(selected, earnings)
    for c in MONEY.values():
        money = money.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))
    totals = money.groupBy("partner_id").agg(F.sum("total").alias("courier_total"))
    ranked = bucketed_row_number(
        money.join(totals, "partner_id"), ["partner_id"],
        [F.col("delivery_time").desc_nulls_first(), F.col("trynbuy_id").asc()],
        time_desc_nulls_first_bucket(F.col("delivery_time"), F.col("trynbuy_id")))
    return (ranked
            .select("partner_id", "trynbuy_id", "order_number", "order_status", "delivery_time",
                    *MONEY.values(), "distance", "waiting_time", "total", "courier_total", "rank"))


def daily_earnings(orders: DataFrame, earnings: DataFrame) -> DataFrame:
    """Per courier and day rollup of orders and their parsed earnings.

    ``delivered`` rows are keyed by delivery date; rows for orders not yet
    delivered are keyed by creation date, since only the ``today`` period
    counts those.  Every calendar period is a whole number of days, so any
    request's totals are a sum over at most a year of these rows.
    """
    o = (orders.filter(F.col("delivery_partner_id").isNotNull())
         .select(F.col("id").alias("trynbuy_id"), F.col("delivery_partner_id").alias("partner_id"),
                 F.col("delivery_time").isNotNull().alias("delivered"),
                 F.to_date(F.coalesce("delivery_time", "created_at")).alias("day")))
    money = _order_money(o, earnings)
    aggs = [F.count(F.lit(1)).alias("deliveries")]
    aggs += [F.sum(c).alias(c) for c in SUM_COLUMNS]
    aggs += [F.sum("bad_values").alias("bad_values")]
    return money.groupBy("partner_id", "delivered", "day").agg(*aggs)


def earnings_for_requests(reqs: DataFrame, orders: DataFrame, earnings: DataFrame) -> DataFrame:
    """Answers every earnings request with its courier's period totals.

    ``reqs`` carries ``request_id, partner_id, period, as_of``.  Orders are
    first rolled up per courier and day, then each request picks the days
    of its period; a busy courier with many requests therefore costs days
    times requests, never orders times requests.
    """
    day = F.col("day").cast("timestamp_ntz")
    start, end = period_bounds(F.col("period"), F.col("as_of"))
    picked = (reqs.join(daily_earnings(orders, earnings), "partner_id")
              .filter(F.when(F.col("delivered"), (day >= start) & (day < end))
                      .otherwise((F.col("period") == "today") & (day >= start) & (day < end))))
    aggs = [F.sum("deliveries").alias("deliveries")]
    aggs += [F.sum(c).alias(c) for c in SUM_COLUMNS]
    aggs += [F.sum("bad_values").alias("bad_values")]
    totals = picked.groupBy("request_id").agg(*aggs)
    return (reqs.select("request_id", "partner_id", "period").join(totals, "request_id", "left")
            .select("request_id", "partner_id", "period",
                    F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"),
                    *[F.coalesce(c, F.lit(0.0)).alias(c) for c in SUM_COLUMNS],
                    F.coalesce("bad_values", F.lit(0)).cast("bigint").alias("bad_values")))
