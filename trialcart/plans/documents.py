"""Order document jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialcart.operators import documents as ops
from trialcart.sources.tables import Tables


def lines(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops.enriched_lines(t.order_lines, t.variants, t.stock_items, t.products, t.shops)


def pickups(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops.order_pickup_points(t.order_lines, t.variants, t.shops, t.addresses)


def order_cart_lines(spark: SparkSession, root: str) -> DataFrame:
    return ops.order_cart_lines(lines(spark, root))


def order_returned_lines(spark: SparkSession, root: str) -> DataFrame:
    return ops.order_returned_lines(lines(spark, root))


def order_lines_by_shop(spark: SparkSession, root: str) -> DataFrame:
    return ops.order_lines_by_shop(lines(spark, root))


def order_pickup_points(spark: SparkSession, root: str) -> DataFrame:
    return pickups(spark, root)


def order_headers(spark: SparkSession, root: str) -> DataFrame:
    return ops.order_headers(Tables(spark, root).trynbuys)


def order_history(spark: SparkSession, root: str) -> DataFrame:
    return ops.order_history(Tables(spark, root).trynbuys, lines(spark, root), pickups(spark, root))


def packing_view(spark: SparkSession, root: str) -> DataFrame:
    return ops.packing_view(Tables(spark, root).trynbuys, lines(spark, root))


def delivery_order_details(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops.delivery_order_details(t.trynbuys, t.courier_earnings, t.addresses, t.couriers,
                                      t.shoppers, lines(spark, root), pickups(spark, root))


def delivery_order_list(spark: SparkSession, root: str) -> DataFrame:
    return ops.delivery_order_list(Tables(spark, root).trynbuys)


def orders_by_delivery_day(spark: SparkSession, root: str, partner_id: int | None = None,
                           day: str | None = None) -> DataFrame:
    return ops.orders_by_delivery_day(Tables(spark, root).trynbuys, partner_id, day)


def partner_last_order(spark: SparkSession, root: str) -> DataFrame:
    return ops.partner_last_order(Tables(spark, root).trynbuys)
