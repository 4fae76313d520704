"""Order documents: enriched lines, packing, history and courier views.

Every view starts from one enrichment of ``order_lines`` with the variant,
stock item, product and the product's shop (inner joins: a line missing any
of them drops).  Child lists are aggregated per order *before* joining to
orders, so no order row is multiplied by its lines.  Lists per order are
bounded by the size of one order request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialcart.operators.ordering import (bucketed_row_number, epoch_day_desc_nulls_last,
                                           id_range_desc, time_desc_nulls_first_bucket)

LINE_ITEM = ("struct<line_id: bigint, item_id: bigint, size: string, quantity: int, "
             "s_price: double, d_price: double>")


def enriched_lines(order_lines: DataFrame, variants: DataFrame, items: DataFrame,
                   products: DataFrame, shops: DataFrame) -> DataFrame:
    """Order lines with shop (from the product), product, size and current prices."""
    v = variants.select(F.col("id").alias("variant_id"), "product_id", "s_price", "d_price")
    i = items.select(F.col("id").alias("item_id"), "size")
    p = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                        "company_id")
    s = shops.select(F.col("id").alias("company_id"), F.col("name").alias("shop_name"))
    return (order_lines.select(F.col("id").alias("line_id"), "trynbuy_id", "variant_id", "item_id",
                               "quantity", "status", "line_type")
            .join(v, "variant_id").join(i, "item_id").join(p, "product_id").join(s, "company_id"))


def order_cart_lines(lines: DataFrame) -> DataFrame:
    """Cart lines; an unknown status shows as ``PENDING``."""
    return (lines.filter(F.col("line_type") == "cart")
            .select("line_id", "trynbuy_id", "company_id", "shop_name", "product_name", "variant_id",
                    "item_id", "size", "quantity", "s_price", "d_price",
                    F.coalesce("status", F.lit("PENDING")).alias("status")))


def order_returned_lines(lines: DataFrame) -> DataFrame:
    """Returned lines, without status."""
    return (lines.filter(F.col("line_type") == "returned")
            .select("line_id", "trynbuy_id", "company_id", "shop_name", "product_name", "variant_id",
                    "item_id", "size", "quantity", "s_price", "d_price"))


def _sorted_ids(cond) -> F.Column:
    return F.array_sort(F.collect_list(F.when(cond, F.col("line_id"))))


def order_lines_by_shop(lines: DataFrame) -> DataFrame:
    """Per order and shop, the sorted cart and returned line ids."""
    return lines.groupBy("trynbuy_id", "company_id").agg(
        _sorted_ids(F.col("line_type") == "cart").alias("cart_line_ids"),
        _sorted_ids(F.col("line_type") == "returned").alias("returned_line_ids"))


def order_pickup_points(order_lines: DataFrame, variants: DataFrame, shops: DataFrame,
                        addresses: DataFrame) -> DataFrame:
    """The distinct shops of each order's lines with the shop's address.

    The shop is the variant's shop; address fields are null when the shop
    has none.
    """
    v = variants.select(F.col("id").alias("variant_id"), "company_id")
    s = shops.select(F.col("id").alias("company_id"), F.col("name").alias("shop_name"))
    a = (addresses.filter(F.col("company_id").isNotNull())
         .select("company_id", F.col("id").alias("address_id"), "lat", "lng"))
    pairs = order_lines.select("trynbuy_id", "variant_id").join(v, "variant_id") \
        .select("trynbuy_id", "company_id").distinct()
    return (pairs.join(s, "company_id").join(a, "company_id", "left")
            .select("trynbuy_id", "company_id", "shop_name", "address_id", "lat", "lng"))


def order_headers(orders: DataFrame) -> DataFrame:
    """Header of every shopper's order; unknown waiting fee and time show as 0."""
    return (orders.filter(F.col("client_id").isNotNull())
            .select(F.col("id").alias("trynbuy_id"), "client_id", "order_number", "created_at",
                    "checkout_method", "subtotal", "total_discount", "shipping", "delivery_type",
                    "delivery_time", "order_status", "packing_status",
                    F.coalesce("waiting_fee", F.lit(0.0)).alias("waiting_fee"),
                    F.coalesce("waiting_time", F.lit(0.0)).alias("waiting_time")))


def _empty(col: str, dtype: str) -> F.Column:
    return F.coalesce(F.col(col), F.array().cast(dtype)).alias(col)


def order_history(orders: DataFrame, lines: DataFrame, pickups: DataFrame) -> DataFrame:
    """Each shopper's orders, newest first, with shops and line ids as lists.

    The per-shopper rank is bucketed by creation day, so a shopper with a
    large share of all orders is not ranked in one task.
    """
    o = orders.filter(F.col("client_id").isNotNull()).select(
        "client_id", F.col("id").alias("trynbuy_id"), "created_at", "order_status")
    ranked = bucketed_row_number(o, ["client_id"], [F.col("created_at").desc(), F.col("trynbuy_id").asc()],
                                 epoch_day_desc_nulls_last(F.col("created_at")))
    shops = pickups.groupBy("trynbuy_id").agg(F.array_sort(F.collect_list("company_id")).alias("shops"))
    ids = lines.groupBy("trynbuy_id").agg(
        _sorted_ids(F.col("line_type") == "cart").alias("cart_line_ids"),
        _sorted_ids(F.col("line_type") == "returned").alias("returned_line_ids"))
    return (ranked.join(shops, "trynbuy_id", "left").join(ids, "trynbuy_id", "left")
            .select("client_id", "trynbuy_id", "created_at", "order_status", "rank",
                    _empty("shops", "array<bigint>"), _empty("cart_line_ids", "array<bigint>"),
                    _empty("returned_line_ids", "array<bigint>")))


def packing_view(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Header, cart lines grouped by shop, and a flat list of returned lines."""
    headers = order_headers(orders).select("trynbuy_id", "client_id", "order_status", "waiting_fee",
                                           "waiting_time")
    per_shop = (lines.filter(F.col("line_type") == "cart")
                .groupBy("trynbuy_id", "company_id", "shop_name")
                .agg(F.array_sort(F.collect_list("line_id")).alias("line_ids")))
    shops = per_shop.groupBy("trynbuy_id").agg(F.array_sort(F.collect_list(
        F.struct("company_id", "shop_name", "line_ids"))).alias("shops"))
    returned = (lines.filter(F.col("line_type") == "returned").groupBy("trynbuy_id")
                .agg(F.array_sort(F.collect_list("line_id")).alias("returned_line_ids")))
    return (headers.join(shops, "trynbuy_id", "left").join(returned, "trynbuy_id", "left")
            .select("trynbuy_id", "client_id", "order_status", "waiting_fee", "waiting_time",
                    _empty("shops", "array<struct<company_id: bigint, shop_name: string, line_ids: array<bigint>>>"),
                    _empty("returned_line_ids", "array<bigint>")))


def delivery_order_details(orders: DataFrame, earnings: DataFrame, addresses: DataFrame,
                           couriers: DataFrame, shoppers: DataFrame, lines: DataFrame,
                           pickups: DataFrame) -> DataFrame:
    """The courier's document for every order.

    Earnings keep their raw texts; unmatched earnings, drop address, courier
    or shopper give nulls; the pickup, cart and returned lists are null (not
    empty) when they would have no element.
    """
    e = earnings.select("trynbuy_id", F.col("deliverFees").alias("earn_delivery_fees"),
                        F.col("waitingFees").alias("earn_waiting_fees"),
                        F.col("tips").alias("earn_tips"), F.col("surge").alias("earn_surge"))
    drop = addresses.select(F.col("id").alias("location_id"), F.col("lat").alias("drop_lat"),
                            F.col("lng").alias("drop_lng"), F.col("formatted_address").alias("drop_address"))
    courier = couriers.select(F.col("id").alias("delivery_partner_id"), F.col("name").alias("courier_name"))
    client = shoppers.select(F.col("id").alias("client_id"), F.col("name").alias("client_name"),
                             F.col("phone").alias("client_phone"))
    pick = pickups.groupBy("trynbuy_id").agg(F.array_sort(F.collect_list(F.struct(
        "company_id", "shop_name", "address_id", "lat", "lng"))).alias("pickups"))
    item = F.struct("line_id", "item_id", "size", "quantity", "s_price", "d_price")
    line_lists = lines.groupBy("trynbuy_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("line_type") == "cart", item))).alias("cart_items"),
        F.array_sort(F.collect_list(F.when(F.col("line_type") == "returned", item))).alias("returned_items"))

    def null_if_empty(c):
        return F.when(F.size(c) > 0, F.col(c)).alias(c)

    o = orders.select(F.col("id").alias("trynbuy_id"), "order_number", "order_status", "created_at",
                      "delivery_time", "delivery_partner_id", "client_id", "location_id")
    return (o.join(e, "trynbuy_id", "left").join(drop, "location_id", "left")
            .join(courier, "delivery_partner_id", "left").join(client, "client_id", "left")
            .join(pick, "trynbuy_id", "left").join(line_lists, "trynbuy_id", "left")
            .select("trynbuy_id", "order_number", "order_status", "created_at", "delivery_time",
                    "delivery_partner_id", "courier_name", "client_name", "client_phone",
                    "drop_lat", "drop_lng", "drop_address", "earn_delivery_fees", "earn_waiting_fees",
                    "earn_tips", "earn_surge", null_if_empty("pickups"), null_if_empty("cart_items"),
                    null_if_empty("returned_items")))


def delivery_order_list(orders: DataFrame) -> DataFrame:
    """Each courier's assigned orders, newest created first (bucketed rank)."""
    o = orders.filter(F.col("delivery_partner_id").isNotNull()).select(
        "delivery_partner_id", F.col("id").alias("trynbuy_id"), "created_at", "order_status")
    return bucketed_row_number(o, ["delivery_partner_id"],
                               [F.col("created_at").desc(), F.col("trynbuy_id").asc()],
                               epoch_day_desc_nulls_last(F.col("created_at")))


def orders_by_delivery_day(orders: DataFrame, partner_id: int | None = None,
                           day: str | None = None) -> DataFrame:
    """Orders of an optional courier on an optional day or exact time.

    A ``day`` containing ``:`` is an exact delivery time; otherwise the whole
    calendar day.  Ranked globally by delivery time, latest and undelivered
    first; the global rank is bucketed by minute (and id range for undelivered
    orders), so no single task sorts all orders.
    """
    o = orders
    if partner_id is not None:
        o = o.filter(F.col("delivery_partner_id") == F.lit(partner_id))
    if day is not None:
        if ":" in day:
            o = o.filter(F.col("delivery_time") == F.lit(day).cast("timestamp_ntz"))
        else:
            start = F.lit(day).cast("date").cast("timestamp_ntz")
            o = o.filter((F.col("delivery_time") >= start)
                         & (F.col("delivery_time") < start + F.expr("INTERVAL 1 DAY")))
    o = o.select(F.col("id").alias("trynbuy_id"), "delivery_partner_id", "delivery_time")
    return bucketed_row_number(o, [], [F.col("delivery_time").desc_nulls_first(), F.col("trynbuy_id").asc()],
                               time_desc_nulls_first_bucket(F.col("delivery_time"), F.col("trynbuy_id")))


def partner_last_order(orders: DataFrame) -> DataFrame:
    """Every courier's latest order by delivery time; undelivered counts as latest.

    A top-1 per courier is a partial aggregation of a sortable key, so a
    courier with a third of all orders costs one row per map task.
    """
    key = F.struct(F.col("delivery_time").isNotNull().alias("delivered"),
                   (-F.unix_micros(F.col("delivery_time").cast("timestamp"))).alias("newest"),
                   F.col("id").alias("trynbuy_id"))
    best = (orders.filter(F.col("delivery_partner_id").isNotNull())
            .groupBy("delivery_partner_id")
            .agg(F.min(F.struct(key.alias("k"), F.col("id").alias("trynbuy_id"), "delivery_time",
                                "order_status")).alias("b")))
    return best.select("delivery_partner_id", "b.trynbuy_id", "b.delivery_time", "b.order_status")
