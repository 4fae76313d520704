"""Outbox events addressed to socket rooms.

Rooms are ``company:<id>`` for a shop and ``client:<id>`` for a shopper.
These frames work on batch and streaming inputs alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def room(kind: str, id_col) -> F.Column:
    return F.concat(F.lit(f"{kind}:"), id_col.cast("string"))


def order_events(orders: DataFrame) -> DataFrame:
    """One ``checkout:success`` per new order and shop entry, to the shop's room.

    Each event names its own order (request and group position).
    """
    groups = orders.select("request_id", "client_id", F.col("o.deliveryType").alias("delivery_type"),
                           F.posexplode("o.groups").alias("group_pos", "g"))
    return (groups.select("request_id", "client_id", "delivery_type",
                          F.col("group_pos").cast("int").alias("group_pos"),
                          F.posexplode("g.companies").alias("company_pos", "c"))
            .select("request_id", "group_pos", F.col("company_pos").cast("int").alias("company_pos"),
                    room("company", F.col("c.companyId")).alias("room"),
                    F.lit("checkout:success").alias("event"), "client_id",
                    F.when(F.col("delivery_type") == "instant", F.lit("ORDER_RECEIVED"))
                    .otherwise(F.lit("ORDER_SCHEDULED")).alias("status")))


def bill_events(bills: DataFrame) -> DataFrame:
    """One empty ``bill:success`` per created bill, to the shop's room."""
    return bills.select("request_id", room("company", F.col("company_id")).alias("room"),
                        F.lit("bill:success").alias("event"), F.lit("").alias("payload"))


def room_members(room_log: DataFrame) -> DataFrame:
    """``(room, socket_id, joined_at, left_at)``: who was in which room and when.

    A connection stays in its rooms until it disconnects; ``left_at`` is null when
    it never did.  Joining a room twice counts once, and joins without an id are left out.
    """
    later = Window.partitionBy("socket_id").orderBy("received_at").rowsBetween(0, Window.unboundedFollowing)
    name = (F.when(F.col("action") == "joinCompany", room("company", F.col("company_id")))
            .when(F.col("action") == "joinClient", room("client", F.col("client_id"))))
    left = F.min(F.when(F.col("action") == "disconnect", F.col("received_at"))).over(later)
    return (room_log.withColumn("left_at", left).withColumn("room", name).filter(F.col("room").isNotNull())
            .groupBy("room", "socket_id", "left_at").agg(F.min("received_at").alias("joined_at")))


def route_events(events: DataFrame, members: DataFrame) -> DataFrame:
    """Fans each event out to every connection that was in its room at ``received_at``.

    Past visits meet only events of the weeks they lasted, so a busy room does not
    compare each event with everyone who ever joined.
    """
    week = lambda at: F.floor(F.unix_date(F.to_date(at)) / 7)
    past = (members.filter(F.col("left_at").isNotNull())
            .withColumn("week", F.explode(F.sequence(week("joined_at"), week("left_at")))))
    there = F.col("received_at") >= F.col("joined_at")
    met = (events.withColumn("week", week("received_at")).join(past, ["room", "week"])
           .filter(there & (F.col("received_at") < F.col("left_at"))).drop("week"))
    return (met.unionByName(events.join(members.filter(F.col("left_at").isNull()), "room").filter(there))
            .drop("joined_at", "left_at"))


def admin_push_targets(company_users: DataFrame, tokens: DataFrame) -> DataFrame:
    """Non-empty device tokens of each shop's non-deleted admin users (not de-duplicated)."""
    admins = company_users.filter((F.upper("role") == "ADMIN") & ~F.col("deleted").eqNullSafe(True))
    return (admins.join(tokens.filter(F.coalesce(F.col("token") != "", F.lit(False))), "user_id")
            .select("company_id", "user_id", "device_id", "token"))


def push_outbox(order_events_df: DataFrame, orders_numbered: DataFrame, targets: DataFrame) -> DataFrame:
    """``Order No <n>`` to every admin device of each ordering shop; none without devices."""
    shop = F.regexp_extract(F.col("room"), r"^company:(\d+)$", 1).cast("bigint")
    msgs = (order_events_df.withColumn("company_id", shop)
            .join(orders_numbered.select("request_id", "group_pos", "order_number"), ["request_id", "group_pos"]))
    return (msgs.join(targets, "company_id")
            .select("request_id", "group_pos", "company_id", "device_id", "token",
                    F.concat(F.lit("Order No "), F.col("order_number").cast("string")).alias("message")))


def order_update_feed(triggers: DataFrame, packing_views: DataFrame) -> DataFrame:
    """Sends an order's packing document to its shopper's room on every read.

    ``triggers`` carries ``request_id, trynbuy_id, client_id`` (reads of a packing
    view); reads of unknown orders or in another shopper's name send nothing.
    ``packing_views`` is :func:`trialcart.operators.documents.packing_view`.
    Works as a stream-static join when ``triggers`` is a stream.
    """
    return (triggers.join(packing_views, ["trynbuy_id", "client_id"])
            .select("request_id", "trynbuy_id", room("client", F.col("client_id")).alias("room"),
                    F.lit("trynbuyUpdate").alias("event"),
                    F.to_json(F.struct("trynbuy_id", "client_id", "order_status", "waiting_fee",
                                       "waiting_time", "shops", "returned_line_ids")).alias("payload")))
