"""Outbox and fan-out operators on small hand-built rows."""

from pyspark.sql import functions as F

from trialcart.operators import events


def test_push_outbox_and_targets(spark):
    users = spark.createDataFrame([(1, 10, "ADMIN", False), (1, 11, "ADMIN", True), (2, 12, "STAFF", False)],
                                  "company_id long, user_id long, role string, deleted boolean")
    # Device tokens below are made up for the test.
    tokens = spark.createDataFrame([(10, "dev-a", "tok-a"), (10, "dev-b", ""), (11, "dev-c", "tok-c")],
                                   "user_id long, device_id string, token string")
    targets = events.admin_push_targets(users, tokens)
    assert [(r.company_id, r.device_id) for r in targets.collect()] == [(1, "dev-a")]
    evts = spark.createDataFrame([("r1", 0, 0, "company:1"), ("r1", 0, 1, "company:2")],
                                 "request_id string, group_pos int, company_pos int, room string")
    numbered = spark.createDataFrame([("r1", 0, 42)], "request_id string, group_pos int, order_number int")
    out = events.push_outbox(evts, numbered, targets).collect()
    assert [(r.company_id, r.message) for r in out] == [(1, "Order No 42")]


def test_route_events_reaches_who_is_in_the_room(spark):
    log = [("03-01 10", "s1", "joinCompany", 1, None), ("03-01 11", "s1", "joinCompany", 1, None),
           ("03-20 10", "s1", "disconnect", None, None), ("03-21 10", "s1", "joinClient", None, 4),
           ("03-05 10", "s2", "joinCompany", 1, None), ("03-05 10", "s3", "joinCompany", None, None)]
    members = events.room_members(spark.createDataFrame(
        log, "received_at string, socket_id string, action string, company_id long, client_id long")
        .withColumn("received_at", F.concat(F.lit("2026-"), "received_at", F.lit(":00:00")).cast("timestamp_ntz")))
    assert members.count() == 3
    evts = spark.createDataFrame(
        [("e1", "company:1", "2026-03-04 00:00:00"), ("e2", "company:1", "2026-03-12 00:00:00"),
         ("e3", "company:1", "2026-03-20 10:00:00"), ("e4", "client:4", "2026-03-21 10:00:00"),
         ("e5", "company:1", "2026-03-01 09:59:59")],
        "event_id string, room string, received_at string").withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    got = sorted((r.event_id, r.socket_id) for r in events.route_events(evts, members).collect())
    assert got == [("e1", "s1"), ("e2", "s1"), ("e2", "s2"), ("e3", "s2"), ("e4", "s1")]


def test_order_update_feed_sends_document_to_shopper_room(spark):
    views = spark.createDataFrame(
        [(5, 7, "PAID", 0.0, 0.0, [(1, "S", [3, 4])], [9])],
        "trynbuy_id long, client_id long, order_status string, waiting_fee double, waiting_time double, "
        "shops array<struct<company_id: long, shop_name: string, line_ids: array<long>>>, "
        "returned_line_ids array<long>")
    triggers = spark.createDataFrame([("q1", 5, 7), ("q2", 6, 7), ("q3", 5, 8)],
                                     "request_id string, trynbuy_id long, client_id long")
    out = events.order_update_feed(triggers, views).collect()
    assert len(out) == 1 and out[0].room == "client:7" and '"line_ids":[3,4]' in out[0].payload
