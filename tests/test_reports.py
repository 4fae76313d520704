"""Shop reports on small rows with results worked out by hand."""

import datetime

import pytest

from trialcart.operators import reports
from trialcart.operators.events import admin_push_targets


def test_return_rates_by_level(spark):
    lines = spark.createDataFrame(
        [(1, 7, "M", 1, 2, "cart"), (1, 7, None, 1, 1, "cart"), (1, 7, "M", 2, 1, "returned"), (1, 8, "M", 2, 3, "returned")],
        "company_id long, variant_id long, size string, trynbuy_id long, quantity int, line_type string")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in reports.return_rates(lines).collect()}
    assert got == {
        ("shop", 1, None, None): (3, 4, 1, pytest.approx(4 / 3)),
        ("variant", 1, 7, None): (3, 1, 1, pytest.approx(1 / 3)), ("variant", 1, 8, None): (0, 3, 0, None),
        ("size", 1, 7, "M"): (2, 1, 1, 0.5), ("size", 1, 7, None): (1, 0, 1, 0.0), ("size", 1, 8, "M"): (0, 3, 0, None)}


def test_statements_add_up_and_flag_bills_that_do_not_match(spark):
    day = datetime.datetime
    bills = spark.createDataFrame(
        [("a", 1, 5, 110.0, 10.0, None, 0.0, day(2026, 1, 31)), ("b", 1, 6, None, None, None, 0.0, day(2026, 2, 1)),
         ("c", 1, 7, 20.0, 0.0, 0.0, 0.0, day(2026, 2, 9))],
        "request_id string, company_id long, invoice_number int, grand_total double, delivery_fee double, "
        "waiting_fee double, discount double, created_at timestamp_ntz")
    entries = spark.createDataFrame(
        [("a", 2, 60.0, -20.0, 100.0), ("c", 1, 20.0, 0.0, 20.0)],
        "request_id string, qty int, rate double, discount double, value double")
    rows = [tuple(r) for r in reports.shop_statements(bills, entries).orderBy("month").collect()]
    assert rows == [
        (1, datetime.date(2026, 1, 1), 1, 5, 5, 2.0, 120.0, -20.0, 100.0, 10.0, 110.0, 110.0, 0),
        (1, datetime.date(2026, 2, 1), 2, 6, 7, 1.0, 20.0, 0.0, 20.0, 0.0, 20.0, 130.0, 1)]


def test_push_targets_are_live_admins_with_tokens(spark):
    users = spark.createDataFrame([(1, 5, "admin", False), (1, 6, "user", False), (1, 7, "admin", True), (1, 8, "admin", False)],
                                  "company_id long, user_id long, role string, deleted boolean")
    tokens = spark.createDataFrame([(5, "d", "t"), (6, "d", "t"), (7, "d", "t"), (8, "d", "")],
                                   "user_id long, device_id string, token string")
    assert [tuple(r) for r in admin_push_targets(users, tokens).collect()] == [(1, 5, "d", "t")]


def test_variants_tried_together(spark, monkeypatch):
    lines = [(1, 10, "cart"), (1, 11, "cart"), (2, 10, "cart"), (2, 11, "cart"), (2, 12, "cart"), (2, 12, "cart"),
             (3, 10, "cart"), (3, 12, "returned"), (4, None, "cart"), (None, 10, "cart")]
    table = spark.createDataFrame(lines, "trynbuy_id long, variant_id long, line_type string")
    want = {(10, 11, 2, 2 / 3, 1), (11, 10, 2, 2 / 3, 1), (10, 12, 1, 1 / 3, 2), (12, 10, 1, 1 / 3, 2),
            (11, 12, 1, 0.5, 2), (12, 11, 1, 0.5, 1)}
    assert {tuple(r) for r in reports.tried_together(table).select("variant_id", "other_id", "orders", "score", "rank").collect()} == want
    monkeypatch.setattr(reports, "ORDER_BLOCK", 1)  # an order cut into blocks gives the same
    assert {tuple(r) for r in reports.tried_together(table).select("variant_id", "other_id", "orders", "score", "rank").collect()} == want


def test_search_gaps_by_term_and_area(spark):
    searches = spark.createDataFrame(
        [("a", 1, 12.97, -0.05, " Red_Shirt"), ("b", 1, 12.91, -0.01, "red  shirt"), ("c", None, 12.97, -0.05, "red shirt"),
         ("d", 2, 12.97, 0.05, "red shirt"), ("e", 3, 12.97, 0.05, "belt")],
        "request_id string, client_id long, lat double, lng double, query string")
    matches = spark.createDataFrame([("a", 7), ("a", 7), ("a", 8), ("e", 7)], "request_id string, shop_id long")
    assert [tuple(r) for r in reports.search_gaps(searches, matches).orderBy("rank").collect()] == [
        ("red shirt", 129, -1, 3, 1, 2, 2, 1), ("red shirt", 129, 0, 1, 1, 1, 0, 2), ("belt", 129, 0, 1, 1, 0, 1, 3)]


def test_search_gaps_count_matches_without_shuffling_them_by_shop(spark):
    searches = spark.createDataFrame([("a", 1, 12.97, 77.59, "Silk"), ("b", 1, 12.97, 77.59, "silk"), ("c", None, 12.97, 77.59, "silk")],
                                     "request_id string, client_id long, lat double, lng double, query string")
    matches = spark.createDataFrame([("a", 7), ("a", 7), ("a", 8), ("b", 7)], "request_id string, shop_id long")
    kept = []
    gaps = reports.search_gaps(searches, matches, checkpoint=lambda df: kept.append(df) or df)
    plan = kept[0]._jdf.queryExecution().executedPlan().toString()
    keys = [line.split("hashpartitioning(")[1].split(")")[0] for line in plan.splitlines() if "hashpartitioning(" in line]
    assert not [k for k in keys if "request_id" in k and "shop_id" in k]
    assert [tuple(r) for r in gaps.collect()] == [("silk", 129, 775, 3, 1, 1, 2, 1)]
