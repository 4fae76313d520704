"""What single requests do to accounts, devices, orders and payments, on requests made up for each test."""

import json

import pytest
from trialcart.schemas import table_schema
from trialcart.sources.requests import validate_requests


@pytest.fixture
def log(spark):
    """A request log of ``(path, method, params, body, client_id, partner_id)``; ids are r1, r2, ... in order of arrival."""
    def make(*rows):
        text = lambda x: x if x is None or isinstance(x, str) else json.dumps(x)
        return spark.createDataFrame([(f"r{i}", i, None, None, m, p, text(params), text(body), c, d, None)
                                      for i, (p, m, params, body, c, d) in enumerate(rows, 1)], table_schema("api_requests"))
    return make


def ids(df):
    return sorted(r.request_id for r in df.collect())


def test_every_rule_names_its_reason(log):
    search, stops = "/api/shops/search", {"home": {"lat": "1", "lng": 2}, "shops": [{"id": 1}]}
    cases = [("/api/shops", {"lat": "12,97", "lng": " 7.5x"}, None, None), ("/api/shops", {"lat": "abc", "lng": "1"}, None, "bad_location"),
             ("/api/shops", {"lat": "NaN", "lng": "1"}, None, "bad_location"), ("/api/shops", '{"lat": ', None, "malformed"),
             (search, {"lat": "1", "lng": "1", "query": " "}, None, "missing_field"), (search, {"lat": "1", "lng": "1", "query": "x"}, None, None),
             ("/api/shops/by-category", {"lat": "1", "lng": "1"}, None, "missing_field"),
             ("/api/shops/nearby-route-shops", None, stops, None), ("/api/shops/nearby-route-shops", None, stops | {"shops": []}, "missing_field"),
             ("/api/shops/nearby-route-shops", None, stops | {"home": {"lat": "x", "lng": 1}}, "missing_field"),
             ("/api/order/trynbuy", None, {"groups": []}, "empty_list"), ("/api/order/trynbuy", None, {"groups": [{}]}, None),
             ("/api/checkout/trynbuy/bill", None, {"keptItems": []}, "missing_field"),
             ("/api/checkout/trynbuy/bill", None, {"keptItems": [], "returnedItems": []}, None),
             ("/api/pack/status/:trynbuyId", {"trynbuyId": "1"}, {"status": "\t "}, "missing_field"),
             ("/api/delivery/earnings/:period", {"period": "Week"}, None, "unknown_period"),
             ("/api/delivery/earnings/:period", {"period": "lastWeek"}, None, None),
             ("/api/delivery/partner/bank", None, {"ifsc": "", "email": "a@b.c"}, "no_patch_field"),
             ("/api/delivery/partner/bank", None, {"bank_name": "B"}, None), ("/api/delivery/partner/profile", None, {"ifsc": "x"}, "no_patch_field"),
             ("/other", None, None, None), ("/other", None, "{]", "malformed")]
    got = validate_requests(log(*((p, "POST", params, body, 1, None) for p, params, body, _ in cases))).orderBy("seq").collect()
    assert [(r.path, r.reason, r.accepted) for r in got] == [(p, reason, reason is None) for p, _, _, reason in cases]
