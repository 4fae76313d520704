"""Typed per-route feeds derived from the de-duplicated request log.

Each feed filters one route first and parses only that route's bodies with
a declared schema, so a body is parsed by at most the one feed it belongs
to.  Feeds keep ``request_id``, ``seq`` (arrival order) and ``received_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialcart import schemas
from trialcart.sources import requests as rq
from trialcart.functions.text import js_trim, split_words

KEYS = ("request_id", "seq", "received_at")


def _accepted(validated: DataFrame, *paths: str) -> DataFrame:
    return validated.filter(F.col("accepted") & F.col("path").isin(*paths))


def _parsed(requests: DataFrame, *paths: str, method: str | None = None) -> DataFrame:
    cond = F.col("path").isin(*paths)
    if method:
        cond = cond & (F.col("method") == method)
    return rq.parseable(requests.filter(cond))


def search_points(validated: DataFrame) -> DataFrame:
    """Accepted location searches: nearby, by category and text search."""
    p = F.from_json("params", schemas.PARAMS)
    return (_accepted(validated, *rq.LOCATION_ROUTES)
            .select(*KEYS, "client_id", "path",
                    rq.leading_number(p["lat"]).alias("lat"),
                    rq.leading_number(p["lng"]).alias("lng"),
                    p["category"].alias("category"),
                    p["query"].alias("query")))


def route_searches(requests: DataFrame) -> DataFrame:
    """Route searches with home, cart stops and the router's route.

    ``route`` is a list of ``struct(lat, lng)`` in route order (the body
    carries ``[lng, lat]`` pairs); null when routing failed.  All requests that
    parse are read; filter on ``accepted`` first where home and stops are needed.
    """
    body = F.from_json("body", schemas.ROUTE_SEARCH_BODY)
    route = F.transform(body["route"], lambda pair: F.struct(
        F.get(pair, 1).alias("lat"), F.get(pair, 0).alias("lng")))
    return (_parsed(requests, rq.ROUTE_SEARCH)
            .select(*KEYS,
                    body["home"]["lat"].try_cast("double").alias("home_lat"),
                    body["home"]["lng"].try_cast("double").alias("home_lng"),
                    body["shops"].alias("stops"),
                    route.alias("route")))


def order_requests(validated: DataFrame) -> DataFrame:
    """Accepted order placements with the parsed body as ``o``."""
    return (_accepted(validated, rq.ORDER_ROUTE)
            .select(*KEYS, "client_id", F.from_json("body", schemas.ORDER_BODY).alias("o")))


def settlements(validated: DataFrame) -> DataFrame:
    """Accepted settlement requests, flattened to typed columns."""
    b = F.from_json("body", schemas.SETTLEMENT_BODY)
    return (_accepted(validated, rq.SETTLEMENT_ROUTE)
            .select(*KEYS, "client_id",
                    b["trynbuyId"].alias("trynbuy_id"),
                    b["companyId"].alias("company_id"),
                    b["paymentMethod"].alias("payment_method"),
                    b["transactionId"].alias("transaction_id"),
                    b["subtotal"].alias("subtotal"),
                    b["grandTotal"].alias("grand_total"),
                    b["discount"].alias("discount"),
                    b["deliveryFees"].alias("delivery_fee"),
                    b["waitingFee"].alias("waiting_fee"),
                    b["keptItems"].alias("kept_items"),
                    b["returnedItems"].alias("returned_items")))


def _comma_list(text) -> F.Column:
    """The parts of a comma list as written, blank ones left out."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), ","), lambda s: js_trim(s) != "")


def catalog_requests(requests: DataFrame) -> DataFrame:
    """Catalog page requests whose params parse.

    ``category_ids`` and ``sizes`` come from comma lists with blank parts
    ignored; ``words`` splits the search text on white space.
    """
    p = F.from_json("params", schemas.PARAMS)
    return (_parsed(requests, "/api/products/company/:companyId")
            .select(*KEYS,
                    p["companyId"].try_cast("bigint").alias("company_id"),
                    F.transform(_comma_list(p["categoryIds"]), lambda s: js_trim(s).try_cast("bigint"))
                    .alias("category_ids"),
                    _comma_list(p["sizes"]).alias("sizes"),
                    p["search"].alias("search"),
                    split_words(F.coalesce(p["search"], F.lit(""))).alias("words"),
                    p["sort"].alias("sort")))


def variant_requests(requests: DataFrame) -> DataFrame:
    """Variant detail requests with the requested variant id."""
    p = F.from_json("params", schemas.PARAMS)
    return (_parsed(requests, "/api/products/variant/:variantId")
            .select(*KEYS, p["variantId"].try_cast("bigint").alias("variant_id")))


def status_changes(requests: DataFrame) -> DataFrame:
    """Order status changes with a non-blank status (stored as given)."""
    p = F.from_json("params", schemas.PARAMS)
    status = F.from_json("body", schemas.STATUS_BODY)["status"]
    return (_parsed(requests, rq.STATUS_ROUTE)
            .select(*KEYS, p["trynbuyId"].try_cast("bigint").alias("trynbuy_id"),
                    status.alias("status"))
            .filter(rq.non_blank(F.col("status"))))


def earnings_requests(requests: DataFrame) -> DataFrame:
    """Earnings requests with the asked period and signed-in courier."""
    p = F.from_json("params", schemas.PARAMS)
    return (_parsed(requests, rq.EARNINGS_ROUTE)
            .select(*KEYS, F.col("partner_id"), p["period"].alias("period")))


def phone_requests(requests: DataFrame, *paths: str) -> DataFrame:
    """Login and code requests with the body phone."""
    phone = F.from_json("body", schemas.PHONE_BODY)["phone"]
    return _parsed(requests, *paths).select(*KEYS, "path", phone.alias("phone"))


def category_keyword(category) -> F.Column:
    """Last word of a category, lower-cased with ``_`` as a blank.

    ``Casual_Shirt`` gives ``shirt``.
    """
    return F.substring_index(js_trim(F.replace(F.lower(category), F.lit("_"), F.lit(" "))),
                             " ", -1)


def query_tokens(query) -> F.Column:
    """Search tokens: lower-cased, ``_`` as a blank, trimmed, split on blanks."""
    cleaned = js_trim(F.replace(F.lower(query), F.lit("_"), F.lit(" ")))
    return F.split(cleaned, r"\s+")
