"""The raw request log: typed read, de-duplication and validation.

Every write and every search of the marketplace arrives as one row of the
request log.  Delivery is at least once, so the same ``request_id`` can
appear several times (all copies are identical); ``seq`` is the backend's
arrival order.  Validation names the first rule a request breaks, so each
request is either accepted into a per-route feed or quarantined with a
reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialcart.functions.text import js_trim
from trialcart.schemas import PARAMS, table_schema
from trialcart.sources.tables import table_path

# Routes whose query string carries a search location.
LOCATION_ROUTES = ("/api/shops", "/api/shops/by-category", "/api/shops/search")
ROUTE_SEARCH = "/api/shops/nearby-route-shops"
ORDER_ROUTE = "/api/order/trynbuy"
SETTLEMENT_ROUTE = "/api/checkout/trynbuy/bill"
STATUS_ROUTE = "/api/pack/status/:trynbuyId"
EARNINGS_ROUTE = "/api/delivery/earnings/:period"
BANK_ROUTE = "/api/delivery/partner/bank"
PROFILE_ROUTE = "/api/delivery/partner/profile"

# Calendar periods the earnings report understands (case-sensitive).
PERIODS = ("today", "week", "lastWeek", "month", "year")

# Body fields a courier bank patch and a profile patch may set.
BANK_FIELDS = ("ifsc", "accountNo", "account_no", "bankName", "bank_name", "upiId",
               "upi_id", "branch")
PROFILE_FIELDS = ("email",)

# A leading decimal number, as a browser's float parser reads it:
# optional blanks and sign, digits with an optional fraction, optional exponent.
LEADING_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def read_request_log(spark: SparkSession, root: str) -> DataFrame:
    """The request log under ``root`` with its declared schema."""
    return (spark.read.schema(table_schema("api_requests"))
            .parquet(table_path(root, "api_requests")))


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per ``request_id``: repeated deliveries are identical copies.

    This is a hash aggregation on ``request_id`` with a map-side partial
    step, so a request delivered many times costs one shuffle row per map
    task, not one per copy.
    """
    return log.dropDuplicates(["request_id"])


def leading_number(text: Column) -> Column:
    """The decimal number a text starts with, else null ('12,97' reads 12)."""
    prefix = F.regexp_extract(text, LEADING_NUMBER, 0)
    return F.when(prefix != "", F.trim(prefix).try_cast("double"))


def is_malformed(text: Column) -> Column:
    """True when the text is present but not valid JSON."""
    return text.isNotNull() & F.try_parse_json(text).isNull()


def non_blank(text: Column) -> Column:
    return F.coalesce(js_trim(text) != "", F.lit(False))


def non_empty(text: Column) -> Column:
    return F.coalesce(text != "", F.lit(False))


def _is_finite_number(text: Column) -> Column:
    value = text.try_cast("double")
    return F.coalesce(value.isNotNull() & ~F.isnan(value)
                      & (F.abs(value) != F.lit(float("inf"))), F.lit(False))


def with_params(requests: DataFrame) -> DataFrame:
    """Adds ``p``, the path and query parameters as a string map."""
    return requests.withColumn("p", F.from_json("params", PARAMS))


def rejection_reason(path: Column, params: Column, body: Column) -> Column:
    """The first validation rule a request breaks, or null.

    Rules: present but invalid JSON is ``malformed``; location searches need
    numeric coordinates (``bad_location``) and their text (``missing_field``);
    route searches need a numeric home and a non-empty list of stops; orders
    need a non-empty ``groups`` list (``empty_list``); settlements need the
    kept and returned lists; status changes need a non-blank status;
    earnings requests need a known period (``unknown_period``); courier bank
    and profile patches need some non-empty field (``no_patch_field``).
    """
    p = F.from_json(params, PARAMS)
    lat, lng = p.getItem("lat"), p.getItem("lng")
    bad_location = leading_number(lat).isNull() | leading_number(lng).isNull()

    route = F.from_json(body, "home struct<lat: string, lng: string>, shops array<string>")
    route_ok = (_is_finite_number(route["home"]["lat"]) & _is_finite_number(route["home"]["lng"])
                & F.coalesce(F.size(route["shops"]) > 0, F.lit(False)))

    groups = F.from_json(body, "groups array<string>")["groups"]
    lists = F.from_json(body, "keptItems array<string>, returnedItems array<string>")
    status = F.from_json(body, "status string")["status"]
    bank = F.from_json(body, ", ".join(f"{c} string" for c in BANK_FIELDS))
    profile = F.from_json(body, ", ".join(f"{c} string" for c in PROFILE_FIELDS))

    return (
        F.when(is_malformed(params) | is_malformed(body), F.lit("malformed"))
        .when(path.isin(*LOCATION_ROUTES) & bad_location, F.lit("bad_location"))
        .when((path == "/api/shops/by-category") & ~non_blank(p.getItem("category")),
              F.lit("missing_field"))
        .when((path == "/api/shops/search") & ~non_blank(p.getItem("query")),
              F.lit("missing_field"))
        .when((path == ROUTE_SEARCH) & ~route_ok, F.lit("missing_field"))
        .when((path == ORDER_ROUTE) & ~F.coalesce(F.size(groups) > 0, F.lit(False)),
              F.lit("empty_list"))
        .when((path == SETTLEMENT_ROUTE)
              & (lists["keptItems"].isNull() | lists["returnedItems"].isNull()),
              F.lit("missing_field"))
        .when((path == STATUS_ROUTE) & ~non_blank(status), F.lit("missing_field"))
        .when((path == EARNINGS_ROUTE)
              & ~F.coalesce(p.getItem("period").isin(*PERIODS), F.lit(False)),
              F.lit("unknown_period"))
        .when((path == BANK_ROUTE)
              & ~F.greatest(*[non_empty(bank[c]) for c in BANK_FIELDS]),
              F.lit("no_patch_field"))
        .when((path == PROFILE_ROUTE)
              & ~F.greatest(*[non_empty(profile[c]) for c in PROFILE_FIELDS], F.lit(False)),
              F.lit("no_patch_field"))
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Adds ``reason`` (first failing rule or null) and ``accepted``."""
    reason = rejection_reason(F.col("path"), F.col("params"), F.col("body"))
    return (requests.withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull()))


def ingest_requests(log: DataFrame) -> DataFrame:
    """De-duplicate and validate the raw log: one row per request."""
    return validate_requests(distinct_requests(log))


def parseable(requests: DataFrame) -> DataFrame:
    """Requests whose params and body are absent or valid JSON."""
    return requests.filter(~is_malformed(F.col("params")) & ~is_malformed(F.col("body")))


def route_requests(requests: DataFrame, path: str, method: str | None = None) -> DataFrame:
    """Requests of one route template (and method, when given)."""
    cond = F.col("path") == path
    if method:
        cond = cond & (F.col("method") == method)
    return requests.filter(cond)


def route_slug(path: Column) -> Column:
    """A folder-safe name for a route template, e.g. ``api_shops_search``."""
    return F.regexp_replace(F.regexp_replace(path, r"^/+", ""), r"[^A-Za-z0-9]+", "_")


def write_ingested(validated: DataFrame, out_root: str, mode: str = "errorifexists") -> None:
    """Writes accepted requests partitioned by route and rejects with reason.

    ``out_root/accepted/route=<slug>/`` holds each route's requests;
    ``out_root/quarantine/`` holds the rejects.  Typed per-route bodies are
    derived from the accepted folder by the feed readers in
    :mod:`trialcart.sources.feeds`.
    """
    tagged = validated.withColumn("route", route_slug(F.col("path")))
    (tagged.filter("accepted").drop("accepted", "reason")
     .write.mode(mode).partitionBy("route").parquet(f"{out_root}/accepted"))
    (tagged.filter(~F.col("accepted")).drop("accepted")
     .write.mode(mode).parquet(f"{out_root}/quarantine"))
