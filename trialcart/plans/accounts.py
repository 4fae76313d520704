"""Account, master-data, payment and audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialcart.operators import accounts as acc
from trialcart.operators import audit
from trialcart.operators import changes as chg
from trialcart.operators import payments as pay
from trialcart.plans.common import DEFAULT_PAYMENT_SECRET, unique_requests, validated_requests
from trialcart.session import bounded_session
from trialcart.sources import feeds
from trialcart.sources.requests import parseable
from trialcart.sources.tables import Tables

PARTNER_ROUTE = "/api/delivery/partner"
PATCH_ROUTES = ("/api/delivery/partner/bank", "/api/delivery/partner/profile")
ADDRESS_ROUTES = ("/api/address", "/api/address/:id")


def client_profiles(spark: SparkSession, root: str) -> DataFrame:
    return acc.client_profiles(Tables(spark, root).shoppers)


def partner_documents(spark: SparkSession, root: str) -> DataFrame:
    return acc.partner_documents(Tables(spark, root).couriers)


def partner_latest_address(spark: SparkSession, root: str) -> DataFrame:
    return acc.partner_latest_address(Tables(spark, root).addresses)


def partner_profiles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return acc.partner_profiles(t.couriers, t.addresses)


def partner_directory(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return acc.partner_directory(t.couriers, t.addresses)


def client_addresses(spark: SparkSession, root: str) -> DataFrame:
    return acc.client_addresses(Tables(spark, root).addresses)


def match_accounts_by_phone(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    logins = feeds.phone_requests(unique_requests(spark, root, acc.CLIENT_LOGIN, acc.PARTNER_LOGIN),
                                  acc.CLIENT_LOGIN, acc.PARTNER_LOGIN)
    return acc.match_accounts_by_phone(logins, t.shoppers, t.couriers)


def find_or_create_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    codes = feeds.phone_requests(unique_requests(spark, root, acc.CLIENT_CODE, acc.PARTNER_CODE),
                                 acc.CLIENT_CODE, acc.PARTNER_CODE)
    return acc.find_or_create_accounts(codes, t.shoppers, t.couriers)


def partner_records(spark: SparkSession, root: str) -> DataFrame:
    reqs = parseable(unique_requests(spark, root, PARTNER_ROUTE))
    return acc.normalize_partner_records(
        reqs.filter((F.col("path") == "/api/delivery/partner") & (F.col("method") == "POST")))


def normalize_partner_records(spark: SparkSession, root: str) -> DataFrame:
    return partner_records(spark, root).select("request_id", "name", "phone", "bank_name", "account_no",
                                               "ifsc", "driving_license_doc", "status")


def onboard_split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return chg.onboard_partners(partner_records(spark, root), Tables(spark, root).couriers)


def onboard_partners(spark: SparkSession, root: str) -> DataFrame:
    return onboard_split(spark, root)[0].drop("address", "received_at")


def patch_clients(spark: SparkSession, root: str) -> DataFrame:
    return chg.patch_clients(Tables(spark, root).shoppers, chg.client_patches(unique_requests(spark, root, "/api/client")))[0]


def patch_partners(spark: SparkSession, root: str) -> DataFrame:
    return chg.patch_partners(Tables(spark, root).couriers, chg.partner_patches(unique_requests(spark, root, *PATCH_ROUTES)))[0]


def soft_delete_outcomes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return chg.soft_delete_accounts(chg.delete_requests(unique_requests(spark, root, "/api/client", PARTNER_ROUTE)), t.shoppers, t.couriers)


def soft_delete_accounts(spark: SparkSession, root: str) -> DataFrame:
    return soft_delete_outcomes(spark, root)


def upsert_device_tokens(spark: SparkSession, root: str) -> DataFrame:
    return chg.upsert_device_tokens(chg.device_registrations(unique_requests(spark, root, "/api/devices/register")))[0]


def address_merge(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return chg.apply_address_changes(Tables(spark, root).addresses,
                                     chg.address_changes(unique_requests(spark, root, *ADDRESS_ROUTES)))


def apply_address_changes(spark: SparkSession, root: str) -> DataFrame:
    return address_merge(spark, root)[0].select(
        "id", "client_id", "name", "formatted_address", "house_details", "landmark", "type", "lat", "lng",
        "active", "updated_at")


def payment_intents(spark: SparkSession, root: str) -> DataFrame:
    return pay.payment_intents(parseable(unique_requests(spark, root, "/api/payments/initiate")))


def verify_payments(spark: SparkSession, root: str, secret: str = DEFAULT_PAYMENT_SECRET) -> DataFrame:
    return pay.verify_payments(parseable(unique_requests(spark, root, "/api/payments/verify")), secret)


def audit_constraints(spark: SparkSession, root: str) -> DataFrame:
    names = ["shoppers", "couriers", "courier_earnings", "order_lines", "trynbuys", "products",
             "categories", "variants", "stock_items", "addresses", "shops"]
    t = Tables(spark, root)
    t = Tables(bounded_session(spark, max(getattr(t, n).count() for n in names)), root)
    return audit.audit_constraints({n: getattr(t, n) for n in names})


MASTER_DATA_ROUTES = ("/api/address", "/api/address/:id", "/api/client", "/api/delivery/partner/bank",
                      "/api/delivery/partner/profile", "/api/delivery/partner", "/api/devices/register")


def master_data_changes(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every master-data merge of the log, sharing one read of the changes.

    Returns the new snapshots (``addresses``, ``shoppers``, ``couriers``,
    ``device_tokens``, ``new_couriers``) and ``report``: one row per change
    with its outcome and, when rejected, the reason.
    """
    t = Tables(spark, root)
    reqs = validated_requests(spark, root, *MASTER_DATA_ROUTES)
    reqs = reqs.filter(~((F.col("path") == "/api/client") & ~F.col("method").isin("PATCH", "DELETE"))
                       & ~((F.col("path") == "/api/address/:id") & ~F.col("method").isin("PUT", "DELETE"))
                       & ~((F.col("path") == "/api/address") & (F.col("method") != "POST"))
                       & ~((F.col("path") == "/api/delivery/partner") & ~F.col("method").isin("POST", "DELETE")))
    reqs = reqs.persist()
    ok = reqs.filter("accepted").drop("accepted", "reason")

    addresses, addr_out = chg.apply_address_changes(t.addresses, chg.address_changes(ok))
    addr_ids = chg.address_changes(ok).select("request_id", F.col("id").alias("target_id"))
    patched_clients, client_rej = chg.patch_clients(t.shoppers, chg.client_patches(ok))
    patched_partners, partner_rej = chg.patch_partners(t.couriers, chg.partner_patches(ok))
    deletes = chg.soft_delete_accounts(chg.delete_requests(ok), t.shoppers, t.couriers)
    tokens, device_rej = chg.upsert_device_tokens(chg.device_registrations(ok))
    records = acc.normalize_partner_records(
        parseable(ok).filter((F.col("path") == PARTNER_ROUTE) & (F.col("method") == "POST")))
    new_couriers, onboard_rej = chg.onboard_partners(records, t.couriers)

    def rejected(df):
        return df.select("request_id", F.col("reason").alias("why"))

    outcomes = (addr_out.filter(F.col("outcome") == "rejected").select("request_id", F.col("reason").alias("why"))
                .unionByName(rejected(client_rej)).unionByName(rejected(partner_rej))
                .unionByName(rejected(device_rej)).unionByName(rejected(onboard_rej))
                .unionByName(deletes.filter(~F.col("applied"))
                             .select("request_id", F.lit("unknown_or_deleted").alias("why"))))
    target = (F.when(F.col("path").isin("/api/address", "/api/address/:id"), F.col("addr_target"))
              .when(F.col("path") == "/api/client", F.col("client_id"))
              .when(F.col("path").isin(*PATCH_ROUTES), F.col("partner_id"))
              .when((F.col("path") == PARTNER_ROUTE) & (F.col("method") == "DELETE"), F.col("partner_id")))
    report = (reqs.join(addr_ids.withColumnRenamed("target_id", "addr_target"), "request_id", "left")
              .join(outcomes, "request_id", "left")
              .select("request_id", "path", "method", target.cast("bigint").alias("target_id"),
                      F.when(F.col("accepted") & F.col("why").isNull(), F.lit("applied"))
                      .otherwise(F.lit("rejected")).alias("outcome"),
                      F.coalesce("reason", "why").alias("reason")))
    shoppers = chg.deleted_snapshot(
        t.shoppers.drop("name", "gender", "dob").join(patched_clients.drop("changed"), "id"), deletes, "shopper")
    couriers = chg.deleted_snapshot(
        t.couriers.drop(*chg.PARTNER_FIELDS).join(patched_partners, "id"), deletes, "courier")
    return {"report": report, "addresses": addresses, "shoppers": shoppers, "couriers": couriers,
            "device_tokens": tokens, "new_couriers": new_couriers}


def apply_master_data_changes(spark: SparkSession, root: str) -> DataFrame:
    return master_data_changes(spark, root)["report"].drop("reason")


def largest_ids(spark: SparkSession, root: str) -> tuple[int, int]:
    """The largest id in use in any stored table, and the largest courier serial number."""
    t = Tables(spark, root)
    ids = [getattr(t, n).agg(F.max("id")).first()[0] or 0
           for n in ("shops", "addresses", "categories", "products", "variants", "stock_items", "shoppers", "couriers",
                     "trynbuys", "order_lines", "courier_earnings")]
    return max(ids), t.couriers.agg(F.max("partner_id")).first()[0] or 0


def write_master_data(spark: SparkSession, root: str, out_root: str) -> None:
    """Writes new snapshots and the change report under ``out_root``.

    ``out_root`` must differ from ``root``: the stored snapshots are read
    while the new ones are written.
    """
    if out_root.rstrip("/") == root.rstrip("/"):
        raise ValueError("write the new snapshots to a folder other than the one being read")
    parts = master_data_changes(spark, root)
    new_couriers, new_addresses = chg.onboarded_rows(parts.pop("new_couriers"), *largest_ids(spark, root))
    parts["couriers"] = parts["couriers"].unionByName(new_couriers, allowMissingColumns=True)
    parts["addresses"] = parts["addresses"].unionByName(new_addresses, allowMissingColumns=True)
    for name in ("addresses", "shoppers", "couriers", "device_tokens"):
        parts[name].write.parquet(f"{out_root}/{name}")
    parts["report"].write.parquet(f"{out_root}/change_report")
    parts["report"].filter(F.col("outcome") == "rejected").write.parquet(f"{out_root}/rejected_changes")
