"""Request log ingestion job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialcart.operators import changes
from trialcart.plans.common import validated_requests
from trialcart.sources import feeds
from trialcart.sources.requests import write_ingested


TYPED_FEEDS = {
    "location_searches": feeds.search_points,
    "route_searches": feeds.route_searches,
    "orders": feeds.order_requests,
    "settlements": feeds.settlements,
    "catalog_searches": feeds.catalog_requests,
    "variant_views": feeds.variant_requests,
    "status_changes": feeds.status_changes,
    "earnings_requests": feeds.earnings_requests,
    "address_changes": changes.address_changes,
    "client_patches": changes.client_patches,
    "courier_patches": changes.partner_patches,
    "account_deletions": changes.delete_requests,
    "device_registrations": changes.device_registrations,
}


def ingest_api_requests(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct request with ``accepted`` and the first failing rule."""
    return validated_requests(spark, root).select("request_id", "seq", "path", "accepted", "reason")


def write_ingest(spark: SparkSession, root: str, out_root: str) -> None:
    """Writes accepted requests per route, the quarantine of rejects, and typed feeds.

    ``out_root/feeds/<name>`` holds the accepted requests of a route with their
    parameters and bodies as typed columns.
    """
    write_ingested(validated_requests(spark, root), out_root)
    accepted = validated_requests(spark, root).filter("accepted").persist()
    for name, read in TYPED_FEEDS.items():
        read(accepted).write.parquet(f"{out_root}/feeds/{name}")
    accepted.unpersist()
