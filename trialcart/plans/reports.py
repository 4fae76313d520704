"""Shop report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialcart.operators import events, reports
from trialcart.operators import settlement as sales
from trialcart.plans.accounts import upsert_device_tokens
from trialcart.plans.discovery import search_points, shop_fuzzy_matches
from trialcart.plans.documents import lines
from trialcart.plans.settlement import decided
from trialcart.session import bounded_session, reliable_checkpoint
from trialcart.sources.tables import Tables


def return_rates(spark: SparkSession, root: str) -> DataFrame:
    spark = bounded_session(spark, Tables(spark, root).order_lines.count())
    return reports.return_rates(lines(spark, root))


def shop_statements(spark: SparkSession, root: str) -> DataFrame:
    settled = decided(spark, root)
    bills = sales.create_bills(settled, sales.assign_invoice_numbers(settled, Tables(spark, root).shops))
    return reports.shop_statements(bills, sales.bill_entries(settled))


def admin_push_targets(spark: SparkSession, root: str) -> DataFrame:
    return events.admin_push_targets(Tables(spark, root).company_users, upsert_device_tokens(spark, root))


def tried_together(spark: SparkSession, root: str) -> DataFrame:
    return reports.tried_together(Tables(spark, root).order_lines)


def search_gaps(spark: SparkSession, root: str) -> DataFrame:
    return reports.search_gaps(search_points(spark, root, "/api/shops/search"), shop_fuzzy_matches(spark, root),
                               checkpoint=reliable_checkpoint(spark))
