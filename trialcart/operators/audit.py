"""Constraint audit: rows that break the store's uniqueness and reference rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (child table, column, parent table) reference rules of the store.
REFERENCES = (
    ("order_lines", "trynbuy_id", "trynbuys"),
    ("order_lines", "variant_id", "variants"),
    ("order_lines", "item_id", "stock_items"),
    ("trynbuys", "location_id", "addresses"),
    ("trynbuys", "client_id", "shoppers"),
    ("trynbuys", "delivery_partner_id", "couriers"),
    ("products", "company_id", "shops"),
    ("products", "category_id", "categories"),
    ("categories", "company_id", "shops"),
    ("variants", "product_id", "products"),
    ("stock_items", "variant_id", "variants"),
    ("courier_earnings", "trynbuy_id", "trynbuys"),
)


def _duplicates(df: DataFrame, table: str, rule: str, key: str) -> DataFrame:
    dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(key)
    return (df.filter(F.col(key).isNotNull()).join(dup, key, "left_semi")
            .select(F.lit(table).alias("table"), F.lit(rule).alias("rule"), F.col("id").alias("row_id"),
                    F.lit(None).cast("string").alias("detail")))


def _orphans(child: DataFrame, table: str, column: str, parent: DataFrame) -> DataFrame:
    keys = parent.select(F.col("id").alias(column))
    return (child.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")
            .select(F.lit(table).alias("table"), F.lit("no_parent").alias("rule"),
                    F.col("id").alias("row_id"), F.lit(column).alias("detail")))


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per violating row and rule: duplicate phones and order earnings, orphans."""
    parts = [_duplicates(tables["shoppers"], "shoppers", "dup_phone", "phone"),
             _duplicates(tables["couriers"], "couriers", "dup_phone", "phone"),
             _duplicates(tables["courier_earnings"], "courier_earnings", "dup_order", "trynbuy_id")]
    parts += [_orphans(tables[child], child, col, tables[parent]) for child, col, parent in REFERENCES]
    return reduce(DataFrame.unionByName, parts)
