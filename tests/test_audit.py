"""Rows that break each rule of the store are named, and no others."""

from pyspark.sql import functions as F

from trialcart.operators.audit import audit_constraints
from trialcart.schemas import table_schema

LINKS = {
    "order_lines": ["trynbuy_id", "variant_id", "item_id"], "trynbuys": ["location_id", "client_id", "delivery_partner_id"],
    "products": ["company_id", "category_id"], "categories": ["company_id"], "variants": ["product_id"],
    "stock_items": ["variant_id"], "courier_earnings": ["trynbuy_id"], "shoppers": [], "couriers": [], "addresses": [], "shops": [],
}


def test_every_broken_rule_is_reported_once(spark):
    tables = {}
    for name, links in LINKS.items():
        # Row 1 is sound, row 2 points nowhere, row 3 points at nothing.
        target = F.when(F.col("id") == 1, 1).when(F.col("id") == 2, 99)
        known = {"id": F.col("id"), **{c: target for c in links}}
        if name in ("shoppers", "couriers"):
            known["phone"] = F.when(F.col("id") < 3, "555")
        rows = spark.range(1, 4)
        tables[name] = rows.select(*(known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in table_schema(name)))
    earnings = tables["courier_earnings"]
    tables["courier_earnings"] = earnings.unionByName(earnings.filter("id = 1").withColumn("id", F.lit(4).cast("long")))
    want = [(name, "no_parent", 2, column) for name, links in LINKS.items() for column in links]
    want += [(name, "dup_phone", i, None) for name in ("shoppers", "couriers") for i in (1, 2)]
    want += [("courier_earnings", "dup_order", i, None) for i in (1, 4)]
    assert sorted(map(str, map(tuple, audit_constraints(tables).collect()))) == sorted(map(str, want))
