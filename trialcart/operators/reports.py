"""Reports for shops: what comes back from trials, what is tried together, what searches
do not find, and monthly statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialcart.operators.ordering import bucketed_row_number
from trialcart.sources.feeds import query_tokens

# Variants of an order that one task pairs with the rest of the order.
ORDER_BLOCK = 256


def return_rates(lines: DataFrame) -> DataFrame:
    """Tried and returned quantities of every shop, variant and size.

    ``lines`` are enriched order lines.  A row of level ``shop`` or ``variant`` has
    nulls in the finer columns; at level ``size`` a null is a size of its own.
    ``return_rate`` is null where nothing was tried.
    """
    tried = F.col("line_type") == "cart"
    level = F.grouping_id()  # one bit for each column that is summed over
    summed = (lines.filter(F.col("line_type").isin("cart", "returned")).rollup("company_id", "variant_id", "size").agg(
        level.alias("_level"),
        F.coalesce(F.sum(F.when(tried, F.col("quantity"))), F.lit(0)).cast("bigint").alias("tried_qty"),
        F.coalesce(F.sum(F.when(~tried, F.col("quantity"))), F.lit(0)).cast("bigint").alias("returned_qty"),
        F.countDistinct(F.when(tried, F.col("trynbuy_id"))).alias("orders")))
    name = F.when(F.col("_level") == 0, "size").when(F.col("_level") == 1, "variant").otherwise("shop")
    return (summed.filter("_level < 7")
            .select(name.alias("level"), "company_id", "variant_id", "size", "tried_qty", "returned_qty", "orders",
                    F.when(F.col("tried_qty") != 0, F.col("returned_qty") / F.col("tried_qty")).alias("return_rate")))


def shop_statements(bills: DataFrame, entries: DataFrame) -> DataFrame:
    """One row for each shop and month with a bill: what was sold, and whether bills match their lines.

    ``charged_to_date`` runs over a shop's months.  ``mismatched`` counts bills whose
    total is missing or differs from lines plus fees by more than 0.01.
    """
    lines = entries.groupBy("request_id").agg(
        F.sum("qty").alias("units"), F.sum(F.col("rate") * F.col("qty")).alias("gross"),
        F.sum("discount").alias("discount"), F.sum("value").alias("net"))
    each = (bills.drop("discount").join(lines, "request_id", "left")
            .withColumns({c: F.coalesce(c, F.lit(0.0)).cast("double") for c in ("units", "gross", "discount", "net")})
            .withColumn("fees", F.coalesce("delivery_fee", F.lit(0.0)) + F.coalesce("waiting_fee", F.lit(0.0)))
            .withColumn("month", F.trunc("created_at", "month")))
    off = F.coalesce(F.abs(F.col("grand_total") - F.col("net") - F.col("fees")) > 0.01, F.lit(True))
    months = each.groupBy("company_id", "month").agg(
        F.count(F.lit(1)).alias("bills"), F.min("invoice_number").alias("first_invoice"),
        F.max("invoice_number").alias("last_invoice"), *(F.sum(c).alias(c) for c in ("units", "gross", "discount", "net", "fees")),
        F.coalesce(F.sum("grand_total"), F.lit(0.0)).alias("charged"), F.count_if(off).alias("mismatched"))
    to_date = F.sum("charged").over(Window.partitionBy("company_id").orderBy("month"))
    return months.withColumn("charged_to_date", to_date).select(
        "company_id", "month", "bills", "first_invoice", "last_invoice", "units", "gross", "discount", "net", "fees",
        "charged", "charged_to_date", "mismatched")


def tried_together(lines: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` variants that are most strongly tried together with each variant.

    ``score`` is the share of orders with both variants among those with either.
    A pair is counted once, from its smaller id, and mirrored afterwards.  Orders of
    many variants are cut into blocks that are paired in tasks of their own.
    """
    held = (lines.filter((F.col("line_type") == "cart") & F.col("variant_id").isNotNull() & F.col("trynbuy_id").isNotNull())
            .select("trynbuy_id", "variant_id").distinct())
    blocks = held.groupBy("trynbuy_id").agg(F.ceil(F.count(F.lit(1)) / ORDER_BLOCK).alias("blocks"))
    dealt = held.join(blocks, "trynbuy_id")
    left = dealt.select("trynbuy_id", F.pmod(F.xxhash64("variant_id"), "blocks").alias("block"), F.col("variant_id").alias("a"))
    right = dealt.select("trynbuy_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
                         F.col("variant_id").alias("b"))
    pairs = left.join(right, ["trynbuy_id", "block"]).filter("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders"))
    held_by = held.groupBy("variant_id").agg(F.count(F.lit(1)).alias("n"))
    scored = (pairs.join(held_by.toDF("a", "n_a"), "a").join(held_by.toDF("b", "n_b"), "b")
              .withColumn("score", F.col("orders") / (F.col("n_a") + F.col("n_b") - F.col("orders"))))
    both = (scored.select(F.explode(F.array(F.struct(F.col("a").alias("variant_id"), F.col("b").alias("other_id")),
                                            F.struct(F.col("b").alias("variant_id"), F.col("a").alias("other_id")))).alias("p"),
                          "orders", "score").select("p.*", "orders", "score"))
    best = Window.partitionBy("variant_id").orderBy(F.desc("score"), F.desc("orders"), "other_id")
    return both.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)


def search_gaps(searches: DataFrame, matches: DataFrame, checkpoint=None) -> DataFrame:
    """Searches that no shop nearby could serve, by term and area, largest gap first.

    ``searches`` has ``request_id, client_id, lat, lng, query``, one row a search, and
    ``matches`` the shops found, ``request_id, shop_id``.  Areas are tenths of a degree.
    Matches are far more than searches, so they are only counted where they are found.
    ``checkpoint`` (a DataFrame -> DataFrame callable) keeps the counts, which ranking reads twice.
    """
    asked = searches.select("request_id", "client_id", F.array_join(query_tokens(F.col("query")), " ").alias("term"),
                            *(F.floor(F.col(c) * 10).cast("int").alias(f"area_{c}") for c in ("lat", "lng")))
    area = ["term", "area_lat", "area_lng"]
    served = matches.filter(F.col("shop_id").isNotNull()).select("request_id").distinct().withColumn("served", F.lit(True))
    counts = asked.join(served, "request_id", "left").groupBy(*area).agg(
        F.countDistinct("request_id").alias("searches"), F.countDistinct("client_id").alias("shoppers"),
        F.countDistinct(F.when(F.col("served").isNull(), F.col("request_id"))).alias("unmet"))
    shops = asked.join(matches.select("request_id", "shop_id"), "request_id").groupBy(*area).agg(F.countDistinct("shop_id").alias("shops"))
    gaps = counts.join(shops, area, "left").withColumn("shops", F.coalesce("shops", F.lit(0)))
    gaps = checkpoint(gaps) if checkpoint else gaps
    # Most terms are rare and tie on both counts, so their first letters split them further.
    bucket = F.struct((-F.col("unmet")).alias("unmet"), (-F.col("searches")).alias("searches"), F.left("term", F.lit(3)).alias("start"))
    return bucketed_row_number(gaps, [], [F.desc("unmet"), F.desc("searches"), *map(F.col, area)], bucket).select(
        *area, "searches", "shoppers", "unmet", "shops", "rank")
