"""Streams read the log however it is stored; write steps store all that they compute."""

import os

import pytest
from pyspark.sql import functions as F
from trialcart.operators.joins import join_small_side
from trialcart.plans import accounts, ingest
from trialcart.sources import feeds
from trialcart.sources.tables import load_table


@pytest.fixture
def store(spark, data_dir, tmp_path):
    """A copy of the smallest tables by links, without the log."""
    source = os.path.join(data_dir, "sf0.001")
    for name in os.listdir(source):
        if name != "api_requests.parquet":
            os.symlink(os.path.join(source, name), tmp_path / name)
    return source, str(tmp_path)


def test_ingestion_writes_typed_feeds(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    ingest.write_ingest(spark, root, str(tmp_path / "out"))
    searches = spark.read.parquet(str(tmp_path / "out/feeds/location_searches"))
    assert dict(searches.dtypes)["lat"] == "double" and searches.count() > 0
    assert sorted(os.listdir(tmp_path / "out/feeds")) == sorted(ingest.TYPED_FEEDS)


def test_onboarded_couriers_reach_both_tables(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    accepted = accounts.master_data_changes(spark, root)["new_couriers"].collect()
    accounts.write_master_data(spark, root, str(tmp_path / "out"))
    couriers = spark.read.parquet(str(tmp_path / "out/couriers"))
    new = couriers.join(load_table(spark, root, "couriers").select("id"), "id", "left_anti")
    assert sorted(r.phone for r in new.collect()) == sorted(r.phone for r in accepted)
    places = spark.read.parquet(str(tmp_path / "out/addresses")).join(
        new.select(F.col("id").alias("delivery_partner_id")), "delivery_partner_id")
    assert places.count() == sum(r.has_address for r in accepted) > 0
    assert couriers.select("id").distinct().count() == couriers.count()


def test_listed_sizes_keep_their_blanks(spark):
    log = spark.createDataFrame([("r", 1, None, "GET", "/api/products/company/:companyId",
                                  '{"companyId": "7", "sizes": "M ,, L", "categoryIds": " 4 , "}', None)],
                                "request_id string, seq long, received_at timestamp_ntz, method string, path string, "
                                "params string, body string")
    row = feeds.catalog_requests(log).first()
    assert row.sizes == ["M ", " L"] and row.category_ids == [4]


@pytest.mark.parametrize("most", [0, 100])
def test_both_joins_of_a_small_side_agree(spark, most):
    big, small = spark.range(50).withColumn("k", F.col("id") % 5), spark.range(3).toDF("k")
    assert join_small_side(big, small, "k", max_rows=most).count() == 30
