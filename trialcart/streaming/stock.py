"""Continuous stock keeping: reservations and restocks with per-item state.

Each micro-batch turns new order lines into reservations and the returned
items of accepted settlements into restocks, and applies them in arrival
order from the stock that earlier batches left.  The state is one row for
every item touched so far; a batch writes only the rows of the items it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trialcart.operators import orders
from trialcart.operators.joins import join_small_side
from trialcart.operators.stock import move_stock, stock_events, stock_totals
from trialcart.session import reliable_checkpoint
from trialcart.sources import feeds
from trialcart.sources.requests import validate_requests
from trialcart.streaming.common import KeyedState, deduplicated, use_rocksdb_state
from trialcart.streaming.ingest import stream_writer
from trialcart.streaming.outbox import BilledIds

STATE_SCHEMA = "item_id bigint, reserved_lines bigint, refused_lines bigint, returned_qty bigint, remaining int"
COUNTS = ("reserved_lines", "refused_lines", "returned_qty")


def start_stock_keeping(spark: SparkSession, stream: DataFrame, items: DataFrame, shops: DataFrame,
                        out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts the stream; ``final_stock_state`` reads what it knows under ``out_root``."""
    use_rocksdb_state(spark)
    state = KeyedState(spark, f"{out_root}/state", STATE_SCHEMA, "item_id")
    billed = BilledIds(spark, out_root)
    cut = reliable_checkpoint(spark)
    stored = items.select(F.col("id").alias("item_id"), "qty")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        validated = validate_requests(batch)
        decided = billed.decide(feeds.settlements(validated), shops, batch_id)
        lines = orders.resolve_cart_items(orders.flatten_order_requests(feeds.order_requests(validated)))
        moves = stock_events(lines, decided).persist()
        touched = moves.select("item_id").distinct()
        before = cut(join_small_side(state.read_before(batch_id), touched, "item_id"))
        stock = (join_small_side(stored, touched, "item_id")
                 .join(before.select("item_id", "remaining", F.lit(True).alias("moved")), "item_id", "left")
                 .select("item_id", F.when(F.col("moved"), F.col("remaining")).otherwise(F.col("qty")).alias("qty")))
        now = stock_totals(move_stock(moves, stock))
        after = now.alias("n").join(before.alias("b"), "item_id", "left").select(
            "item_id", *((F.coalesce(f"b.{c}", F.lit(0)) + F.col(f"n.{c}")).alias(c) for c in COUNTS), "n.remaining")
        state.write(after, batch_id)
        moves.unpersist()
        batch.unpersist()

    return stream_writer(deduplicated(stream), checkpoint, available_now).foreachBatch(sink).start()


def final_stock_state(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest state of every item the stream has touched."""
    return KeyedState(spark, f"{out_root}/state", STATE_SCHEMA, "item_id").read_before(None).select(
        "item_id", *COUNTS, F.col("remaining").alias("final_qty"))
