"""Streaming outboxes: order events, bill events, and room fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trialcart.operators import events, orders, settlement
from trialcart.operators.joins import join_small_side
from trialcart.session import reliable_checkpoint
from trialcart.sources import feeds
from trialcart.sources.requests import validate_requests
from trialcart.streaming.common import BatchFolders, KeyedState, deduplicated, use_rocksdb_state
from trialcart.streaming.ingest import stream_writer

ORDER_EVENTS_SCHEMA = ("request_id string, group_pos int, company_pos int, room string, event string, "
                       "client_id bigint, status string")
BILL_EVENTS_SCHEMA = "request_id string, room string, event string, payload string"
PUSH_SCHEMA = ("request_id string, group_pos int, company_id bigint, device_id string, token string, "
               "message string")
ROUTED_SCHEMA = ("request_id string, group_pos int, company_pos int, room string, event string, "
                 "received_at timestamp_ntz, socket_id string")
UPDATES_SCHEMA = "request_id string, trynbuy_id bigint, room string, event string, payload string"
BILLED_SCHEMA = "billed_id string"


def start_order_events(spark: SparkSession, stream: DataFrame, out_root: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """One ``checkout:success`` per new order and shop, appended exactly once."""
    use_rocksdb_state(spark)
    asked = feeds.order_requests(validate_requests(deduplicated(stream)))
    outbox = BatchFolders(spark, f"{out_root}/outbox")

    def sink(batch: DataFrame, batch_id: int) -> None:
        outbox.write(events.order_events(batch), batch_id)

    return stream_writer(asked, checkpoint, available_now).foreachBatch(sink).start()


def billed_ids(settlements: DataFrame) -> DataFrame:
    """``(request_id, billed_id)``: the order and the transaction of each settlement, as far as it names them."""
    ids = F.array(F.concat(F.lit("order "), F.col("trynbuy_id").cast("string")),
                  F.concat(F.lit("transaction "), F.col("transaction_id")))
    return settlements.select("request_id", F.explode(F.array_compact(ids)).alias("billed_id"))


def decide_with_history(batch: DataFrame, shops: DataFrame, billed: DataFrame, checkpoint=None) -> DataFrame:
    """Settlement decisions for one micro-batch, given the ``billed_id`` of all bills of earlier batches.

    A billed settlement whose order or transaction was billed before is rejected;
    the rest are decided among themselves in arrival order.
    """
    asked = billed_ids(batch.filter(F.coalesce(F.size("kept_items") > 0, F.lit(False))))
    # The batch is the small side: earlier ids are read once and not shuffled.
    clash = join_small_side(billed, asked, "billed_id").select("request_id").distinct()
    if checkpoint:
        clash = checkpoint(clash)
    fresh = batch.join(clash, "request_id", "left_anti")
    decided = settlement.decide_settlements(fresh, shops, checkpoint)
    rejected = (batch.join(clash, "request_id", "left_semi")
                .withColumn("billed", F.lit(True)).withColumn("reason", F.lit("repeated_order_or_transaction"))
                .withColumn("accepted", F.lit(False)))
    return decided.unionByName(rejected)


class BilledIds:
    """Orders and transactions that the stream has billed, kept from batch to batch."""

    def __init__(self, spark: SparkSession, out_root: str):
        self.spark, self.state = spark, KeyedState(spark, f"{out_root}/billed_ids", BILLED_SCHEMA, "billed_id")

    def decide(self, settlements: DataFrame, shops: DataFrame, batch_id: int) -> DataFrame:
        """Decisions for the settlements of a batch; ids of its bills are billed from the next batch on."""
        cut = reliable_checkpoint(self.spark)
        decided = cut(decide_with_history(settlements, shops, self.state.read_before(batch_id), cut))
        self.state.write(billed_ids(decided.filter("accepted AND billed")).select("billed_id"), batch_id)
        return decided


def start_bill_events(spark: SparkSession, stream: DataFrame, shops: DataFrame, out_root: str,
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """One empty ``bill:success`` per created bill, appended exactly once.

    Billed orders and transactions are kept as state, so that a repeated one in a
    later batch is rejected.
    """
    use_rocksdb_state(spark)
    sets = feeds.settlements(validate_requests(deduplicated(stream)))
    outbox = BatchFolders(spark, f"{out_root}/outbox")
    billed = BilledIds(spark, out_root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        bills = billed.decide(batch, shops, batch_id).filter("accepted AND billed")
        outbox.write(events.bill_events(bills), batch_id)
        batch.unpersist()

    return stream_writer(sets, checkpoint, available_now).foreachBatch(sink).start()


def start_push_outbox(spark: SparkSession, stream: DataFrame, largest_number: int | None, targets: DataFrame,
                      out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """A push message per new order, shop and admin device, appended exactly once.

    Order numbers go on after ``largest_number`` from batch to batch; the last one
    given is kept as state.
    """
    use_rocksdb_state(spark)
    asked = feeds.order_requests(validate_requests(deduplicated(stream)))
    outbox = BatchFolders(spark, f"{out_root}/outbox")
    numbers = BatchFolders(spark, f"{out_root}/largest_number")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        known = numbers.read_last(batch_id, "largest int").first()
        largest = known[0] if known else largest_number or 0
        numbered = orders.assign_serial_numbers(orders.new_orders(batch), largest)
        outbox.write(events.push_outbox(events.order_events(batch), numbered, targets), batch_id)
        numbers.write(batch.agg((F.coalesce(F.sum(F.size("o.groups")), F.lit(0)) + largest).cast("int").alias("largest")),
                      batch_id)
        batch.unpersist()

    return stream_writer(asked, checkpoint, available_now).foreachBatch(sink).start()


def start_routed_events(spark: SparkSession, stream: DataFrame, shops: DataFrame, members: DataFrame, out_root: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Order and bill events, one row for each connection in the room at that time (``events.room_members``)."""
    use_rocksdb_state(spark)
    outbox = BatchFolders(spark, f"{out_root}/outbox")
    billed = BilledIds(spark, out_root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        bills = billed.decide(feeds.settlements(batch), shops, batch_id).filter("accepted AND billed")
        sent = (events.order_events(feeds.order_requests(batch)).drop("client_id", "status")
                .unionByName(events.bill_events(bills).drop("payload"), allowMissingColumns=True)
                .join(batch.select("request_id", "received_at"), "request_id"))
        outbox.write(events.route_events(sent, members), batch_id)
        batch.unpersist()

    return stream_writer(validate_requests(deduplicated(stream)), checkpoint, available_now).foreachBatch(sink).start()


def start_order_updates(spark: SparkSession, reads: DataFrame, packing_views: DataFrame, out_root: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """An order's packing document to its shopper's room for every read of it, appended exactly once."""
    use_rocksdb_state(spark)
    outbox = BatchFolders(spark, f"{out_root}/outbox")

    def sink(batch: DataFrame, batch_id: int) -> None:
        outbox.write(events.order_update_feed(batch, packing_views), batch_id)

    return stream_writer(deduplicated(reads), checkpoint, available_now).foreachBatch(sink).start()


def outbox_rows(spark: SparkSession, out_root: str, schema: str) -> DataFrame:
    return BatchFolders(spark, f"{out_root}/outbox").read_all(schema).drop("batch_id")
