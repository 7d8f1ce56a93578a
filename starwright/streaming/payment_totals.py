"""Daily payment totals from a payment stream with late and replayed rows.

A row exactly equal to one already seen counts once, however late it
arrives, so the stream is deduplicated on all six columns with no event-time
watermark; that state holds every distinct row, which is why a large
deployment should run it on the RocksDB state store.  A payment id seen
again with other values is another row.  The per-day totals are kept in
complete mode (one row per day) and each micro-batch publishes them as one
committed warehouse run, so a replayed batch only republishes the same
totals and a restart resumes from the stream's checkpoint without counting
anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starwright.plans.warehouse import Warehouse
from starwright.session import keep_state_on_disk

PAYMENT_COLUMNS = ("payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date")


def daily_totals(stream: DataFrame) -> DataFrame:
    """Streaming per-day count and exact sum of distinct payment rows."""
    distinct = stream.select(*PAYMENT_COLUMNS).dropDuplicates(list(PAYMENT_COLUMNS))
    return distinct.groupBy(F.to_date("payment_date").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.sum("amount").cast("decimal(20,2)").alias("amount"),
    )


def publish_totals(wh: Warehouse, totals: DataFrame, batch_id: int) -> None:
    """Publish one micro-batch's complete totals as a committed run."""
    run = wh.begin(f"payment_totals:{batch_id}")
    run.write("payment_daily_totals", totals)
    run.commit()


def start_daily_totals(
    stream: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the totals stream; ``checkpoint`` keeps its progress and state across restarts."""
    keep_state_on_disk(stream.sparkSession)
    writer = (
        daily_totals(stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: publish_totals(wh, batch, batch_id))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
