"""Feed a versioned dimension's type 2 merge from a stream of source snapshots.

Each micro-batch carries source rows read at one or more load times
(``snapshot_ts``) of an incremental table: discs for ``dim_inventory`` or
employees for ``dim_staff``.  Per load time, in order, the batch handler does
what a scheduled incremental load does: read the table's watermark from the
committed log, keep the valid rows changed since it, merge them into the
dimension, log the load time and set invalid rows aside, then commit all of it
as one warehouse run.

A snapshot may arrive over several micro-batches.  Every part joins the parts
before it, and their union is merged into the dimension as it was before the
snapshot began.  So the dimension always equals one merge of all that has
arrived, surrogate keys and conflict checks included.  Each part costs one
merge; triggers large enough for a snapshot keep that to one.

The run is labelled with the stream's batch id, so a batch that Spark replays
after a restart (its writes committed, its stream commit not yet) is
recognised and skipped: every part is merged exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starwright.functions.common import ntz, ntz_text
from starwright.operators.extract import (
    advance_watermark,
    changed_since,
    quarantined_rows,
    valid_rows,
    watermark_value,
)
from starwright.operators.scd2 import Enrich, Scd2Spec, scd2_merge
from starwright.plans import rental
from starwright.plans.warehouse import Warehouse
from starwright.sources.rules import STAGING, WATERMARK_NAMES


@dataclass(frozen=True)
class Feed:
    """Which staging table feeds which dimension, and how its rows are looked up."""

    staging: str
    dimension: str
    spec: Scd2Spec
    enrich: Enrich


def inventory_feed(film: DataFrame) -> Feed:
    """Discs into ``dim_inventory``, with attributes from the staged films."""
    return Feed("inventory", "dim_inventory", rental.INVENTORY, rental.inventory_enricher(film))


def staff_feed(store: DataFrame, address: DataFrame, city: DataFrame) -> Feed:
    """Employees into ``dim_staff``, with their store's staged location."""
    return Feed("staff", "dim_staff", rental.STAFF, rental.staff_enricher(store, address, city))


def merge_snapshot_batch(wh: Warehouse, feed: Feed, batch: DataFrame, batch_id: int) -> None:
    """Apply every load time held by one micro-batch, each as one committed run.

    Raises ``ValueError`` for rows of a snapshot older than the newest merged one.
    """
    stream = f"{feed.dimension}_stream:"
    runs = wh.manifest().where(F.col("label").startswith(stream)).select("seq", "label", "run_ts").collect()
    done = {r["label"] for r in runs}
    first_seq: dict[str, int] = {}
    for r in runs:
        first_seq[r["run_ts"]] = min(r["seq"], first_seq.get(r["run_ts"], r["seq"]))
    newest = max(first_seq, default="")
    times = [r[0] for r in batch.select("snapshot_ts").distinct().orderBy("snapshot_ts").collect()]
    for index, ts in enumerate(times):
        label = f"{stream}{batch_id}:{index}"
        if label in done:
            continue
        if ntz_text(ts) < newest:
            raise ValueError(f"rows of snapshot {ts} arrived after snapshot {newest} was merged")
        snapshot = batch.where(F.col("snapshot_ts") == ntz(ts))
        _merge_part(wh, feed, snapshot, ts, label, first_seq.get(ntz_text(ts)))


def _merge_part(wh: Warehouse, feed: Feed, part: DataFrame, ts, label: str, began: int | None) -> None:
    """Merge one part of a snapshot; ``began`` is the run that merged its first part, if any."""
    table, name = STAGING[feed.staging], WATERMARK_NAMES[feed.staging]

    def before(table_name: str) -> DataFrame:
        return wh.table_or(table_name, rental.empty(wh.spark, table_name), before=began)

    run = wh.begin(label, ts)
    log = before("last_update")
    delta = changed_since(valid_rows(part, table), watermark_value(log, name))
    rejected = quarantined_rows(part, table, table.source)
    if began is not None:
        delta = run.read(feed.staging).unionByName(delta)
        rejected = run.read("quarantine").unionByName(rejected)
    delta = run.write(feed.staging, delta)
    run.write("quarantine", rejected)
    run.write(feed.dimension, scd2_merge(before(feed.dimension), delta, feed.enrich, feed.spec))
    run.write("last_update", advance_watermark(log, name, ts))
    run.commit()


def start_dimension_merge(
    stream: DataFrame, feed: Feed, wh: Warehouse, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the merge stream; ``checkpoint`` keeps its progress across restarts."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: merge_snapshot_batch(wh, feed, batch, batch_id)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
