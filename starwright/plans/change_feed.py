"""What each load changed in a dimension, published for copies that follow it.

``publish_changes`` compares each committed state of a dimension with the one
before and adds the difference to a log, one run per state.  A load that
stopped midway committed no state, so nothing of it is published; a state
that was published is recognised by its run's label, so calling it again, or
after a stop, publishes nothing twice.  A follower applies the rows of one
load at a time: it adds the inserted versions and overwrites the closed ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.common import ntz
from starwright.operators.scd2 import version_changes
from starwright.plans import rental
from starwright.plans.warehouse import Warehouse


def _last_reset(wh: Warehouse) -> int:
    return wh.manifest().where("label = 'reset'").agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]


def publish_changes(wh: Warehouse, name: str) -> DataFrame:
    """Publish all changes of dimension ``name`` that are not published yet; return ``changes``."""
    reset = _last_reset(wh)
    manifest = {r["seq"]: r for r in wh.manifest().collect()}
    published = {r["label"] for r in manifest.values()}
    before = rental.empty(wh.spark, name)
    for seq, after in wh.versions(name):
        if seq <= reset:
            continue
        label = f"publish_{name}:{seq}"
        if label not in published:
            load_ts = manifest[seq]["run_ts"]
            run = wh.begin(label, load_ts)
            time = F.lit(None).cast("timestamp_ntz") if load_ts is None else ntz(load_ts)
            found = version_changes(before, after, rental.DIMENSIONS[name])
            run.write(f"{name}_changes", found.select(time.alias("load_ts"), "*"))
            run.commit()
        before = after
    return changes(wh, name)


def changes(wh: Warehouse, name: str) -> DataFrame:
    """``load_ts, change`` and the version as it was right after that load, for every published change.

    ``load_ts`` is NULL for runs without a load time.  A reset empties the
    dimension and restarts its keys, so only changes since then are listed;
    followers start empty too.
    """
    schema = f"load_ts timestamp_ntz, change string, {rental.SCHEMAS[name]}"
    return wh.log(f"{name}_changes", schema, after=_last_reset(wh))
