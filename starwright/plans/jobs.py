"""Runnable jobs of the rental warehouse, each ``job(spark, source_dir) -> DataFrame``.

``source_dir`` holds the raw ``src_*`` Parquet tables.  Jobs that load the
warehouse write it under the session's checkpoint directory
(``spark.checkpoint.dir``), which a cluster points at shared storage; each
loaded warehouse gets its own folder there.  The load schedule is the
chain's: four loads at midnight on the dates in ``LOAD_TIMES`` after one
two-year calendar load.  Jobs that report on "the warehouse after four
loads" share one loaded warehouse per source folder within a process.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.common import LOW, ntz
from starwright.operators import checks
from starwright.operators.checks import apply_defaults
from starwright.operators.facts import attach_date_key
from starwright.operators.extract import (
    valid_rows,
    watermarks,
)
from starwright.operators.keys import assign_keys
from starwright.operators.scd2 import classify_changes, delta_conflicts, scd2_history
from starwright.plans import audits, change_feed, customer_days, fact_refresh, loads, rental, reports
from starwright.plans.warehouse import Warehouse
from starwright.session import checkpoint_root
from starwright.sources.raw import read_source, read_sources, snapshot_at
from starwright.sources.rules import STAGING

# The chain's load times (midnight), the calendar it loads first and the
# instant the point-in-time views look at.
LOAD_TIMES = ("2023-07-01 00:00:00", "2024-01-01 00:00:00", "2024-07-01 00:00:00", "2025-01-01 00:00:00")
CALENDAR_START, CALENDAR_DAYS = "2023-01-01", 730
AS_OF = "2024-03-15 00:00:00"
SNAPSHOTTED = ("src_inventory", "src_staff")

_LOADED: dict[tuple[str, str, str, str], Warehouse] = {}


# ----------------------------------------------------------------- locations

def new_warehouse(spark: SparkSession) -> Warehouse:
    """An empty warehouse in its own folder under the checkpoint folder."""
    return Warehouse(spark, f"{checkpoint_root(spark)}/warehouse-{uuid.uuid4().hex}")


def sources_at(spark: SparkSession, source_dir: str, run_ts: str) -> dict[str, DataFrame]:
    """The sources as a load at ``run_ts`` reads them (snapshotted tables at that time)."""
    raw = read_sources(spark, source_dir)
    for name in SNAPSHOTTED:
        raw[name] = snapshot_at(raw[name], run_ts)
    return raw


def _loaded(spark: SparkSession, source_dir: str, kind: str, build) -> Warehouse:
    key = (kind, source_dir, checkpoint_root(spark), spark.sparkContext.applicationId)
    if key not in _LOADED:
        wh = new_warehouse(spark)
        build(wh)
        _LOADED[key] = wh
    return _LOADED[key]


def loaded_warehouse(spark: SparkSession, source_dir: str, runs: int = 4) -> Warehouse:
    """Calendar plus the first ``runs`` full loads, loaded once per process."""

    def build(wh: Warehouse) -> None:
        loads.load_date(wh, CALENDAR_START, CALENDAR_DAYS)
        for ts in LOAD_TIMES[:runs]:
            loads.full_load(wh, sources_at(spark, source_dir, ts), ts)

    return _loaded(spark, source_dir, f"full_load_x{runs}", build)


def loaded_dimensions(spark: SparkSession, source_dir: str) -> Warehouse:
    """Both dimensions after four loads, without reading rentals or payments; loaded once per process."""

    def build(wh: Warehouse) -> None:
        for ts in LOAD_TIMES:
            loads.load_dimensions(wh, sources_at(spark, source_dir, ts), ts)

    return _loaded(spark, source_dir, "load_dimensions", build)


def staged_deltas_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """Four incremental staging runs (inventory and staff only), loaded once per process."""

    def build(wh: Warehouse) -> None:
        for ts in LOAD_TIMES:
            run = wh.begin("stage_incremental", ts)
            loads.stage_incremental(run, sources_at(spark, source_dir, ts), ts)
            run.commit()

    return _loaded(spark, source_dir, "staged_deltas", build)


def _by_load(wh: Warehouse, name: str) -> DataFrame:
    """Every committed version of ``name`` tagged with the load time of its run."""
    parts = [df.withColumn("load_ts", ntz(ts)) for ts, df in wh.history(name)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _at_load(wh: Warehouse, name: str, load_ts: str) -> DataFrame:
    for ts, df in wh.history(name):
        if ts == load_ts:
            return df
    raise KeyError(f"{name} was not loaded at {load_ts}")


# ------------------------------------------------------------------ staging

def _stage_one(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    wh = new_warehouse(spark)
    run = wh.begin(f"stage_{name}")
    quarantine = loads.stage_snapshot(run, name, read_source(spark, source_dir, STAGING[name].source))
    run.write("quarantine", quarantine)
    run.commit()
    return wh.table(name)


def stage_film(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid film catalogue rows, all 13 columns unchanged; invalid ones quarantined."""
    return _stage_one(spark, source_dir, "film")


def stage_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid cities: id and name."""
    return _stage_one(spark, source_dir, "city")


def stage_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid addresses: the four columns the warehouse uses."""
    return _stage_one(spark, source_dir, "address")


def stage_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid stores with their address id."""
    return _stage_one(spark, source_dir, "store")


def stage_rental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid rentals, six columns."""
    return _stage_one(spark, source_dir, "rental")


def stage_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid payments, duplicates and all."""
    return _stage_one(spark, source_dir, "payment")


def _delta_columns(name: str) -> list[str]:
    return ["load_ts", *STAGING[name].columns]


def stage_inventory_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four loads' inventory deltas, tagged with their load time."""
    wh = staged_deltas_warehouse(spark, source_dir)
    return _by_load(wh, "inventory").select(*_delta_columns("inventory"))


def stage_staff_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four loads' staff deltas, tagged with their load time."""
    wh = staged_deltas_warehouse(spark, source_dir)
    return _by_load(wh, "staff").select(*_delta_columns("staff"))


def watermark_advance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The watermark log after four staging loads."""
    return staged_deltas_warehouse(spark, source_dir).table("last_update")


def watermark_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Watermarks each table would use after the first two loads (film never logged)."""
    wh = staged_deltas_warehouse(spark, source_dir)
    log = _at_load(wh, "last_update", LOAD_TIMES[1])
    return watermarks(log, ["staging.inventory", "staging.staff", "staging.film"])


def update_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the staging tables after one staging run at the first load time."""
    wh = new_warehouse(spark)
    loads.update_staging(wh, sources_at(spark, source_dir, LOAD_TIMES[0]), LOAD_TIMES[0])
    return loads.row_counts(wh, rental.STAGING_TABLES)


def quarantine_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows set aside by the load at the last load time, with their first broken rule."""
    return _at_load(loaded_warehouse(spark, source_dir), "quarantine", LOAD_TIMES[3])


def delta_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids holding different rows within one load's delta (these reject the merge)."""
    parts = []
    for name in ("inventory", "staff"):
        key = STAGING[name].key
        deltas = delta_sequence(spark, source_dir, name)
        parts.append(
            delta_conflicts(deltas, key, by=["load_ts"]).select(
                "load_ts",
                F.lit(f"staging.{name}").alias("table_name"),
                F.col(key).cast("bigint").alias("id"),
                F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
            )
        )
    return parts[0].unionByName(parts[1])


def delta_sequence(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """All loads' deltas of an incremental table in one lazy DataFrame.

    Load k's watermark is the previous load time, as the log holds after
    each load commits, so the deltas need no intermediate tables: one scan
    of the snapshots joined with the (broadcast) table of load times.
    """
    table = STAGING[name]
    src = valid_rows(read_source(spark, source_dir, table.source), table, keep=["snapshot_ts"])
    steps = F.broadcast(audits.load_steps(spark, LOAD_TIMES))
    mark = F.coalesce(F.col("previous_ts"), ntz(LOW))
    changed = (F.col("deleted") > mark) | (F.col("last_update") > mark)
    return (
        src.join(steps, "snapshot_ts")
        .where(changed)
        .withColumnRenamed("snapshot_ts", "load_ts")
        .select(*_delta_columns(name))
    )


# --------------------------------------------------------------- dimensions

def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys 1001, 1002, ... for the distinct disc ids of the last snapshot."""
    ids = snapshot_at(read_source(spark, source_dir, "src_inventory"), LOAD_TIMES[3]).select(
        "inventory_id"
    ).distinct()
    return assign_keys(ids, "inventory_pk", ["inventory_id"], start_after=1000).select(
        "inventory_id", "inventory_pk"
    )


def after_first_load(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Table ``name`` as the first full load wrote it (the calendar as loaded)."""
    wh = loaded_warehouse(spark, source_dir)
    if name == "dim_date":
        return wh.table(name)
    return _at_load(wh, name, LOAD_TIMES[0])


def dim_inventory_initial(spark: SparkSession, source_dir: str) -> DataFrame:
    """The disc dimension after the first load."""
    return _at_load(loaded_dimensions(spark, source_dir), "dim_inventory", LOAD_TIMES[0])


def dim_staff_initial(spark: SparkSession, source_dir: str) -> DataFrame:
    """The employee dimension after the first load."""
    return _at_load(loaded_dimensions(spark, source_dir), "dim_staff", LOAD_TIMES[0])


def dim_inventory_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """The disc dimension after the second load's type 2 merge."""
    return _at_load(loaded_dimensions(spark, source_dir), "dim_inventory", LOAD_TIMES[1])


def dim_staff_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """The employee dimension after the second load's type 2 merge."""
    return _at_load(loaded_dimensions(spark, source_dir), "dim_staff", LOAD_TIMES[1])


def dim_inventory_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The disc dimension after four loads, each merged in turn."""
    return loaded_dimensions(spark, source_dir).table("dim_inventory")


def dim_staff_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The employee dimension after four loads, each merged in turn."""
    return loaded_dimensions(spark, source_dir).table("dim_staff")


def dim_inventory_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The disc dimension history rebuilt from all snapshots in one job."""
    film = valid_rows(read_source(spark, source_dir, "src_film"), STAGING["film"])
    deltas = delta_sequence(spark, source_dir, "inventory")
    return scd2_history(deltas, rental.inventory_enricher(film), rental.INVENTORY)


def dim_inventory_resync(spark: SparkSession, source_dir: str) -> DataFrame:
    """The disc dimension after four loads, repaired from the last full snapshot."""

    def build(wh: Warehouse) -> None:
        loaded = loaded_dimensions(spark, source_dir)
        run = wh.begin("copy")
        for name in ("film", "dim_inventory"):
            run.write(name, loaded.table(name))
        run.commit()
        snapshot = snapshot_at(read_source(spark, source_dir, "src_inventory"), LOAD_TIMES[3])
        loads.resync_dimension(wh, "dim_inventory", snapshot, LOAD_TIMES[3])

    return _loaded(spark, source_dir, "resync_inventory", build).table("dim_inventory")


def dimension_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every disc version that one of four loads added or closed, as published after that load."""
    wh = loaded_dimensions(spark, source_dir)
    change_feed.publish_changes(wh, "dim_staff")
    return change_feed.publish_changes(wh, "dim_inventory")


def dim_staff_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The employee dimension history rebuilt from all snapshots in one job."""
    locations = [
        valid_rows(read_source(spark, source_dir, STAGING[n].source), STAGING[n])
        for n in ("store", "address", "city")
    ]
    deltas = delta_sequence(spark, source_dir, "staff")
    return scd2_history(deltas, rental.staff_enricher(*locations), rental.STAFF)


def dim_inventory_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Disc versions valid at the reporting instant."""
    return reports.point_in_time(dim_inventory_history(spark, source_dir), AS_OF)


def dim_staff_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee versions valid at the reporting instant."""
    return reports.point_in_time(dim_staff_history(spark, source_dir), AS_OF)


def inventory_new_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Disc ids of the second load's delta that the dimension has never seen."""
    wh = loaded_dimensions(spark, source_dir)
    delta = _at_load(wh, "inventory", LOAD_TIMES[1])
    dim = _at_load(wh, "dim_inventory", LOAD_TIMES[0])
    return delta.select("inventory_id").distinct().join(dim.select("inventory_id"), "inventory_id", "left_anti")


def inventory_change_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """new / changed / deleted per disc of the second load's delta, and whether its film is staged."""
    wh = loaded_dimensions(spark, source_dir)
    delta = _at_load(wh, "inventory", LOAD_TIMES[1])
    dim = _at_load(wh, "dim_inventory", LOAD_TIMES[0])
    film = _at_load(wh, "film", LOAD_TIMES[1])
    classes = classify_changes(dim, delta, rental.INVENTORY)
    found = (
        delta.select("inventory_id", "film_id")
        .join(film.select("film_id").withColumn("_hit", F.lit(True)), "film_id", "left")
        .groupBy("inventory_id")
        .agg(F.max(F.coalesce("_hit", F.lit(False))).alias("film_found"))
    )
    return classes.join(found, "inventory_id").select("inventory_id", "change_class", "film_found").distinct()


def staff_change_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """new / changed / deleted per employee of the second load's delta, and whether the location is staged."""
    wh = loaded_dimensions(spark, source_dir)
    delta = _at_load(wh, "staff", LOAD_TIMES[1])
    dim = _at_load(wh, "dim_staff", LOAD_TIMES[0])
    locations = rental.store_locations(
        _at_load(wh, "store", LOAD_TIMES[1]),
        _at_load(wh, "address", LOAD_TIMES[1]),
        _at_load(wh, "city", LOAD_TIMES[1]),
    )
    classes = classify_changes(dim, delta, rental.STAFF)
    found = (
        delta.select("staff_id", "store_id")
        .join(locations.select("store_id").distinct().withColumn("_hit", F.lit(True)), "store_id", "left")
        .groupBy("staff_id")
        .agg(F.max(F.coalesce("_hit", F.lit(False))).alias("location_found"))
    )
    return classes.join(found, "staff_id").select("staff_id", "change_class", "location_found").distinct()


def apply_defaults_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first-load disc dimension with its validity columns restored from defaults."""
    dim = dim_inventory_initial(spark, source_dir).drop(
        "effective_date_from", "effective_date_to", "is_active"
    )
    defaults = {
        "effective_date_from": ntz(LOW),
        "effective_date_to": ntz("9999-01-01 00:00:00"),
        "is_active": F.lit(True),
    }
    return apply_defaults(dim, defaults, rental.INVENTORY.columns)


def scd2_invariants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Broken version rules in both dimensions after four loads."""
    wh = loaded_dimensions(spark, source_dir)
    return audits.scd2_invariants(
        wh.table("dim_inventory"), "dim_inventory", "inventory_id", "inventory_pk"
    ).unionByName(audits.scd2_invariants(wh.table("dim_staff"), "dim_staff", "staff_id", "staff_pk"))


# -------------------------------------------------------------------- facts

def dim_date_for_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar from the first to the last day of any staged rental, return or payment."""
    rentals, payments = _staged(spark, source_dir, "rental"), _staged(spark, source_dir, "payment")
    times = [rentals.select(F.col(c).alias("at")) for c in ("rental_date", "return_date")]
    times.append(payments.select(F.col("payment_date").alias("at")))
    ends = [t.agg(F.min("at").alias("lo"), F.max("at").alias("hi")) for t in times]
    span = ends[0].union(ends[1]).union(ends[2]).agg(
        F.to_date(F.min("lo")).alias("first"), F.datediff(F.max("hi"), F.min("lo")).alias("days")
    ).first()
    wh = new_warehouse(spark)
    if span["first"] is None:
        return rental.empty(spark, "dim_date")
    loads.load_date(wh, span["first"], span["days"])
    return wh.table("dim_date")


def date_key_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar keys of each staged rental's rental and return day."""
    rentals = valid_rows(read_source(spark, source_dir, "src_rental"), STAGING["rental"])
    calendar = rental.date_dimension(spark, CALENDAR_START, CALENDAR_DAYS)
    out = attach_date_key(rentals, calendar, "rental_date", "rental_date_fk", how="left")
    out = attach_date_key(out, calendar, "return_date", "return_date_fk", how="left")
    return out.select("rental_id", "rental_date_fk", "return_date_fk")


def fact_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payment fact after the first load."""
    return after_first_load(spark, source_dir, "fact_payment")


def fact_rental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rental fact after the first load."""
    return after_first_load(spark, source_dir, "fact_rental")


def full_load_first_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """One full load from empty layers; the rental fact it writes."""
    wh = new_warehouse(spark)
    loads.load_date(wh, CALENDAR_START, CALENDAR_DAYS)
    loads.full_load(wh, sources_at(spark, source_dir, LOAD_TIMES[0]), LOAD_TIMES[0])
    return wh.table("fact_rental")


def fact_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Core row counts after emptying both facts of a first load."""
    wh = new_warehouse(spark)
    loads.load_date(wh, CALENDAR_START, CALENDAR_DAYS)
    loads.full_load(wh, sources_at(spark, source_dir, LOAD_TIMES[0]), LOAD_TIMES[0])
    loads.fact_delete(wh)
    return loads.row_counts(wh, rental.CORE_TABLES)


def update_core(spark: SparkSession, source_dir: str) -> DataFrame:
    """Core row counts after a staging run and then a core run."""
    wh = new_warehouse(spark)
    loads.load_date(wh, CALENDAR_START, CALENDAR_DAYS)
    loads.update_staging(wh, sources_at(spark, source_dir, LOAD_TIMES[0]), LOAD_TIMES[0])
    loads.update_core(wh)
    return loads.row_counts(wh, rental.CORE_TABLES)


def core_single_table_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payment fact, rebuilt alone after only the disc dimension took the second load's changes."""
    wh = new_warehouse(spark)
    loads.load_date(wh, CALENDAR_START, CALENDAR_DAYS)
    loads.full_load(wh, sources_at(spark, source_dir, LOAD_TIMES[0]), LOAD_TIMES[0])
    loads.update_staging(wh, sources_at(spark, source_dir, LOAD_TIMES[1]), LOAD_TIMES[1])
    loads.load_core_table(wh, "dim_inventory")
    loads.load_core_table(wh, "fact_payment")
    return wh.table("fact_payment")


def full_load_current_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Watermarks and staged rows after a full load of the last snapshot that is given no load time."""
    wh = new_warehouse(spark)
    loads.load_date(wh, CALENDAR_START, CALENDAR_DAYS)
    loads.full_load(wh, sources_at(spark, source_dir, LOAD_TIMES[3]))
    staged = loads.row_counts(wh, loads.INCREMENTAL_TABLES).select(
        F.concat(F.lit("staging."), "table_name").alias("table_name"), F.col("row_count").alias("staged_rows")
    )
    return wh.table("last_update").join(staged, "table_name").select("table_name", "update_dt", "staged_rows")


def full_load_four_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rental fact written by the fourth full load."""
    return loaded_warehouse(spark, source_dir).table("fact_rental")


def load_run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each of four full loads read, set aside, staged, added, closed and could not resolve."""
    return loads.load_report(loaded_warehouse(spark, source_dir))


def fact_payment_four_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payment fact written by the fourth full load."""
    return loaded_warehouse(spark, source_dir).table("fact_payment")


def full_load_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Disc dimension after four loads where the third was stopped after staging and retried."""
    wh = new_warehouse(spark)
    loads.load_date(wh, CALENDAR_START, CALENDAR_DAYS)
    for i, ts in enumerate(LOAD_TIMES):
        if i == 2:
            stopped = wh.begin("full_load", ts)
            loads.stage(stopped, sources_at(spark, source_dir, ts), ts)
            # the attempt stops here, before its core step and before commit
        loads.full_load(wh, sources_at(spark, source_dir, ts), ts)
    return wh.table("dim_inventory")


def reset_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Disc dimension after four loads, a reset, a calendar load and a load at the last time."""
    wh = new_warehouse(spark)
    loads.load_date(wh, CALENDAR_START, CALENDAR_DAYS)
    for ts in LOAD_TIMES:
        loads.full_load(wh, sources_at(spark, source_dir, ts), ts)
    loads.reset(wh)
    loads.load_date(wh, CALENDAR_START, CALENDAR_DAYS)
    loads.full_load(wh, sources_at(spark, source_dir, LOAD_TIMES[3]), LOAD_TIMES[3])
    return wh.table("dim_inventory")


def in_time_payments(spark: SparkSession, source_dir: str) -> Warehouse:
    """The point-in-time payment fact and the payments it leaves out, from one table of lookups."""

    def build(out: Warehouse) -> None:
        wh = loaded_warehouse(spark, source_dir)
        names = ("payment", "rental", "dim_inventory", "dim_staff", "dim_date")
        run = out.begin("payments_in_time")
        payments = run.write("payments_in_time", rental.payments_in_time(*[wh.table(n) for n in names]))
        run.write("fact_payment", rental.in_time_fact_payment(payments))
        run.write("fact_payment_dropped", rental.set_aside(payments, STAGING["payment"].columns))
        run.commit()

    return _loaded(spark, source_dir, "payments_in_time", build)


def in_time_rentals(spark: SparkSession, source_dir: str) -> Warehouse:
    """The point-in-time rental fact and the rentals it leaves out, from one table of lookups."""

    def build(out: Warehouse) -> None:
        wh = loaded_warehouse(spark, source_dir)
        names = ("rental", "dim_inventory", "dim_staff", "dim_date")
        run = out.begin("rentals_in_time")
        rentals = run.write("rentals_in_time", rental.rentals_in_time(*[wh.table(n) for n in names]))
        run.write("fact_rental", rental.in_time_fact_rental(rentals, wh.table("payment"), wh.table("dim_date")))
        run.write("fact_rental_dropped", rental.set_aside(rentals, STAGING["rental"].columns))
        run.commit()

    return _loaded(spark, source_dir, "rentals_in_time", build)


def fact_payment_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment fact matching only the versions valid at payment time."""
    return in_time_payments(spark, source_dir).table("fact_payment")


def fact_payment_dropped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged payments that the point-in-time payment fact leaves out, each with its reason."""
    return in_time_payments(spark, source_dir).table("fact_payment_dropped")


def fact_rental_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rental fact matching only the versions valid at rental time."""
    return in_time_rentals(spark, source_dir).table("fact_rental")


def fact_rental_dropped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rentals that the point-in-time rental fact leaves out, each with its reason."""
    return in_time_rentals(spark, source_dir).table("fact_rental_dropped")


def refreshed_facts(spark: SparkSession, source_dir: str) -> Warehouse:
    """Point-in-time facts built after the third load and refreshed after the fourth."""

    def build(wh: Warehouse) -> None:
        loaded = loaded_warehouse(spark, source_dir)
        for ts in LOAD_TIMES[2:]:
            wh.follow(loaded, until=ts)
            fact_refresh.refresh(wh)

    return _loaded(spark, source_dir, "refreshed_facts", build)


def facts_refresh_after_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The point-in-time payment fact, brought up to date after the fourth load changed the dimensions."""
    return fact_refresh.stored(refreshed_facts(spark, source_dir), fact_refresh.PAYMENTS)


def unmatched_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows the first load's fact builds drop, per reason."""
    first = [
        after_first_load(spark, source_dir, n)
        for n in ("payment", "rental", "dim_inventory", "dim_staff", "dim_date")
    ]
    return audits.unmatched_fact_rows(*first)


def core_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Constraint violations of the core tables after four loads (all zero when sound)."""
    wh = loaded_warehouse(spark, source_dir)
    return audits.core_integrity({name: wh.table(name) for name in rental.CORE_TABLES})


def payment_fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly staged payments against the fourth load's payment fact."""
    wh = loaded_warehouse(spark, source_dir)
    return audits.payment_fact_reconciliation(wh.table("payment"), wh.table("fact_payment"))


# ------------------------------------------------------------------- checks

def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_sources(spark, source_dir)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every column staging requires, over whole source tables."""
    raw = _raw(spark, source_dir)
    parts = [
        checks.null_counts(raw[t.source], t.source, [c for c in t.columns if c in t.required])
        for t in STAGING.values()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values held more than once (per snapshot for snapshotted sources)."""
    raw = _raw(spark, source_dir)
    parts = []
    for t in STAGING.values():
        within = "snapshot_ts" if t.source in SNAPSHOTTED else None
        parts.append(checks.duplicate_keys(raw[t.source], t.source, t.key, within))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Foreign keys of the source tables: child table, column, parent table, column.
REFERENCES = (
    ("src_inventory", "film_id", "src_film", "film_id"),
    ("src_inventory", "store_id", "src_store", "store_id"),
    ("src_staff", "store_id", "src_store", "store_id"),
    ("src_store", "address_id", "src_address", "address_id"),
    ("src_address", "city_id", "src_city", "city_id"),
    ("src_rental", "inventory_id", "src_inventory", "inventory_id"),
    ("src_rental", "staff_id", "src_staff", "staff_id"),
    ("src_payment", "staff_id", "src_staff", "staff_id"),
    ("src_payment", "rental_id", "src_rental", "rental_id"),
)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan references per foreign key, rows and distinct values."""
    raw = _raw(spark, source_dir)
    parts = [
        checks.orphan_references(
            raw[child], col, raw[parent], pcol, f"{child}.{col}", f"{parent}.{pcol}"
        )
        for child, col, parent, pcol in REFERENCES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_widths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Over-long text values per bounded staging column."""
    raw = _raw(spark, source_dir)
    parts = [
        checks.width_violations(raw[t.source], t.source, t.widths)
        for t in STAGING.values()
        if t.widths
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def vanished_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids removed from a snapshotted source between consecutive loads."""
    return audits.vanished_rows(
        read_source(spark, source_dir, "src_inventory"), "src_inventory", "inventory_id", LOAD_TIMES
    ).unionByName(
        audits.vanished_rows(read_source(spark, source_dir, "src_staff"), "src_staff", "staff_id", LOAD_TIMES)
    )


def watermark_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes the watermark rule misses or keeps re-extracting."""
    return audits.watermark_anomalies(
        read_source(spark, source_dir, "src_inventory"), "src_inventory", "inventory_id", LOAD_TIMES
    ).unionByName(
        audits.watermark_anomalies(
            read_source(spark, source_dir, "src_staff"), "src_staff", "staff_id", LOAD_TIMES
        )
    )


# ------------------------------------------------------------------ reports

def revenue_by_month_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per month and film rating on the fourth load's star schema."""
    wh = loaded_warehouse(spark, source_dir)
    return reports.revenue_by_month_rating(wh.table("fact_payment"), wh.table("dim_inventory"))


def revenue_by_city_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per city of the taking employee's store, per month."""
    wh = loaded_warehouse(spark, source_dir)
    return reports.revenue_by_city_month(wh.table("fact_payment"), wh.table("dim_staff"))


def rentals_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals per year and weekday."""
    wh = loaded_warehouse(spark, source_dir)
    return reports.rentals_by_weekday(wh.table("fact_rental"), wh.table("dim_date"))


def staff_revenue_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees ranked by revenue within their city."""
    wh = loaded_warehouse(spark, source_dir)
    return reports.staff_revenue_rank(wh.table("fact_payment"), wh.table("dim_staff"))


def top_films_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten films by revenue per quarter."""
    wh = loaded_warehouse(spark, source_dir)
    return reports.top_films_by_revenue(wh.table("fact_payment"), wh.table("dim_inventory"), wh.table("dim_date"))


def inventory_utilization_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discs on the books at each month end, discs rented in the month, and the share."""
    wh = loaded_warehouse(spark, source_dir)
    return reports.inventory_utilization_by_month(
        wh.table("fact_rental"), wh.table("dim_inventory"), "2023-01-01", 24
    )


def unpaid_rentals_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpaid rentals per month from the rental fact."""
    wh = loaded_warehouse(spark, source_dir)
    return reports.unpaid_rentals_by_month(wh.table("fact_rental"))


def _staged(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return valid_rows(read_source(spark, source_dir, STAGING[name].source), STAGING[name])


def late_returns_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of returned rentals kept past the film's rental duration, per month."""
    inventory = snapshot_at(read_source(spark, source_dir, "src_inventory"), LOAD_TIMES[3])
    return reports.late_returns_by_month(
        _staged(spark, source_dir, "rental"), inventory, _staged(spark, source_dir, "film")
    )


def open_rentals_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discs out on rental at each month end of the two reporting years."""
    return reports.open_rentals_month_end(_staged(spark, source_dir, "rental"), "2023-01-01", 24)


def customer_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per customer and month with the customer's rank in the month."""
    return reports.customer_monthly_revenue(_staged(spark, source_dir, "payment"))


def approx_distinct_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct paying customers per month."""
    return reports.approx_distinct_customers_monthly(_staged(spark, source_dir, "payment"))


def payment_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of payment amounts per month."""
    return reports.payment_amount_quantiles(_staged(spark, source_dir, "payment"))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who keep renting, by month of their first rental and months since."""
    return reports.customer_cohort_retention(_staged(spark, source_dir, "rental"))


def rentals_while_disc_out(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals of discs that were still recorded as out."""
    return audits.rentals_while_disc_out(_staged(spark, source_dir, "rental"))


def films_rented_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten films whose customers overlap most with each film's own."""
    return reports.films_rented_together(
        _staged(spark, source_dir, "rental"), dim_inventory_history(spark, source_dir)
    )


def revenue_at_every_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by quarter, city and rating with all subtotals, on the fourth load's star schema."""
    wh = loaded_warehouse(spark, source_dir)
    names = ("fact_payment", "dim_inventory", "dim_staff", "dim_date")
    return reports.revenue_at_every_level(*[wh.table(name) for name in names])


def distinct_customers_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct paying customers per week, month and year, from daily summaries stored load by load."""
    wh, payments = new_warehouse(spark), _staged(spark, source_dir, "payment")
    bounds = (None, *LOAD_TIMES[:3], None)
    for start, end in zip(bounds, bounds[1:]):
        new = payments if start is None else payments.where(F.col("payment_date") >= ntz(start))
        customer_days.add_payments(wh, new if end is None else new.where(F.col("payment_date") < ntz(end)))
    return customer_days.distinct_customers(wh)


def addresses_written_two_ways(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address texts that were probably entered twice in different spellings."""
    return audits.addresses_written_two_ways(_staged(spark, source_dir, "address"))


def peak_discs_out(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most discs of each film ever out at one time, against the discs owned then."""
    return reports.peak_discs_out(_staged(spark, source_dir, "rental"), dim_inventory_history(spark, source_dir))
