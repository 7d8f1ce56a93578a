"""Staging and core runs of the rental warehouse, and the full load.

``update_staging`` replaces six snapshot tables with the valid rows of their
sources, replaces the inventory and staff tables with the rows changed since
each table's watermark, quarantines invalid source rows and appends one
watermark row per incremental table.  ``update_core`` merges both
dimensions from the staged deltas and rebuilds both facts from scratch.
``full_load`` does both as one run.  Every call writes a fresh run directory
and commits it at the end, so a stopped call changes nothing visible.

``full_load`` also writes ``load_summary``, one row per core table with what the
load read, set aside, staged, added and closed.  These numbers are counted
while the tables are written, so no table is read again for them.

Incremental sources are passed in as they read at load time (for a source
kept as snapshots, the snapshot of that time).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.common import parse_ntz
from starwright.operators.checks import duplicate_keys
from starwright.operators.extract import (
    advance_watermark,
    changed_since,
    quarantined_rows,
    valid_rows,
    watermark_values,
)
from starwright.operators.scd2 import scd2_merge, scd2_resync
from starwright.plans import rental
from starwright.plans.audits import unmatched_fact_rows, unresolved_keys
from starwright.plans.warehouse import Run, Warehouse
from starwright.sources.rules import (
    INCREMENTAL_TABLES,
    SNAPSHOT_TABLES,
    STAGING,
    WATERMARK_NAMES,
)


def stage_snapshot(run: Run, name: str, src: DataFrame) -> DataFrame:
    """Replace staging table ``name`` with the valid rows of ``src``; return its quarantine."""
    table = STAGING[name]
    run.write(name, valid_rows(src, table))
    return quarantined_rows(src, table, table.source)


def incremental_tables(
    run: Run, sources: Mapping[str, DataFrame], run_ts
) -> tuple[dict[str, DataFrame], list[DataFrame]]:
    """Deltas of inventory and staff since their watermarks, and the advanced log.

    Returns the tables to write (both deltas and ``last_update``) and the
    quarantine parts.  Each table's watermark comes from the committed log;
    the log gains one row per table at ``run_ts``, even for an empty delta.
    """
    spark = run.spark
    log = run.read_or("last_update", rental.empty(spark, "last_update"))
    marks = watermark_values(log, [WATERMARK_NAMES[n] for n in INCREMENTAL_TABLES])
    tables: dict[str, DataFrame] = {}
    quarantine = []
    new_log = log
    for name in INCREMENTAL_TABLES:
        table = STAGING[name]
        src = sources[table.source]
        delta = changed_since(valid_rows(src, table), marks[WATERMARK_NAMES[name]])
        tables[name] = run.counting(name, delta)
        # the quarantine reads the whole source, while the watermark lets the delta's scan skip parts of it
        read = run.counting(f"read {name}", src)
        quarantine.append(run.counting(f"invalid {name}", quarantined_rows(read, table, table.source)))
        new_log = advance_watermark(new_log, WATERMARK_NAMES[name], run_ts)
    tables["last_update"] = new_log
    return tables, quarantine


def stage_incremental(run: Run, sources: Mapping[str, DataFrame], run_ts) -> None:
    """Replace staging inventory and staff with their deltas, set invalid rows aside and log the load."""
    tables, parts = incremental_tables(run, sources, run_ts)
    tables["quarantine"] = parts[0]
    for part in parts[1:]:
        tables["quarantine"] = tables["quarantine"].unionByName(part)
    run.write_all(tables)


def stage(run: Run, sources: Mapping[str, DataFrame], run_ts, snapshots: Sequence[str] = SNAPSHOT_TABLES) -> None:
    """Write ``snapshots``, both deltas, the log and the quarantine into ``run``, concurrently."""
    tables: dict[str, DataFrame] = {}
    quarantine = []
    for name in snapshots:
        table = STAGING[name]
        src = sources[table.source]
        tables[name] = run.counting(name, valid_rows(src, table))
        quarantine.append(run.counting(f"invalid {name}", quarantined_rows(src, table, table.source)))
    incremental, parts = incremental_tables(run, sources, run_ts)
    tables.update(incremental)
    tables["quarantine"] = reduce(DataFrame.unionByName, quarantine + parts)
    run.write_all(tables)


# Dimensions and the staging tables that feed them.
DELTAS = {"dim_inventory": "inventory", "dim_staff": "staff"}
# Facts and the staged events they hold.
FACTS = {"fact_payment": "payment", "fact_rental": "rental"}


def _enricher(run: Run, dimension: str):
    """The lookups that complete a row of ``dimension``, in the staged tables."""
    if dimension == "dim_inventory":
        return rental.inventory_enricher(run.read("film"))
    return rental.staff_enricher(run.read("store"), run.read("address"), run.read("city"))


def core_table(run: Run, name: str) -> DataFrame:
    """What a core run makes of dimension or fact ``name``, from the staged tables.

    A dimension is its last state merged with the staged delta; a fact is
    built afresh from the staged events and both dimensions.
    """

    def last(table: str) -> DataFrame:
        return run.read_or(table, rental.empty(run.spark, table))

    if name in DELTAS:
        return scd2_merge(last(name), run.read(DELTAS[name]), _enricher(run, name), rental.DIMENSIONS[name])
    payment, rentals = run.read("payment"), run.read("rental")
    dimensions = last("dim_inventory"), last("dim_staff"), last("dim_date")
    if name == "fact_payment":
        return rental.build_fact_payment(payment, rentals, *dimensions)
    if name == "fact_rental":
        return rental.build_fact_rental(rentals, payment, *dimensions)
    raise ValueError(f"{name} is not a dimension or fact that a core run loads")


def merge_dimensions(run: Run) -> None:
    """Merge the staged inventory and staff deltas into both dimensions (concurrently)."""
    run.write_all({name: partial(_counted_merge, run, name) for name in DELTAS})


def _counted_merge(run: Run, name: str) -> DataFrame:
    """The merged dimension, counting the versions that the merge adds and closes."""
    spec = rental.DIMENSIONS[name]
    before = (
        run.read_or(name, rental.empty(run.spark, name))
        .agg(F.coalesce(F.max(spec.pk), F.lit(0)).alias("last_key"), F.count_if(F.col(spec.active)).alias("active"))
        .first()
    )
    is_new = F.col(spec.pk) > before["last_key"]
    return run.counting(
        name,
        core_table(run, name),
        rows_added=F.count_if(is_new),
        rows_closed=F.lit(before["active"]) - F.count_if(~is_new & F.col(spec.active)),
    )


def build_facts(run: Run) -> None:
    """Rebuild both facts from the staged rentals and payments and the dimensions (concurrently)."""
    run.write_all({name: lambda name=name: run.counting(name, core_table(run, name)) for name in FACTS})


def write_summary(run: Run) -> None:
    """Write ``load_summary``: one row per core table of a full load, from the counts of its writes."""
    rows = []
    for name, staged in (DELTAS | FACTS).items():
        invalid, valid = run.counted(f"invalid {staged}")["rows"], run.counted(staged)["rows"]
        if name in DELTAS:
            read, merged = run.counted(f"read {staged}")["rows"], run.counted(name)
            changes = [merged["rows_added"], merged["rows_closed"], merged["rows"]]
        else:
            read, written = valid + invalid, run.counted(name)["rows"]
            changes = [written, 0, written]
        rows.append((parse_ntz(run.run_ts), name, read, invalid, valid, *changes))
    run.write("load_summary", run.spark.createDataFrame(rows, rental.SCHEMAS["load_summary"]).coalesce(1))


def load_report(wh: Warehouse) -> DataFrame:
    """``load_summary`` of all full loads so far, with the staged rows that each could not resolve.

    ``unresolved`` counts, for dimensions, the staged keys that got no version
    because their film or location is not staged, and for facts the staged
    events that reach no fact row.
    """
    names = ("load_summary", *DELTAS, *DELTAS.values(), *FACTS.values(), "dim_date", "film", "store", "address", "city")
    history = {name: wh.versions(name) for name in names}

    def at(name: str, seq: int) -> DataFrame:
        """``name`` as it was after run ``seq``."""
        found = [df for s, df in history[name] if s <= seq]
        return found[-1] if found else rental.empty(wh.spark, name)

    summaries, unresolved = [], []
    for seq, summary in history["load_summary"]:
        summaries.append(summary)
        enrich = {
            "dim_inventory": rental.inventory_enricher(at("film", seq)),
            "dim_staff": rental.staff_enricher(at("store", seq), at("address", seq), at("city", seq)),
        }
        missing = [
            unresolved_keys(at(name, seq - 1), at(DELTAS[name], seq), enrich[name], rental.DIMENSIONS[name])
            .agg(F.count(F.lit(1)).alias("unresolved"))
            .select(F.lit(name).alias("table_name"), "unresolved")
            for name in DELTAS
        ]
        events = [at(name, seq) for name in ("payment", "rental", "dim_inventory", "dim_staff", "dim_date")]
        dropped = unmatched_fact_rows(*events).groupBy(F.col("fact_name").alias("table_name"))
        missing.append(dropped.agg(F.sum("row_count").alias("unresolved")))
        load = summary.select("load_ts", "table_name")
        unresolved.append(load.join(reduce(DataFrame.unionByName, missing), "table_name"))
    if not summaries:
        return rental.empty(wh.spark, "load_summary").withColumn("unresolved", F.lit(0).cast("bigint"))
    counts = reduce(DataFrame.unionByName, unresolved)
    columns = [c for c in summaries[0].columns if c != "rows_after"]
    return (
        reduce(DataFrame.unionByName, summaries)
        .join(counts, ["load_ts", "table_name"], "left")
        .select(*columns, F.coalesce("unresolved", F.lit(0)).alias("unresolved"), "rows_after")
    )


def clear_facts(run: Run) -> None:
    """Empty both facts; dimensions and calendar stay as they are."""
    for name in ("fact_payment", "fact_rental"):
        run.write(name, rental.empty(run.spark, name))


def _now(wh: Warehouse) -> str:
    """The current time in the session's time zone as a load time."""
    now = F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return wh.spark.range(1).select(now).first()[0]


def update_staging(wh: Warehouse, sources: Mapping[str, DataFrame], run_ts=None) -> Run:
    """One committed staging run, at the current time unless another is given."""
    run_ts = run_ts or _now(wh)
    run = wh.begin("update_staging", run_ts)
    stage(run, sources, run_ts)
    run.commit()
    return run


def update_core(wh: Warehouse) -> Run:
    """One committed core run on the staged data: empty facts, merge, rebuild."""
    run = wh.begin("update_core")
    # the run's facts start empty: this run writes them afresh below
    merge_dimensions(run)
    build_facts(run)
    run.commit()
    return run


def full_load(wh: Warehouse, sources: Mapping[str, DataFrame], run_ts=None) -> Run:
    """Staging then core as one run, committed only when every table is written.

    The load time is the current time unless another is given.
    """
    run_ts = run_ts or _now(wh)
    run = wh.begin("full_load", run_ts)
    stage(run, sources, run_ts)
    merge_dimensions(run)
    build_facts(run)
    write_summary(run)
    run.commit()
    return run


def load_core_table(wh: Warehouse, name: str) -> Run:
    """One committed run that merges one dimension or rebuilds one fact; the others stay as they are."""
    run = wh.begin(f"load_{name}")
    run.write(name, core_table(run, name))
    run.commit()
    return run


def resync_dimension(wh: Warehouse, name: str, source: DataFrame, run_ts=None) -> Run:
    """One committed run that repairs dimension ``name`` from a full snapshot of its source.

    It finds what the watermark missed and rows that vanished from the source
    (see ``scd2_resync``).  Lookups use the staged tables of the last load.
    """
    run_ts = run_ts or _now(wh)
    run = wh.begin(f"resync_{name}", run_ts)
    snapshot = valid_rows(source, STAGING[DELTAS[name]])
    last = run.read_or(name, rental.empty(wh.spark, name))
    run.write(name, scd2_resync(last, snapshot, _enricher(run, name), rental.DIMENSIONS[name], run_ts))
    run.commit()
    return run


def load_dimensions(wh: Warehouse, sources: Mapping[str, DataFrame], run_ts=None) -> Run:
    """A full load without rentals, payments and facts: stages what the dimensions need and merges it."""
    run_ts = run_ts or _now(wh)
    run = wh.begin("load_dimensions", run_ts)
    stage(run, sources, run_ts, ("film", "city", "address", "store"))
    merge_dimensions(run)
    run.commit()
    return run


def fact_delete(wh: Warehouse) -> Run:
    """A committed run that empties both facts."""
    run = wh.begin("fact_delete")
    clear_facts(run)
    run.commit()
    return run


def load_date(wh: Warehouse, start, nm: int) -> Run:
    """Append ``nm + 1`` days from ``start`` to the calendar; overlapping days are rejected."""
    spark = wh.spark
    run = wh.begin("load_date")
    previous = run.read_or("dim_date", rental.empty(spark, "dim_date"))
    days = rental.date_dimension(spark, start, nm)
    combined = previous.unionByName(days)
    clash = duplicate_keys(combined.select("date_dim_pk"), "dim_date", "date_dim_pk").limit(1).collect()
    if clash:
        raise ValueError(f"load_date overlaps loaded day {clash[0]['key_value']}")
    run.write("dim_date", combined.orderBy("date_dim_pk"))
    run.commit()
    return run


def reset(wh: Warehouse) -> Run:
    """Empty every staging and core table, the watermark log included, in one run."""
    run = wh.begin("reset")
    for name in (*rental.STAGING_TABLES, "quarantine", *rental.CORE_TABLES):
        run.write(name, rental.empty(wh.spark, name))
    run.commit()
    return run


def row_counts(run_or_wh, names) -> DataFrame:
    """``table_name, row_count`` of the given tables as a run or warehouse sees them."""
    parts = []
    for name in names:
        df = run_or_wh.read(name) if isinstance(run_or_wh, Run) else run_or_wh.table(name)
        parts.append(
            df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
