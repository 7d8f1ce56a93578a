"""Random change sequences: merging load by load equals the one-pass history.

Rows are made up for the test: a few discs, films 1-3 (film 3 unknown),
stamps that may be back-dated, future-dated, repeated or deleted.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starwright.operators.scd2 import scd2_history, scd2_merge
from starwright.plans import rental

FILMS = [
    (1, "ONE", 3, "0.99", 90, "PG"),
    (2, "TWO", 5, "4.99", None, None),
]
DELTA = "inventory_id bigint, film_id bigint, store_id bigint, last_update timestamp_ntz, deleted timestamp_ntz"
LOADS = [dt.datetime(2024, m, 1) for m in (1, 3, 5, 7, 9)]


def _films(spark):
    return spark.createDataFrame(
        [(i, t, d, r, l, g) for i, t, d, r, l, g in FILMS],
        "film_id bigint, title string, rental_duration smallint, rental_rate string, length smallint, rating string",
    ).withColumn("rental_rate", F.col("rental_rate").cast("decimal(4,2)"))


def _random_deltas(seed):
    rng = random.Random(seed)
    deltas = []
    for load in LOADS:
        rows = []
        for disc in rng.sample(range(1, 9), rng.randint(0, 6)):
            stamp = load - dt.timedelta(days=rng.randint(-40, 80))
            deleted = None if rng.random() < 0.6 else stamp + dt.timedelta(days=rng.randint(-5, 5))
            row = (disc, rng.choice([1, 2, 3]), rng.randint(1, 3), stamp, deleted)
            rows.append(row)
            if rng.random() < 0.2:
                rows.append(row)  # exact copy
        deltas.append(rows)
    return deltas


@pytest.mark.parametrize("seed", range(6))
def test_sequential_merges_equal_history(spark, seed):
    films = _films(spark)
    enrich = rental.inventory_enricher(films)
    deltas = _random_deltas(seed)
    dim = rental.empty(spark, "dim_inventory")
    for rows in deltas:
        delta = spark.createDataFrame(rows, DELTA)
        closed_before = {r for r in dim.collect() if not r.is_active}
        dim = spark.createDataFrame(scd2_merge(dim, delta, enrich, rental.INVENTORY).collect(), dim.schema)
        assert closed_before <= set(dim.collect())  # closed rows and their keys never change
    tagged = [(load, *r) for load, rows in zip(LOADS, deltas) for r in rows]
    history = scd2_history(
        spark.createDataFrame(tagged, "load_ts timestamp_ntz, " + DELTA), enrich, rental.INVENTORY
    )
    assert sorted(dim.collect()) == sorted(history.collect())
    rows = dim.collect()
    assert sorted(r.inventory_pk for r in rows) == list(range(1, len(rows) + 1))
    for disc in {r.inventory_id for r in rows}:
        assert sum(r.is_active for r in rows if r.inventory_id == disc) <= 1


def test_empty_delta_changes_nothing(spark):
    enrich = rental.inventory_enricher(_films(spark))
    first = spark.createDataFrame([(1, 1, 1, LOADS[0], None)], DELTA)
    dim = scd2_merge(rental.empty(spark, "dim_inventory"), first, enrich, rental.INVENTORY)
    dim = spark.createDataFrame(dim.collect(), dim.schema)
    again = scd2_merge(dim, spark.createDataFrame([], DELTA), enrich, rental.INVENTORY)
    assert sorted(again.collect()) == sorted(dim.collect())


def test_result_does_not_depend_on_partitioning(spark):
    enrich = rental.inventory_enricher(_films(spark))
    tagged = [(load, *r) for load, rows in zip(LOADS, _random_deltas(99)) for r in rows]
    df = spark.createDataFrame(tagged, "load_ts timestamp_ntz, " + DELTA)
    a = scd2_history(df.repartition(1), enrich, rental.INVENTORY).collect()
    b = scd2_history(df.repartition(7), enrich, rental.INVENTORY).collect()
    assert sorted(a) == sorted(b)
