"""Two hand-traced full loads covering every version transition and fact edge case."""

from datetime import datetime
from decimal import Decimal

import pytest

from starwright.operators.scd2 import DeltaConflictError
from starwright.plans import jobs, loads
from tests import rental_rows as R

LOW, HIGH = datetime(1900, 1, 1), datetime(9999, 1, 1)
d = R.d


def _two_loads(spark, **run2):
    wh = jobs.new_warehouse(spark)
    loads.load_date(wh, "2007-01-01", 58)
    loads.full_load(wh, R.sources(spark, 1), R.RUN1)
    loads.full_load(wh, R.sources(spark, 2, **run2), R.RUN2)
    return wh


@pytest.fixture(scope="module")
def loaded(spark):
    return _two_loads(spark)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_inventory_delta_and_log(loaded):
    assert sorted(r.inventory_id for r in loaded.table("inventory").collect()) == [2, 3, 4, 5, 6, 8, 9]
    assert sorted(r.staff_id for r in loaded.table("staff").collect()) == [2, 3]
    assert loaded.table("last_update").count() == 4


def test_dim_inventory_after_two_loads(loaded):
    expected = [
        (1, 1, 1, LOW, HIGH, True),
        (2, 2, 1, LOW, d(2, 10), False),
        (3, 3, 2, LOW, d(2, 12), False),
        (4, 4, 2, LOW, d(1, 20), False),
        (5, 6, 1, LOW, d(2, 11), False),
        (6, 7, 1, LOW, HIGH, True),
        (7, 8, 1, LOW, d(2, 14), False),
        (8, 9, 1, LOW, d(2, 16), False),
        (9, 5, 1, LOW, HIGH, True),
        (10, 2, 2, d(2, 10), HIGH, True),
        (11, 4, 2, d(2, 15), HIGH, True),
        (12, 9, 1, d(2, 16), HIGH, True),
    ]
    cols = ["inventory_pk", "inventory_id", "film_id", "effective_date_from", "effective_date_to", "is_active"]
    assert _rows(loaded.table("dim_inventory"), cols) == expected


def test_dim_staff_after_two_loads(loaded):
    expected = [
        (1, 1, "Northport", LOW, HIGH, True),
        (2, 2, "Southport", LOW, d(2, 20), False),
        (3, 3, "Southport", LOW, HIGH, True),
    ]
    cols = ["staff_pk", "staff_id", "city_name", "effective_date_from", "effective_date_to", "is_active"]
    assert _rows(loaded.table("dim_staff"), cols) == expected


def test_fact_payment(loaded):
    expected = [
        (1, 1, Decimal("2.99"), 20070105, 1, 1),
        (2, 2, Decimal("1.00"), 20070109, 1, 2),
        (3, 3, Decimal("4.99"), 20070211, 2, 1),
        (4, 3, Decimal("4.99"), 20070211, 10, 1),
        (5, 4, Decimal("0.75"), 20070102, 1, 1),
    ]
    cols = ["payment_pk", "payment_id", "amount", "payment_date_fk", "inventory_fk", "staff_fk"]
    assert _rows(loaded.table("fact_payment"), cols) == expected


def test_fact_rental(loaded):
    cols = ["rental_pk", "rental_id", "inventory_fk", "staff_fk", "rental_date_fk", "return_date_fk", "cnt", "amount"]
    got = sorted((r[1:] for r in _rows(loaded.table("fact_rental"), cols)), key=str)
    expected = sorted(
        [
            (1, 1, 1, 20070105, 20070108, 2, Decimal("3.99")),
            (2, 2, 1, 20070211, None, 1, Decimal("4.99")),
            (2, 10, 1, 20070211, None, 1, Decimal("4.99")),
            (3, 3, 2, 20070110, None, 1, None),
            (6, 9, 3, 20070227, 20070228, 1, Decimal("3.00")),
        ],
        key=str,
    )
    assert got == expected
    keys = sorted(r.rental_pk for r in loaded.table("fact_rental").collect())
    assert keys == [1, 2, 3, 4, 5]


def test_staff_move_keeps_every_version(spark):
    moved = list(R.STAFF_RUN2)
    moved[0] = (1, "Ann", "Lee", 2, d(2, 18), None)
    wh = _two_loads(spark, staff_run2=moved)
    cols = ["staff_pk", "staff_id", "city_name", "effective_date_from", "effective_date_to", "is_active"]
    assert _rows(wh.table("dim_staff"), cols) == [
        (1, 1, "Northport", LOW, d(2, 18), False),
        (2, 2, "Southport", LOW, d(2, 20), False),
        (3, 3, "Southport", LOW, HIGH, True),
        (4, 1, "Southport", d(2, 18), HIGH, True),
    ]


def test_conflicting_delta_rejects_the_load_and_keeps_state(spark):
    # two different rows for disc 2 in one snapshot (made up for the test)
    conflicting = list(R.INVENTORY_RUN2) + [(2, 1, 2, d(2, 10), None)]
    wh = jobs.new_warehouse(spark)
    loads.load_date(wh, "2007-01-01", 58)
    loads.full_load(wh, R.sources(spark, 1), R.RUN1)
    before = sorted(wh.table("dim_inventory").collect())
    with pytest.raises(DeltaConflictError):
        loads.full_load(wh, R.sources(spark, 2, inventory_run2=conflicting), R.RUN2)
    assert sorted(wh.table("dim_inventory").collect()) == before
    assert wh.table("last_update").count() == 2


def test_exact_duplicate_delta_rows_count_once(spark):
    doubled = list(R.INVENTORY_RUN2) + [R.INVENTORY_RUN2[4]]
    wh = _two_loads(spark, inventory_run2=doubled)
    assert wh.table("inventory").count() == 8
    assert wh.table("dim_inventory").count() == 12


def test_stopped_run_is_invisible(spark):
    wh = jobs.new_warehouse(spark)
    loads.load_date(wh, "2007-01-01", 58)
    loads.full_load(wh, R.sources(spark, 1), R.RUN1)
    stopped = wh.begin("full_load", R.RUN2)
    loads.stage(stopped, R.sources(spark, 2), R.RUN2)
    assert wh.table("last_update").count() == 2
    assert wh.table("inventory").count() == 9
    loads.full_load(wh, R.sources(spark, 2), R.RUN2)
    uninterrupted = _two_loads(spark)
    assert sorted(wh.table("dim_inventory").collect()) == sorted(uninterrupted.table("dim_inventory").collect())
    assert sorted(wh.table("fact_rental").collect()) == sorted(uninterrupted.table("fact_rental").collect())


def test_reset_then_reload_starts_clean(spark):
    wh = _two_loads(spark)
    loads.reset(wh)
    for name in ("dim_inventory", "dim_staff", "fact_payment", "last_update", "dim_date"):
        assert wh.table(name).count() == 0
    loads.load_date(wh, "2007-01-01", 58)
    loads.full_load(wh, R.sources(spark, 2), R.RUN2)
    dim = wh.table("dim_inventory").collect()
    assert all(r.effective_date_from == LOW for r in dim)
    assert sorted(r.inventory_pk for r in dim) == list(range(1, len(dim) + 1))


def test_calendar_load_rules(spark):
    wh = jobs.new_warehouse(spark)
    loads.load_date(wh, "2007-01-01", 0)
    assert wh.table("dim_date").count() == 1
    loads.load_date(wh, "2007-01-02", -1)
    assert wh.table("dim_date").count() == 1
    with pytest.raises(ValueError):
        loads.load_date(wh, "2006-12-31", 3)
    assert wh.table("dim_date").count() == 1


def test_full_load_without_calendar_leaves_facts_empty(spark):
    wh = jobs.new_warehouse(spark)
    loads.full_load(wh, R.sources(spark, 1), R.RUN1)
    loads.full_load(wh, R.sources(spark, 2), R.RUN2)
    assert wh.table("dim_inventory").count() == 12
    assert wh.table("fact_payment").count() == 0
    assert wh.table("fact_rental").count() == 0


def test_amount_overflow_rejects_the_fact_build(spark):
    big = [(1, 7, 1, 1, Decimal("999.99"), d(1, 5, 10))] * 101  # 100998.99 > decimal(7,2)
    src = R.sources(spark, 2)
    src["src_payment"] = spark.createDataFrame(big, R.SCHEMAS["src_payment"])
    wh = jobs.new_warehouse(spark)
    loads.load_date(wh, "2007-01-01", 58)
    loads.full_load(wh, R.sources(spark, 1), R.RUN1)
    with pytest.raises(Exception):
        loads.full_load(wh, src, R.RUN2)
    assert wh.table("last_update").count() == 2
