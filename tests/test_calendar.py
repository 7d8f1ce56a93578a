"""Calendar columns against Python's datetime, in a non-UTC session too."""

import datetime as dt

import pytest

from starwright.plans.rental import date_dimension

SPOT = {
    dt.date(2007, 1, 1): (1167609600, "1st", 1, 1, "2007-W01-1", False),
    dt.date(2007, 3, 11): (1173571200, "11th", 70, 2, "2007-W10-7", True),
    dt.date(2007, 8, 22): (1187740800, "22nd", 53, 4, "2007-W34-3", False),
    dt.date(2008, 2, 29): (1204243200, "29th", 60, 5, "2008-W09-5", False),
    dt.date(2008, 12, 29): (1230508800, "29th", 90, 5, "2009-W01-1", False),
    dt.date(2010, 1, 3): (1262476800, "3rd", 3, 1, "2009-W53-7", True),
}


def _suffix(day):
    return {1: "st", 21: "st", 31: "st", 2: "nd", 22: "nd", 3: "rd", 23: "rd"}.get(day, "th")


def _expected(d):
    iso = d.isocalendar()
    q = (d.month - 1) // 3 + 1
    q_start = dt.date(d.year, 3 * (q - 1) + 1, 1)
    q_end = (dt.date(d.year + (q == 4), (3 * q) % 12 + 1, 1)) - dt.timedelta(days=1)
    m_end = (dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)) - dt.timedelta(days=1)
    return (
        d.year * 10000 + d.month * 100 + d.day,
        d,
        (d - dt.date(1970, 1, 1)).days * 86400,
        f"{d.day}{_suffix(d.day)}",
        d.strftime("%A"),
        iso[2],
        d.day,
        (d - q_start).days + 1,
        d.timetuple().tm_yday,
        (d.day + 6) // 7,
        iso[1],
        f"{iso[0]}-W{iso[1]:02d}-{iso[2]}",
        d.month,
        d.strftime("%B"),
        d.strftime("%b"),
        q,
        ["First", "Second", "Third", "Fourth"][q - 1],
        d.year,
        d - dt.timedelta(days=iso[2] - 1),
        d + dt.timedelta(days=7 - iso[2]),
        d.replace(day=1),
        m_end,
        q_start,
        q_end,
        dt.date(d.year, 1, 1),
        dt.date(d.year, 12, 31),
        d.strftime("%m%Y"),
        d.strftime("%m%d%Y") + "  ",
        iso[2] >= 6,
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_every_column_matches_python(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        start = dt.date(1999, 12, 1)
        rows = date_dimension(spark, start, 12000).orderBy("date_dim_pk").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert len(rows) == 12001
    for i, row in enumerate(rows):
        assert tuple(row) == _expected(start + dt.timedelta(days=i))


def test_spot_checks(spark):
    rows = {r.date_actual: r for r in date_dimension(spark, "2007-01-01", 1200).collect()}
    for day, (epoch, suffix, doq, wom, iso, weekend) in SPOT.items():
        r = rows[day]
        assert (r.epoch, r.day_suffix, r.day_of_quarter, r.week_of_month, r.week_of_year_iso, r.weekend_indr) == (
            epoch, suffix, doq, wom, iso, weekend,
        )


def test_lengths_of_generated_ranges(spark):
    assert date_dimension(spark, "2023-01-01", 730).count() == 731
    assert date_dimension(spark, "2023-01-01", 0).count() == 1
    assert date_dimension(spark, "2023-01-01", -1).count() == 0
