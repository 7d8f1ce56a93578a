"""The most discs of a film out at one time, worked out by hand."""

from datetime import datetime
from decimal import Decimal

from starwright.plans import rental, reports

LOW, HIGH = datetime(1900, 1, 1), datetime(9999, 1, 1)


def _at(month, day):
    return datetime(2007, month, day)


def test_peaks(spark):
    disc = lambda pk, disc, film, start, end: (pk, disc, film, "A", 3, Decimal("0.99"), 86, "PG", start, end, end == HIGH)
    discs = [disc(1, 1, 10, LOW, HIGH), disc(2, 2, 10, LOW, _at(3, 1)), disc(3, 2, 20, _at(3, 1), HIGH), disc(4, 3, 10, _at(2, 10), HIGH)]
    rentals = [
        (1, _at(1, 5), 1, 7, None, 1),  # never returned, so out until rental 2
        (2, _at(2, 1), 1, 7, _at(2, 20), 1),
        (3, _at(2, 5), 2, 7, _at(2, 15), 1),  # two discs of film 10 from now on
        (4, _at(2, 15), 3, 7, _at(2, 16), 1),  # starts as disc 2 comes back: still two
        (5, _at(3, 2), 2, 7, None, 1),  # disc 2 now holds film 20
        (6, _at(4, 1), 3, 7, _at(3, 1), 1),  # back before it began
        (7, _at(4, 1), 9, 7, None, 1),  # unknown disc
    ]
    found = reports.peak_discs_out(
        spark.createDataFrame(rentals, rental.SCHEMAS["rental"]), spark.createDataFrame(discs, rental.SCHEMAS["dim_inventory"])
    )
    assert found.columns == ["film_id", "peak_out", "peak_from", "discs_owned"]
    assert sorted(map(tuple, found.collect())) == [(10, 2, _at(2, 5), 2), (20, 1, _at(3, 2), 1)]
