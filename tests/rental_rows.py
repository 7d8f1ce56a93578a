"""Small hand-made source tables of a rental chain for golden tests.

All rows are made up for the tests.  Dates are in 2007 at midnight unless a
time is given; run 1 loads at 02-01 and run 2 at 03-10.
"""

from datetime import datetime
from decimal import Decimal

SCHEMAS = {
    "src_film": (
        "film_id bigint, title string, description string, release_year smallint, "
        "language_id smallint, rental_duration smallint, rental_rate decimal(4,2), length smallint, "
        "replacement_cost decimal(5,2), rating string, last_update timestamp_ntz, "
        "special_features array<string>, fulltext string"
    ),
    "src_city": "city_id bigint, city string, country_id smallint, last_update timestamp_ntz",
    "src_address": (
        "address_id bigint, address string, address2 string, district string, city_id bigint, "
        "postal_code string, phone string, last_update timestamp_ntz"
    ),
    "src_store": "store_id bigint, manager_staff_id bigint, address_id bigint, last_update timestamp_ntz",
    "src_staff": (
        "staff_id bigint, first_name string, last_name string, address_id bigint, email string, "
        "store_id bigint, active boolean, username string, last_update timestamp_ntz, "
        "deleted timestamp_ntz, snapshot_ts timestamp_ntz"
    ),
    "src_inventory": (
        "inventory_id bigint, film_id bigint, store_id bigint, last_update timestamp_ntz, "
        "deleted timestamp_ntz, snapshot_ts timestamp_ntz"
    ),
    "src_rental": (
        "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
        "return_date timestamp_ntz, staff_id bigint, last_update timestamp_ntz"
    ),
    "src_payment": (
        "payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, "
        "amount decimal(5,2), payment_date timestamp_ntz"
    ),
}

RUN1 = datetime(2007, 2, 1)
RUN2 = datetime(2007, 3, 10)


def d(month, day, hour=0, minute=0, year=2007):
    return datetime(year, month, day, hour, minute)


T0 = d(1, 1)

FILMS = [
    (1, "ALPHA", None, 2006, 1, 3, Decimal("0.99"), 86, Decimal("9.99"), "PG", T0, ["Trailers"], "'alpha':1"),
    (2, "BETA", None, 2006, 1, 5, Decimal("4.99"), None, Decimal("19.99"), None, T0, None, "'beta':1"),
]
CITIES = [(1, "Northport", 1, T0), (2, "Southport", 1, T0)]
ADDRESSES = [
    (1, "1 Main St", None, "North", 1, None, "555", T0),
    (2, "2 Dock Rd", "", "South", 2, None, "556", T0),
]
STORES = [(1, 1, 1, T0), (2, 2, 2, T0)]

# inventory rows (id, film_id, store_id, last_update, deleted) per run
INVENTORY_RUN1 = [
    (1, 1, 1, d(1, 1), None),
    (2, 1, 1, d(1, 1), None),
    (3, 2, 1, d(1, 1), None),
    (4, 2, 1, d(1, 1), d(1, 20)),
    (6, 1, 1, d(1, 1), None),
    (7, 1, 1, d(1, 1), None),
    (8, 1, 1, d(1, 1), None),
    (9, 1, 1, d(1, 1), None),
    (10, 99, 1, d(1, 1), None),
]
INVENTORY_RUN2 = [
    (1, 1, 1, d(1, 1), None),
    (2, 2, 1, d(2, 10), None),
    (3, 2, 1, d(1, 1), d(2, 12)),
    (4, 2, 1, d(2, 15), None),
    (5, 1, 2, d(2, 5), None),
    (6, 99, 1, d(2, 11), None),
    (7, 2, 1, d(2, 1), None),
    (8, 2, 1, d(2, 13), d(2, 14)),
    (9, 1, 2, d(2, 16), None),
    (10, 99, 1, d(1, 1), None),
]
# staff rows (id, first, last, store_id, last_update, deleted) per run
STAFF_RUN1 = [(1, "Ann", "Lee", 1, d(1, 1), None), (2, "Bo", "Kim", 2, d(1, 1), None)]
STAFF_RUN2 = [
    (1, "Ann", "Lee", 1, d(1, 1), None),
    (2, "Bo", "Kim", 2, d(1, 1), d(2, 20)),
    (3, "Cy", "Fox", 2, d(2, 3), None),
]
RENTALS = [
    (1, d(1, 5, 10), 1, 7, d(1, 8, 23, 59), 1, T0),
    (2, d(2, 11), 2, 7, None, 1, T0),
    (3, d(1, 10), 3, 7, d(3, 5), 2, T0),
    (4, d(12, 31, year=2006), 1, 7, d(1, 2), 1, T0),
    (5, d(1, 15), 10, 7, d(1, 16), 1, T0),
    (6, d(2, 27), 5, 7, d(2, 28), 3, T0),
]
PAYMENTS = [
    (1, 7, 1, 1, Decimal("2.99"), d(1, 5, 10)),
    (2, 7, 2, 1, Decimal("1.00"), d(1, 9)),
    (3, 7, 1, 2, Decimal("4.99"), d(2, 11)),
    (4, 7, 1, 4, Decimal("0.50"), d(1, 2, 9)),
    (4, 7, 1, 4, Decimal("0.25"), d(1, 2, 17)),
    (5, 7, 1, 5, Decimal("2.00"), d(1, 15)),
    (6, 7, 3, 6, Decimal("3.00"), d(3, 1)),
    (7, 7, 1, 99, Decimal("9.00"), d(1, 20)),
]


def sources(spark, run: int, staff_run2=None, inventory_run2=None):
    """The eight source tables as a load in ``run`` (1 or 2) reads them."""
    ts = RUN1 if run == 1 else RUN2
    inv = INVENTORY_RUN1 if run == 1 else (inventory_run2 or INVENTORY_RUN2)
    staff = STAFF_RUN1 if run == 1 else (staff_run2 or STAFF_RUN2)
    rows = {
        "src_film": FILMS,
        "src_city": CITIES,
        "src_address": ADDRESSES,
        "src_store": STORES,
        "src_inventory": [(*r, ts) for r in inv],
        "src_staff": [
            (i, f, l, 1, None, s, True, f.lower(), u, dl, ts) for i, f, l, s, u, dl in staff
        ],
        "src_rental": RENTALS if run == 2 else [],
        "src_payment": PAYMENTS if run == 2 else [],
    }
    return {name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in SCHEMAS}
