"""The film-rental star schema assembled from the generic operators.

Dimensions: ``dim_date`` (calendar), ``dim_inventory`` (disc versions with
their film's attributes) and ``dim_staff`` (employee versions with their
store's address, district and city).  Facts: ``fact_payment`` (amount per
payment, day, disc version and employee version) and ``fact_rental`` (per
rental, versions and dates, with paid amount and joined-row count).

Fact lookups match every version of a disc or employee, active or closed,
so a key with n versions yields n fact rows, each with the full amount.
``payments_in_time`` and ``rentals_in_time`` match only the versions whose
validity range holds the event time; ``in_time_fact_payment``,
``in_time_fact_rental`` and ``set_aside`` derive the facts and the events
left out of them from that one table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.calendar import CALENDAR_SCHEMA, calendar_columns
from starwright.operators.facts import attach_date_key, attach_versions, version_lists, versions_at
from starwright.operators.keys import in_ranges, number_ranges, sum_groups
from starwright.operators.scd2 import Scd2Spec

INVENTORY = Scd2Spec(
    key="inventory_id",
    pk="inventory_pk",
    attributes=("film_id", "title", "rental_duration", "rental_rate", "length", "rating"),
)
STAFF = Scd2Spec(
    key="staff_id",
    pk="staff_pk",
    attributes=("first_name", "last_name", "address", "district", "city_name"),
)

DIMENSIONS = {"dim_inventory": INVENTORY, "dim_staff": STAFF}

# Layouts of every warehouse table, used to create empty tables.
SCHEMAS: dict[str, str] = {
    "film": (
        "film_id bigint, title string, description string, release_year smallint, "
        "language_id smallint, rental_duration smallint, rental_rate decimal(4,2), "
        "length smallint, replacement_cost decimal(5,2), rating string, "
        "last_update timestamp_ntz, special_features array<string>, fulltext string"
    ),
    "city": "city_id bigint, city string",
    "address": "address_id bigint, address string, district string, city_id bigint",
    "store": "store_id bigint, address_id bigint",
    "rental": (
        "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, "
        "customer_id bigint, return_date timestamp_ntz, staff_id bigint"
    ),
    "payment": (
        "payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, "
        "amount decimal(5,2), payment_date timestamp_ntz"
    ),
    "inventory": (
        "inventory_id bigint, film_id bigint, store_id bigint, "
        "last_update timestamp_ntz, deleted timestamp_ntz"
    ),
    "staff": (
        "staff_id bigint, first_name string, last_name string, store_id bigint, "
        "deleted timestamp_ntz, last_update timestamp_ntz"
    ),
    "last_update": "table_name string, update_dt timestamp_ntz",
    "quarantine": "table_name string, row_id bigint, reason string",
    "load_summary": (
        "load_ts timestamp_ntz, table_name string, source_rows bigint, quarantined_rows bigint, "
        "staged_rows bigint, rows_added bigint, rows_closed bigint, rows_after bigint"
    ),
    "dim_date": CALENDAR_SCHEMA,
    "dim_inventory": (
        "inventory_pk bigint, inventory_id bigint, film_id bigint, title string, "
        "rental_duration smallint, rental_rate decimal(4,2), length smallint, "
        "rating string, effective_date_from timestamp_ntz, "
        "effective_date_to timestamp_ntz, is_active boolean"
    ),
    "dim_staff": (
        "staff_pk bigint, staff_id bigint, first_name string, last_name string, "
        "address string, district string, city_name string, "
        "effective_date_from timestamp_ntz, effective_date_to timestamp_ntz, "
        "is_active boolean"
    ),
    "fact_payment": (
        "payment_pk bigint, payment_id bigint, amount decimal(7,2), "
        "payment_date_fk int, inventory_fk bigint, staff_fk bigint"
    ),
    "fact_rental": (
        "rental_pk bigint, rental_id bigint, inventory_fk bigint, staff_fk bigint, "
        "rental_date_fk int, return_date_fk int, cnt smallint, amount decimal(7,2)"
    ),
}

STAGING_TABLES = (
    "film", "city", "address", "store", "rental", "payment", "inventory", "staff", "last_update",
)
CORE_TABLES = ("dim_date", "dim_inventory", "dim_staff", "fact_payment", "fact_rental")


def empty(spark: SparkSession, name: str) -> DataFrame:
    """An empty table with the layout of ``name``."""
    return spark.createDataFrame([], SCHEMAS[name])


# --------------------------------------------------------------------- lookups

def inventory_enricher(film: DataFrame):
    """Lookup of a disc's film attributes in the staged film table."""
    films = film.select(
        "film_id", "title", "rental_duration", "rental_rate", "length", "rating",
        F.lit(True).alias("_found"),
    )

    def enrich(df: DataFrame, how: str) -> DataFrame:
        out = df.join(films, "film_id", how)
        return out.withColumn("_found", F.coalesce(F.col("_found"), F.lit(False)))

    return enrich


def store_locations(store: DataFrame, address: DataFrame, city: DataFrame) -> DataFrame:
    """Each staged store with its staged address, district and city name."""
    return (
        store.select("store_id", "address_id")
        .join(address.select("address_id", "address", "district", "city_id"), "address_id")
        .join(city.select("city_id", F.col("city").alias("city_name")), "city_id")
        .select("store_id", "address", "district", "city_name")
    )


def staff_enricher(store: DataFrame, address: DataFrame, city: DataFrame):
    """Lookup of an employee's store location (store -> address -> city)."""
    locations = store_locations(store, address, city).withColumn("_found", F.lit(True))

    def enrich(df: DataFrame, how: str) -> DataFrame:
        out = df.join(locations, "store_id", how)
        return out.withColumn("_found", F.coalesce(F.col("_found"), F.lit(False)))

    return enrich


# -------------------------------------------------------------------- calendar

def date_dimension(spark: SparkSession, start: str | _dt.date, nm: int) -> DataFrame:
    """``nm + 1`` consecutive days from ``start`` with all calendar columns (none if nm < 0)."""
    first = start if isinstance(start, str) else start.isoformat()
    days = spark.range(0, max(int(nm) + 1, 0)).select(
        F.date_add(F.lit(first).cast("date"), F.col("id").cast("int")).alias("d")
    )
    return days.select(*calendar_columns("d"))


# ----------------------------------------------------------------------- facts

PAYMENT_GROUPS = ("payment_id", "payment_date_fk", "inventory_fk", "staff_fk")
RENTAL_GROUPS = ("rental_id", "inventory_fk", "staff_fk", "rental_date_fk", "return_date_fk")


def _sum_payments(p: DataFrame) -> DataFrame:
    """Payments with their fact keys, summed and numbered per group, in one shuffle."""
    ranged = in_ranges(p.select(*PAYMENT_GROUPS, "amount"), PAYMENT_GROUPS)
    summed = sum_groups(ranged, PAYMENT_GROUPS, amount=F.sum("amount"))
    return number_ranges(summed.withColumn("amount", F.col("amount").cast("decimal(7,2)")), "payment_pk").select(
        "payment_pk", "payment_id", "amount", "payment_date_fk", "inventory_fk", "staff_fk"
    )


def with_return_key(r: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rentals with the calendar key of the day they were returned, NULL if there is none.

    Attached before the rentals are shuffled, it moves in place of the timestamp.
    """
    return attach_date_key(r, calendar, "return_date", "return_date_fk", how="left")


def with_payments(r: DataFrame, payment: DataFrame) -> DataFrame:
    """Rentals with all their fact keys, and the number (1 when unpaid) and sum of their payments.

    Payments are summed per rental first, so they are not multiplied by versions.
    """
    paid = payment.groupBy("rental_id").agg(F.count(F.lit(1)).alias("_payments"), F.sum("amount").alias("amount"))
    return r.join(paid, "rental_id", "left").select(*RENTAL_GROUPS, F.coalesce("_payments", F.lit(1)).alias("cnt"), "amount")


def _sum_rentals(r: DataFrame, payment: DataFrame) -> DataFrame:
    """Rentals with all their fact keys, joined with their payments, summed and numbered per group.

    Rentals and payments are dealt together into ranges of rental ids, where each
    rental finds its payments; so one shuffle serves the join, the sums and the
    numbering.
    """
    rentals = r.select(*RENTAL_GROUPS, F.lit(True).alias("_rental"))
    paid = payment.where(F.col("rental_id").isNotNull()).select(
        "rental_id", F.lit(1).alias("_payments"), F.col("amount").alias("_paid")
    )
    ranged = in_ranges(rentals.unionByName(paid, allowMissingColumns=True), RENTAL_GROUPS, together=["rental_id"])
    same_rental = Window.partitionBy("rental_id")
    found = ranged.withColumns({c: F.sum(c).over(same_rental) for c in ("_payments", "_paid")}).where("_rental")
    summed = sum_groups(found, RENTAL_GROUPS, cnt=F.sum(F.coalesce("_payments", F.lit(1))), amount=F.sum("_paid"))
    typed = summed.withColumns({"cnt": F.col("cnt").cast("smallint"), "amount": F.col("amount").cast("decimal(7,2)")})
    return number_ranges(typed, "rental_pk").select(
        "rental_pk", "rental_id", "inventory_fk", "staff_fk", "rental_date_fk",
        "return_date_fk", "cnt", "amount",
    )


def build_fact_payment(
    payment: DataFrame,
    rental: DataFrame,
    dim_inventory: DataFrame,
    dim_staff: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """The payment fact: amounts per payment, day, disc version and employee version.

    Each staged payment joins its rental, that rental's disc versions, the
    payment's employee versions and the calendar day of payment_date.
    Groups (payment_id, day, disc version, employee version) sum amounts to
    decimal(7,2), raising on overflow, and are numbered in that order.

    Rentals are resolved to disc versions first, on the smaller rental
    table, so the payments are shuffled once for the rental join (where a
    hot key can be split by adaptive execution) and once for the sums and
    their numbers.
    """
    p = payment.select("payment_id", "rental_id", "staff_id", "amount", "payment_date")
    p = attach_date_key(p, calendar, "payment_date", "payment_date_fk")
    discs = attach_versions(
        rental.select("rental_id", "inventory_id"), dim_inventory, "inventory_id", "inventory_pk", "inventory_fk"
    )
    p = p.join(discs.select("rental_id", "inventory_fk"), "rental_id")
    return _sum_payments(attach_versions(p, dim_staff, "staff_id", "staff_pk", "staff_fk"))


def build_fact_rental(
    rental: DataFrame,
    payment: DataFrame,
    dim_inventory: DataFrame,
    dim_staff: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """The rental fact: paid amount and joined rows per rental, versions and dates.

    Each staged rental joins the calendar day of rental_date, its disc
    versions and its own employee's versions; then, keeping unpaid rentals,
    its payments and the calendar day of return_date.  ``cnt`` counts joined
    payment rows (1 when unpaid) and ``amount`` sums them (NULL when unpaid).
    """
    r = rental.select("rental_id", "rental_date", "inventory_id", "staff_id", "return_date")
    r = with_return_key(attach_date_key(r, calendar, "rental_date", "rental_date_fk"), calendar)
    r = attach_versions(r, dim_inventory, "inventory_id", "inventory_pk", "inventory_fk")
    r = attach_versions(r, dim_staff, "staff_id", "staff_pk", "staff_fk")
    return _sum_rentals(r, payment)


# ------------------------------------------------------- point-in-time facts

def _in_time(events: DataFrame, at: str, out_day: str, dim_staff: DataFrame, calendar: DataFrame) -> DataFrame:
    """Events holding ``_discs`` with the keys valid at ``at`` and the first reason to leave them out."""
    staff = version_lists(dim_staff, "staff_id", "staff_pk", "_people")
    found = attach_date_key(events.join(staff, "staff_id", "left"), calendar, at, out_day, how="left")
    found = found.withColumns(
        {"inventory_fks": versions_at("_discs", at), "staff_fks": versions_at("_people", at)}
    )
    reason = (
        F.when(F.size("inventory_fks") == 0, "no_inventory_version")
        .when(F.size("staff_fks") == 0, "no_staff_version")
        .when(F.col(out_day).isNull(), "outside_calendar")
    )
    return found.withColumn("reason", reason).drop("_discs", "_people")


def payments_in_time(
    payment: DataFrame, rental: DataFrame, dim_inventory: DataFrame, dim_staff: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Every staged payment row once, with the versions valid when it was paid.

    Adds ``payment_date_fk``, ``inventory_fks``, ``staff_fks`` (arrays, as
    ranges may overlap) and ``reason``, which is NULL for payments that the
    fact counts.  A payment whose rental is not staged has no disc version.
    """
    discs = (
        rental.select("rental_id", "inventory_id")
        .join(version_lists(dim_inventory, "inventory_id", "inventory_pk", "_versions"), "inventory_id")
        .groupBy("rental_id")
        .agg(F.flatten(F.collect_list("_versions")).alias("_discs"))
    )
    return _in_time(
        payment.join(discs, "rental_id", "left"), "payment_date", "payment_date_fk", dim_staff, calendar
    ).select(*payment.columns, "payment_date_fk", "inventory_fks", "staff_fks", "reason")


def rentals_in_time(
    rental: DataFrame, dim_inventory: DataFrame, dim_staff: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Every staged rental row once, with the versions valid when it began (see ``payments_in_time``)."""
    discs = version_lists(dim_inventory, "inventory_id", "inventory_pk", "_discs")
    return _in_time(
        rental.join(discs, "inventory_id", "left"), "rental_date", "rental_date_fk", dim_staff, calendar
    ).select(*rental.columns, "rental_date_fk", "inventory_fks", "staff_fks", "reason")


def counted(events: DataFrame) -> DataFrame:
    """One row per counted event, valid disc version and valid employee version."""
    return (
        events.where(F.col("reason").isNull())
        .withColumn("inventory_fk", F.explode("inventory_fks"))
        .withColumn("staff_fk", F.explode("staff_fks"))
    )


def in_time_fact_payment(payments: DataFrame) -> DataFrame:
    """The payment fact over ``payments_in_time``."""
    return _sum_payments(counted(payments))


def in_time_fact_rental(rentals: DataFrame, payment: DataFrame, calendar: DataFrame) -> DataFrame:
    """The rental fact over ``rentals_in_time``."""
    return _sum_rentals(with_return_key(counted(rentals), calendar), payment)


def set_aside(events: DataFrame, columns: list[str]) -> DataFrame:
    """The events that a point-in-time fact leaves out: their staged ``columns`` and the reason."""
    return events.where(F.col("reason").isNotNull()).select(*columns, "reason")
