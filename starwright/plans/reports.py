"""Business reports over the star schema and the staged tables.

Every report is a single declarative aggregation; rankings use windows
partitioned by their reporting period or city, so no report funnels a table
through one task.  Money is summed exactly as decimal(20,2).
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.common import month_of_date_key, ntz, yyyymm
from starwright.operators.facts import version_lists, versions_at
from starwright.operators.overlap import shared_members
from starwright.operators.ranking import rank_desc_within

MONEY = "decimal(20,2)"


def revenue_by_month_rating(fact_payment: DataFrame, dim_inventory: DataFrame) -> DataFrame:
    """Revenue and fact rows per month and film rating (ratings exactly as stored).

    Facts are first summed per disc version and month, map-side, so the join
    with the disc dimension sees one row per version and month instead of
    one per payment (and a popular disc no longer skews it).
    """
    inv = dim_inventory.select(F.col("inventory_pk").alias("inventory_fk"), "rating")
    per_version = fact_payment.groupBy(
        "inventory_fk", month_of_date_key("payment_date_fk").alias("month")
    ).agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("rows"))
    return (
        per_version.join(inv, "inventory_fk")
        .groupBy("month", "rating")
        .agg(
            F.sum("amount").cast(MONEY).alias("revenue"),
            F.sum("rows").cast("bigint").alias("fact_rows"),
        )
    )


def revenue_by_city_month(fact_payment: DataFrame, dim_staff: DataFrame) -> DataFrame:
    """Revenue and distinct payments per city of the taking employee's store, per month."""
    staff = dim_staff.select(F.col("staff_pk").alias("staff_fk"), "city_name")
    return (
        fact_payment.join(staff, "staff_fk")
        .groupBy("city_name", month_of_date_key("payment_date_fk").alias("month"))
        .agg(
            F.sum("amount").cast(MONEY).alias("revenue"),
            F.countDistinct("payment_id").cast("bigint").alias("payments"),
        )
    )


def rentals_by_weekday(fact_rental: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct rentals and fact rows per year and weekday of the rental day."""
    days = F.broadcast(
        calendar.select(
            F.col("date_dim_pk").alias("rental_date_fk"), "year_actual", "day_name", "weekend_indr"
        )
    )
    return (
        fact_rental.join(days, "rental_date_fk")
        .groupBy("year_actual", "day_name")
        .agg(
            F.first("weekend_indr").alias("weekend_indr"),
            F.countDistinct("rental_id").cast("bigint").alias("rentals"),
            F.count(F.lit(1)).cast("bigint").alias("fact_rows"),
        )
    )


def staff_revenue_rank(fact_payment: DataFrame, dim_staff: DataFrame) -> DataFrame:
    """Revenue per employee over all their versions, ranked within the active version's city."""
    versions = dim_staff.select(F.col("staff_pk").alias("staff_fk"), "staff_id")
    revenue = (
        fact_payment.groupBy("staff_fk")
        .agg(F.sum("amount").alias("amount"))
        .join(versions, "staff_fk")
        .groupBy("staff_id")
        .agg(F.sum("amount").cast(MONEY).alias("revenue"))
    )
    active_city = (
        dim_staff.where(F.col("is_active"))
        .groupBy("staff_id")
        .agg(F.max("city_name").alias("city_name"))
    )
    ranked = revenue.join(active_city, "staff_id", "left")
    return rank_desc_within(ranked, ["city_name"], "revenue", "city_rank").select(
        "staff_id", "city_name", "revenue", "city_rank"
    )


def top_films_by_revenue(
    fact_payment: DataFrame, dim_inventory: DataFrame, calendar: DataFrame, top: int = 10
) -> DataFrame:
    """The ``top`` films by revenue per quarter; ties at the cut all kept."""
    inv = dim_inventory.select(F.col("inventory_pk").alias("inventory_fk"), "film_id")
    days = F.broadcast(
        calendar.select(F.col("date_dim_pk").alias("payment_date_fk"), "year_actual", "quarter_actual")
    )
    per_film = (
        fact_payment.join(days, "payment_date_fk")
        .groupBy("inventory_fk", "year_actual", "quarter_actual")
        .agg(F.sum("amount").alias("amount"))
        .join(inv, "inventory_fk")
        .groupBy("year_actual", "quarter_actual", "film_id")
        .agg(F.sum("amount").cast(MONEY).alias("revenue"))
    )
    titles = dim_inventory.groupBy("film_id").agg(F.max("title").alias("title"))
    w = Window.partitionBy("year_actual", "quarter_actual").orderBy(F.col("revenue").desc())
    ranked = per_film.withColumn("film_rank", F.rank().over(w).cast("int")).where(
        F.col("film_rank") <= top
    )
    return ranked.join(titles, "film_id", "left").select(
        "year_actual", "quarter_actual", "film_id", "title", "revenue", "film_rank"
    )


def unpaid_rentals_by_month(fact_rental: DataFrame) -> DataFrame:
    """Distinct rentals, distinct unpaid rentals and their share per rental month."""
    per_rental = fact_rental.groupBy(
        month_of_date_key("rental_date_fk").alias("month"), "rental_id"
    ).agg(F.max(F.col("amount").isNull().cast("int")).alias("_unpaid"))
    return (
        per_rental.groupBy("month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rentals"),
            F.sum("_unpaid").cast("bigint").alias("unpaid"),
        )
        .withColumn("unpaid_share", F.col("unpaid").cast("double") / F.col("rentals"))
    )


def late_returns_by_month(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Returned rentals, late ones (kept longer than the film's duration) and the share.

    A rental is late when it was kept more than ``rental_duration`` whole
    days of 24 hours; a return stamped before the rental is never late.
    """
    disc_film = inventory.select("inventory_id", "film_id").dropDuplicates()
    durations = film.select("film_id", "rental_duration")
    returned = rental.where(F.col("return_date").isNotNull()).select(
        "inventory_id", "rental_date", "return_date"
    )
    joined = returned.join(disc_film, "inventory_id").join(durations, "film_id")
    due = F.col("rental_date") + F.make_dt_interval(days=F.col("rental_duration").cast("int"))
    late = F.col("return_date") > due
    return (
        joined.groupBy(yyyymm("rental_date").alias("month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("returned"),
            F.count_if(late).cast("bigint").alias("late"),
        )
        .withColumn("late_share", F.col("late").cast("double") / F.col("returned"))
    )


def open_rentals_month_end(
    rental: DataFrame, first_month: str, months: int, house_customer: int = 1
) -> DataFrame:
    """Rentals still out at the end of each of ``months`` months from ``first_month``.

    A rental is out at the end of month m when it started before the next
    month began and was not back by then.  Each rental becomes a +1 event in
    its start month and a -1 event in its return month (never before its
    start month), and a running sum over the months gives the count still
    out, so every rental is read once whatever its span.  The month table
    has one row per month, so its window needs no partitioning.
    """
    spark = rental.sparkSession
    first = F.lit(first_month).cast("date")
    month_list = spark.range(months).select(
        yyyymm(F.add_months(first, F.col("id").cast("int"))).alias("month")
    )
    house = (F.col("customer_id") == house_customer).cast("bigint")
    starts = rental.select(
        yyyymm("rental_date").alias("month"), F.lit(1).cast("bigint").alias("d"), house.alias("h")
    )
    stops = rental.where(F.col("return_date").isNotNull()).select(
        F.greatest(yyyymm("rental_date"), yyyymm("return_date")).alias("month"),
        F.lit(-1).cast("bigint").alias("d"),
        (-house).alias("h"),
    )
    events = (
        starts.unionByName(stops)
        .select(F.greatest(F.col("month"), yyyymm(first)).alias("month"), "d", "h")
        .groupBy("month")
        .agg(F.sum("d").alias("d"), F.sum("h").alias("h"))
    )
    per_month = month_list.join(events, "month", "left")
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.select(
        "month",
        F.sum(F.coalesce("d", F.lit(0))).over(w).cast("bigint").alias("open_rentals"),
        F.sum(F.coalesce("h", F.lit(0))).over(w).cast("bigint").alias("house_open"),
    )


def customer_monthly_revenue(payment: DataFrame) -> DataFrame:
    """Payments and amount per customer and month, ranked by amount within the month.

    A month's customers grow with the data, so the rank is computed over
    ranges of (month, amount) rather than one task per month.
    """
    per_customer = payment.groupBy("customer_id", yyyymm("payment_date").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.sum("amount").cast(MONEY).alias("amount"),
    )
    return rank_desc_within(per_customer, ["month"], "amount", "month_rank")


def approx_distinct_customers_monthly(payment: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct paying customers per month."""
    return payment.groupBy(yyyymm("payment_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers")
    )


def payment_amount_quantiles(payment: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of amounts per month (rank error ~1/accuracy)."""
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9], accuracy)
    return (
        payment.groupBy(yyyymm("payment_date").alias("month"))
        .agg(q.alias("_q"))
        .select("month", F.col("_q")[0].alias("median_amount"), F.col("_q")[1].alias("p90_amount"))
    )


def point_in_time(dim: DataFrame, at: str) -> DataFrame:
    """Dimension versions whose half-open validity range holds ``at``."""
    t = ntz(at)
    return dim.where((F.col("effective_date_from") <= t) & (t < F.col("effective_date_to")))


def inventory_utilization_by_month(
    fact_rental: DataFrame, dim_inventory: DataFrame, first_month: str, months: int
) -> DataFrame:
    """Discs on the books at each month end, discs rented that month, and the share.

    ``active_discs`` counts distinct discs with a version whose validity range
    holds the month's end (the first instant of the next month);
    ``rented_discs`` counts distinct discs with a rental fact row dated in the
    month.  Each version is expanded only into the reporting months it can
    cover (at most ``months``), so no version is paired with every month.
    """
    spark = fact_rental.sparkSession
    first = F.lit(first_month).cast("date")
    last = F.add_months(first, months - 1)
    month_list = spark.range(months).select(
        yyyymm(F.add_months(first, F.col("id").cast("int"))).alias("month")
    )
    lo = F.greatest(F.add_months(F.trunc(F.to_date("effective_date_from"), "month"), -1), first)
    hi = F.least(F.trunc(F.to_date("effective_date_to"), "month"), last)
    covered = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )
    month_end = F.add_months(F.col("m"), 1).cast("timestamp_ntz")
    active = (
        dim_inventory.select("inventory_id", "effective_date_from", "effective_date_to", F.explode(covered).alias("m"))
        .where((F.col("effective_date_from") <= month_end) & (month_end < F.col("effective_date_to")))
        .select(yyyymm("m").alias("month"), "inventory_id")
        .distinct()
        .groupBy("month")
        .agg(F.count(F.lit(1)).cast("bigint").alias("active_discs"))
    )
    discs = dim_inventory.select(F.col("inventory_pk").alias("inventory_fk"), "inventory_id")
    rented = (
        fact_rental.select(month_of_date_key("rental_date_fk").alias("month"), "inventory_fk")
        .distinct()
        .join(discs, "inventory_fk")
        .select("month", "inventory_id")
        .distinct()
        .groupBy("month")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rented_discs"))
    )
    out = month_list.join(active, "month", "left").join(rented, "month", "left")
    active_n = F.coalesce(F.col("active_discs"), F.lit(0).cast("bigint"))
    rented_n = F.coalesce(F.col("rented_discs"), F.lit(0).cast("bigint"))
    return out.select(
        "month",
        active_n.alias("active_discs"),
        rented_n.alias("rented_discs"),
        F.when(active_n > 0, rented_n.cast("double") / active_n).alias("utilization"),
    )


def customer_cohort_retention(rental: DataFrame) -> DataFrame:
    """Share of the customers who first rented in a month that rent again so many months later.

    Rentals are reduced to one row per customer and month before anything
    else, so a customer with very many rentals costs no more than others.
    """
    number = F.year("rental_date") * 12 + F.month("rental_date") - 1
    active = rental.select("customer_id", number.alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("first"))
    sizes = cohorts.groupBy("first").agg(F.count(F.lit(1)).alias("cohort_customers"))
    later = (
        active.join(cohorts, "customer_id")
        .groupBy("first", (F.col("month") - F.col("first")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return later.join(sizes, "first").select(
        (F.floor(F.col("first") / 12) * 100 + F.col("first") % 12 + 1).cast("int").alias("cohort_month"),
        "months_since",
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
    )


def films_rented_together(rental: DataFrame, dim_inventory: DataFrame, most: int = 10) -> DataFrame:
    """For each film, the films whose customers overlap most with its own, up to rank ``most``.

    A rental belongs to the films its disc held when it began.  Similarity is
    the share of customers who rented both films among those who rented either.
    Equal shares have the lowest rank, so ties at the last place all appear.
    """
    discs = dim_inventory.select(
        F.col("inventory_id").alias("_disc"), "film_id", "effective_date_from", "effective_date_to"
    )
    held = (
        (F.col("inventory_id") == F.col("_disc"))
        & (F.col("effective_date_from") <= F.col("rental_date"))
        & (F.col("rental_date") < F.col("effective_date_to"))
    )
    rented = rental.join(discs, held).select("film_id", "customer_id").distinct()
    # one row per film, a catalogue that doesn't grow with the rentals
    customers = rented.groupBy("film_id").agg(F.count(F.lit(1)).alias("customers"))
    pairs = shared_members(rented, "film_id", "customer_id")
    both_ways = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("first").alias("film_id"), F.col("second").alias("other_film_id")),
                F.struct(F.col("second").alias("film_id"), F.col("first").alias("other_film_id")),
            )
        ).alias("pair"),
        F.col("shared").alias("common_customers"),
    ).select("pair.*", "common_customers")
    others = customers.select(F.col("film_id").alias("other_film_id"), F.col("customers").alias("other_customers"))
    either = F.col("customers") + F.col("other_customers") - F.col("common_customers")
    by_similarity = Window.partitionBy("film_id").orderBy(F.desc("similarity"))
    return (
        both_ways.join(customers, "film_id")
        .join(others, "other_film_id")
        .select("film_id", "other_film_id", "common_customers", (F.col("common_customers") / either).alias("similarity"))
        .withColumn("film_rank", F.rank().over(by_similarity))
        .where(F.col("film_rank") <= most)
    )


def revenue_at_every_level(
    fact_payment: DataFrame, dim_inventory: DataFrame, dim_staff: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Revenue and distinct payments by quarter, city and rating, with every subtotal and the grand total.

    ``all_quarters``, ``all_cities`` and ``all_ratings`` tell a subtotal from a
    film without a rating, both of which have a NULL rating.

    A payment can fall in several groups, as discs and employees have
    versions, so its groups are made distinct within each payment: payments
    are shuffled once, not once per level, and what follows are sums that
    combine within each task.
    """
    days = F.broadcast(calendar.select(F.col("date_dim_pk").alias("payment_date_fk"), "year_actual", "quarter_actual"))
    parts = (
        fact_payment.join(dim_inventory.select(F.col("inventory_pk").alias("inventory_fk"), "rating"), "inventory_fk")
        .join(dim_staff.select(F.col("staff_pk").alias("staff_fk"), "city_name"), "staff_fk")
        .join(days, "payment_date_fk")
        .groupBy("payment_id")
        .agg(F.collect_list(F.struct("year_actual", "quarter_actual", "city_name", "rating", "amount")).alias("parts"))
    )

    def group(part: Column, quarters: bool, cities: bool, ratings: bool) -> Column:
        """The group of a part in which the marked columns are totalled."""
        return F.struct(
            F.lit(quarters).alias("all_quarters"),
            F.lit(cities).alias("all_cities"),
            F.lit(ratings).alias("all_ratings"),
            F.when(F.lit(not quarters), part["year_actual"]).alias("year_actual"),
            F.when(F.lit(not quarters), part["quarter_actual"]).alias("quarter_actual"),
            F.when(F.lit(not cities), part["city_name"]).alias("city_name"),
            F.when(F.lit(not ratings), part["rating"]).alias("rating"),
        )

    def rows(quarters: bool, cities: bool, ratings: bool) -> list[Column]:
        """Rows that add up to the revenue and the payments of each group at one level."""
        in_group = lambda part: group(part, quarters, cities, ratings)
        row = lambda of, amount, payments: F.struct(
            of.alias("group"), amount.cast(MONEY).alias("amount"), F.lit(payments).alias("payments")
        )
        return [
            F.transform("parts", lambda part: row(in_group(part), part["amount"], 0)),
            F.transform(F.array_distinct(F.transform("parts", in_group)), lambda of: row(of, F.lit(0), 1)),
        ]

    levels = [column for level in product((False, True), repeat=3) for column in rows(*level)]
    return (
        parts.select(F.explode(F.concat(*levels)).alias("row"))
        .groupBy("row.group")
        .agg(F.sum("row.amount").cast(MONEY).alias("revenue"), F.sum("row.payments").alias("payments"))
        .select("group.*", "revenue", "payments")
    )


def _ends(rental: DataFrame) -> DataFrame:
    """Rentals with their ``end``: the return, or the disc's next rental if that comes first; NULL if neither is known.

    The next rental is looked up within the disc's month and else among the
    first rentals of its months, so a disc with very many rentals is spread
    over tasks.
    """
    rows = rental.select("rental_id", "inventory_id", "rental_date", "return_date", yyyymm("rental_date").alias("month"))
    in_month = Window.partitionBy("inventory_id", "month").orderBy("rental_date", "rental_id")
    months = rows.groupBy("inventory_id", "month").agg(F.min("rental_date").alias("first"))
    later = months.select(
        "inventory_id", "month", F.lead("first").over(Window.partitionBy("inventory_id").orderBy("month")).alias("later")
    )
    found = rows.withColumn("next", F.lead("rental_date").over(in_month)).join(later, ["inventory_id", "month"])
    # least() ignores NULLs
    return found.withColumn("end", F.least("return_date", F.coalesce("next", "later"))).drop("month", "next", "later")


def peak_discs_out(rental: DataFrame, dim_inventory: DataFrame) -> DataFrame:
    """Per film, the most discs out at one time, since when, and the discs owned then.

    A rental counts for each film that its disc held when it began, from its
    date until just before its end (see ``_ends``).  Starts and ends are summed
    per film and moment; running sums within a film's month continue from the
    totals of its earlier months, so a popular film is spread over tasks.
    """
    held = version_lists(dim_inventory, "inventory_id", "film_id", "versions")
    out = _ends(rental).where("end is null or end > rental_date").join(held, "inventory_id")
    out = out.select("rental_date", "end", F.explode(F.array_distinct(versions_at("versions", "rental_date"))).alias("film_id"))
    step = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).cast("bigint").alias("discs"))
    steps = out.select("film_id", F.explode(F.array(step("rental_date", 1), step("end", -1))).alias("step")).select("film_id", "step.*")
    moments = steps.where("at is not null").groupBy("film_id", "at", yyyymm("at").alias("month")).agg(F.sum("discs").alias("discs"))

    earlier_months = Window.partitionBy("film_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    before = moments.groupBy("film_id", "month").agg(F.sum("discs").alias("discs")).select(
        "film_id", "month", F.coalesce(F.sum("discs").over(earlier_months), F.lit(0)).alias("before")
    )
    so_far = F.sum("discs").over(Window.partitionBy("film_id", "month").orderBy("at"))
    counted = moments.withColumn("so_far", so_far).join(before, ["film_id", "month"])
    # the highest count, and of its moments the first
    best = F.min(F.struct((-(F.col("before") + F.col("so_far"))).alias("out"), "at"))
    peaks = counted.groupBy("film_id").agg(best.alias("peak")).select(
        "film_id", (-F.col("peak.out")).alias("peak_out"), F.col("peak.at").alias("peak_from")
    )
    owned = (
        dim_inventory.join(peaks, "film_id")
        .where("effective_date_from <= peak_from and peak_from < effective_date_to")
        .groupBy("film_id")
        .agg(F.count_distinct("inventory_id").alias("discs_owned"))
    )
    return peaks.where("peak_out > 0").join(owned, "film_id", "left").select(
        "film_id", "peak_out", "peak_from", F.coalesce("discs_owned", F.lit(0)).alias("discs_owned")
    )
