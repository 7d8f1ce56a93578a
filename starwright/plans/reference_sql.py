"""Reference SQL (DuckDB dialect) stating what jobs return, used as test oracles.

Each constant reads the raw source tables registered as views under their
own names (``src_film``, ``src_inventory``, ...) and returns the same
columns as the job it is named after.  The statements are written directly
from the load rules, independently of the Spark operators: the dimension
histories, for example, are chains of per-load merges rather than the
one-pass window computation.  Load-by-load statements are generated from a
template per load, so every load applies literally the same SQL.
"""

from __future__ import annotations

LOADS = ("2023-07-01 00:00:00", "2024-01-01 00:00:00", "2024-07-01 00:00:00", "2025-01-01 00:00:00")
LOW = "TIMESTAMP '1900-01-01 00:00:00'"
HIGH = "TIMESTAMP '9999-01-01 00:00:00'"


def _ts(text: str) -> str:
    return f"TIMESTAMP '{text}'"


# ------------------------------------------------------------ staged tables

VALID_FILM = """
SELECT film_id, title, description, release_year, language_id, rental_duration, rental_rate,
       length, replacement_cost, rating, last_update, special_features, fulltext
FROM src_film
WHERE film_id IS NOT NULL AND title IS NOT NULL AND length(title) <= 255
  AND language_id IS NOT NULL AND rental_duration IS NOT NULL AND rental_rate IS NOT NULL
  AND replacement_cost IS NOT NULL AND (rating IS NULL OR length(rating) <= 10)
  AND last_update IS NOT NULL AND fulltext IS NOT NULL
"""
VALID_CITY = """
SELECT city_id, city FROM src_city
WHERE city_id IS NOT NULL AND city IS NOT NULL AND length(city) <= 50
"""
VALID_ADDRESS = """
SELECT address_id, address, district, city_id FROM src_address
WHERE address_id IS NOT NULL AND address IS NOT NULL AND length(address) <= 50
  AND district IS NOT NULL AND length(district) <= 20 AND city_id IS NOT NULL
"""
VALID_STORE = """
SELECT store_id, address_id FROM src_store WHERE store_id IS NOT NULL AND address_id IS NOT NULL
"""
VALID_RENTAL = """
SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id FROM src_rental
WHERE rental_id IS NOT NULL AND rental_date IS NOT NULL AND inventory_id IS NOT NULL
  AND customer_id IS NOT NULL AND staff_id IS NOT NULL
"""
VALID_PAYMENT = """
SELECT payment_id, customer_id, staff_id, rental_id, amount, payment_date FROM src_payment
WHERE payment_id IS NOT NULL AND customer_id IS NOT NULL AND staff_id IS NOT NULL
  AND rental_id IS NOT NULL AND amount IS NOT NULL AND payment_date IS NOT NULL
"""
VALID_INVENTORY = """
SELECT inventory_id, film_id, store_id, last_update, deleted, snapshot_ts FROM src_inventory
WHERE inventory_id IS NOT NULL AND film_id IS NOT NULL AND store_id IS NOT NULL
  AND last_update IS NOT NULL
"""
VALID_STAFF = """
SELECT staff_id, first_name, last_name, store_id, deleted, last_update, snapshot_ts FROM src_staff
WHERE staff_id IS NOT NULL AND first_name IS NOT NULL AND length(first_name) <= 45
  AND last_name IS NOT NULL AND length(last_name) <= 45 AND store_id IS NOT NULL
  AND last_update IS NOT NULL
"""

STAGED_FILM_SQL = VALID_FILM
STAGED_CITY_SQL = VALID_CITY
STAGED_ADDRESS_SQL = VALID_ADDRESS
STAGED_STORE_SQL = VALID_STORE
STAGED_RENTAL_SQL = VALID_RENTAL
STAGED_PAYMENT_SQL = VALID_PAYMENT


def _deltas(valid: str, cols: str) -> str:
    parts = []
    previous = LOW
    for ts in LOADS:
        parts.append(
            f"SELECT {_ts(ts)} AS load_ts, {cols} FROM ({valid}) v "
            f"WHERE v.snapshot_ts = {_ts(ts)} AND (v.deleted > {previous} OR v.last_update > {previous})"
        )
        previous = _ts(ts)
    return "\nUNION ALL\n".join(parts)


INVENTORY_DELTAS_SQL = _deltas(VALID_INVENTORY, "inventory_id, film_id, store_id, last_update, deleted")
STAFF_DELTAS_SQL = _deltas(VALID_STAFF, "staff_id, first_name, last_name, store_id, deleted, last_update")

WATERMARK_LOG_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, {_ts(ts)} AS update_dt"
    for ts in LOADS
    for name in ("staging.inventory", "staging.staff")
)

WATERMARKS_AFTER_TWO_LOADS_SQL = f"""
SELECT n.table_name, coalesce(max(l.update_dt), {LOW}) AS watermark
FROM (VALUES ('staging.inventory'), ('staging.staff'), ('staging.film')) n(table_name)
LEFT JOIN ({"UNION ALL".join(
    f" SELECT '{name}' AS table_name, {_ts(ts)} AS update_dt "
    for ts in LOADS[:2] for name in ("staging.inventory", "staging.staff"))}) l
  ON l.table_name = n.table_name
GROUP BY n.table_name
"""

# ------------------------------------------------------------------- checks

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM {t}"
    for t, cols in (
        ("src_film", "film_id title language_id rental_duration rental_rate replacement_cost last_update fulltext"),
        ("src_city", "city_id city"),
        ("src_address", "address_id address district city_id"),
        ("src_store", "store_id address_id"),
        ("src_staff", "staff_id first_name last_name store_id last_update"),
        ("src_inventory", "inventory_id film_id store_id last_update"),
        ("src_rental", "rental_id rental_date inventory_id customer_id staff_id"),
        ("src_payment", "payment_id customer_id staff_id rental_id amount payment_date"),
    )
    for c in cols.split()
)

CHECK_WIDTHS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE length({c}) > {w}) AS BIGINT) AS over_long, "
    f"CAST(max(length({c})) AS INTEGER) AS max_length FROM {t}"
    for t, c, w in (
        ("src_film", "title", 255), ("src_film", "rating", 10), ("src_city", "city", 50),
        ("src_address", "address", 50), ("src_address", "district", 20),
        ("src_staff", "first_name", 45), ("src_staff", "last_name", 45),
    )
)

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, {snap} AS snapshot_ts,
       CAST(count(*) AS BIGINT) AS copies, count(DISTINCT to_json(x)) = 1 AS identical
FROM {t} x GROUP BY {k}{grp} HAVING count(*) > 1"""
    for t, k, snap, grp in (
        ("src_film", "film_id", "CAST(NULL AS TIMESTAMP)", ""),
        ("src_city", "city_id", "CAST(NULL AS TIMESTAMP)", ""),
        ("src_address", "address_id", "CAST(NULL AS TIMESTAMP)", ""),
        ("src_store", "store_id", "CAST(NULL AS TIMESTAMP)", ""),
        ("src_rental", "rental_id", "CAST(NULL AS TIMESTAMP)", ""),
        ("src_payment", "payment_id", "CAST(NULL AS TIMESTAMP)", ""),
        ("src_inventory", "inventory_id", "snapshot_ts", ", snapshot_ts"),
        ("src_staff", "staff_id", "snapshot_ts", ", snapshot_ts"),
    )
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{cc}' AS child, '{p}.{pc}' AS parent,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT {cc}) AS BIGINT) AS orphan_values
FROM {c} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"""
    for c, cc, p, pc in (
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
)

SURROGATE_KEYS_SQL = f"""
SELECT inventory_id, CAST(1000 + row_number() OVER (ORDER BY inventory_id) AS BIGINT) AS inventory_pk
FROM (SELECT DISTINCT inventory_id FROM src_inventory WHERE snapshot_ts = {_ts(LOADS[3])})
"""

# --------------------------------------------------------- dimension merges

_LOCATION = f"""
SELECT s.store_id, a.address, a.district, c.city AS city_name
FROM ({VALID_STORE}) s JOIN ({VALID_ADDRESS}) a ON s.address_id = a.address_id
JOIN ({VALID_CITY}) c ON a.city_id = c.city_id
"""

_DIMS = {
    "inventory": dict(
        key="inventory_id", pk="inventory_pk",
        delta_sql=INVENTORY_DELTAS_SQL,
        lookup=f"({VALID_FILM})",
        lookup_key="film_id",
        attrs="d.film_id, f.title, f.rental_duration, f.rental_rate, f.length, f.rating",
        attr_names="film_id, title, rental_duration, rental_rate, length, rating",
    ),
    "staff": dict(
        key="staff_id", pk="staff_pk",
        delta_sql=STAFF_DELTAS_SQL,
        lookup=f"({_LOCATION})",
        lookup_key="store_id",
        attrs="d.first_name, d.last_name, f.address, f.district, f.city_name",
        attr_names="first_name, last_name, address, district, city_name",
    ),
}


def _merge_ctes(entity: str, loads: int, p: str = "") -> list[str]:
    """CTEs {p}dim1..{p}dimN: the dimension after each of the first ``loads`` merges."""
    cfg = _DIMS[entity]
    key, pk, attrs, names = cfg["key"], cfg["pk"], cfg["attrs"], cfg["attr_names"]
    ctes = [f"{p}deltas AS ({cfg['delta_sql']})", f"{p}look AS (SELECT * FROM {cfg['lookup']})"]
    lk = cfg["lookup_key"]
    ctes.append(
        f"{p}dim0 AS (SELECT CAST(NULL AS BIGINT) AS {pk}, CAST(NULL AS BIGINT) AS {key}, "
        + ", ".join(f"NULL AS {n.strip()}" for n in names.split(","))
        + ", CAST(NULL AS TIMESTAMP) AS effective_date_from, CAST(NULL AS TIMESTAMP) AS effective_date_to,"
        + " CAST(NULL AS BOOLEAN) AS is_active WHERE false)"
    )
    for i, ts in enumerate(LOADS[:loads], start=1):
        prev, d = f"{p}dim{i - 1}", f"{p}d{i}"
        ctes.append(f"{d} AS (SELECT DISTINCT * EXCLUDE (load_ts) FROM {p}deltas WHERE load_ts = {_ts(ts)})")
        ctes.append(
            f"""{p}dim{i} AS (
  SELECT m.{pk}, m.{key}, {", ".join("m." + n.strip() for n in names.split(","))},
         m.effective_date_from,
         CASE WHEN m.is_active AND d.{key} IS NOT NULL THEN coalesce(d.deleted, d.last_update)
              ELSE m.effective_date_to END AS effective_date_to,
         CASE WHEN m.is_active AND d.{key} IS NOT NULL THEN false ELSE m.is_active END AS is_active
  FROM {prev} m LEFT JOIN {d} d ON m.{key} = d.{key}
  UNION ALL
  SELECT CAST((SELECT coalesce(max({pk}), 0) FROM {prev}) + row_number() OVER (ORDER BY kind, {key}) AS BIGINT),
         {key}, {names}, effective_date_from, effective_date_to, is_active
  FROM (
    SELECT 0 AS kind, d.{key}, {attrs}, {LOW} AS effective_date_from,
           coalesce(d.deleted, {HIGH}) AS effective_date_to, d.deleted IS NULL AS is_active
    FROM {d} d JOIN {p}look f ON d.{lk} = f.{lk}
    WHERE d.{key} NOT IN (SELECT {key} FROM {prev})
    UNION ALL
    SELECT 1 AS kind, d.{key}, {attrs}, d.last_update, {HIGH}, true
    FROM {d} d JOIN {p}look f ON d.{lk} = f.{lk}
    WHERE d.{key} IN (SELECT {key} FROM {prev}) AND d.deleted IS NULL
  ) added
)"""
        )
    return ctes


def _merge_chain(entity: str, loads: int) -> str:
    return "WITH " + ",\n".join(_merge_ctes(entity, loads)) + "\n"


def _dim_after(entity: str, loads: int) -> str:
    return _merge_chain(entity, loads) + f"SELECT * FROM dim{loads}"


DIM_INVENTORY_INITIAL_SQL = _dim_after("inventory", 1)
DIM_STAFF_INITIAL_SQL = _dim_after("staff", 1)
DIM_INVENTORY_SCD2_SQL = _dim_after("inventory", 2)
DIM_STAFF_SCD2_SQL = _dim_after("staff", 2)
DIM_INVENTORY_HISTORY_SQL = _dim_after("inventory", 4)
DIM_STAFF_HISTORY_SQL = _dim_after("staff", 4)

DIM_INVENTORY_AS_OF_SQL = (
    _merge_chain("inventory", 4)
    + "SELECT * FROM dim4 WHERE effective_date_from <= TIMESTAMP '2024-03-15 00:00:00' "
    "AND TIMESTAMP '2024-03-15 00:00:00' < effective_date_to"
)
DIM_STAFF_AS_OF_SQL = (
    _merge_chain("staff", 4)
    + "SELECT * FROM dim4 WHERE effective_date_from <= TIMESTAMP '2024-03-15 00:00:00' "
    "AND TIMESTAMP '2024-03-15 00:00:00' < effective_date_to"
)

INVENTORY_NEW_KEYS_SQL = (
    _merge_chain("inventory", 1)
    + f"SELECT DISTINCT inventory_id FROM deltas WHERE load_ts = {_ts(LOADS[1])} "
    "AND inventory_id NOT IN (SELECT inventory_id FROM dim1)"
)

INVENTORY_CHANGE_CLASSES_SQL = _merge_chain("inventory", 1) + f"""
SELECT DISTINCT d.inventory_id,
       CASE WHEN d.inventory_id NOT IN (SELECT inventory_id FROM dim1) THEN 'new'
            WHEN d.deleted IS NOT NULL THEN 'deleted' ELSE 'changed' END AS change_class,
       d.film_id IN (SELECT film_id FROM look) AS film_found
FROM deltas d WHERE d.load_ts = {_ts(LOADS[1])}
"""

STAFF_CHANGE_CLASSES_SQL = _merge_chain("staff", 1) + f"""
SELECT DISTINCT d.staff_id,
       CASE WHEN d.staff_id NOT IN (SELECT staff_id FROM dim1) THEN 'new'
            WHEN d.deleted IS NOT NULL THEN 'deleted' ELSE 'changed' END AS change_class,
       d.store_id IN (SELECT store_id FROM look) AS location_found
FROM deltas d WHERE d.load_ts = {_ts(LOADS[1])}
"""

# -------------------------------------------------------------------- facts

_CALENDAR = "(SELECT CAST(range AS DATE) AS day FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY))"


def _dims_after(loads: int, staff_loads: int | None = None) -> str:
    """CTEs inv_dim and staff_dim (both dimensions after ``loads`` merges, or staff after fewer) and the staged facts."""
    staff_loads = staff_loads or loads
    ctes = _merge_ctes("inventory", loads, "i_") + _merge_ctes("staff", staff_loads, "s_")
    ctes += [
        f"inv_dim AS (SELECT * FROM i_dim{loads})",
        f"staff_dim AS (SELECT * FROM s_dim{staff_loads})",
        f"pay AS ({VALID_PAYMENT})",
        f"ren AS ({VALID_RENTAL})",
        f"cal AS {_CALENDAR}",
    ]
    return "WITH " + ",\n".join(ctes) + "\n"


def _fact_payment(loads: int, staff_loads: int | None = None) -> str:
    return _dims_after(loads, staff_loads) + """,
fp AS (
  SELECT p.payment_id, CAST(strftime(CAST(p.payment_date AS DATE), '%Y%m%d') AS INTEGER) AS payment_date_fk,
         i.inventory_pk AS inventory_fk, s.staff_pk AS staff_fk, CAST(sum(p.amount) AS DECIMAL(7,2)) AS amount
  FROM pay p JOIN ren r ON p.rental_id = r.rental_id
  JOIN inv_dim i ON r.inventory_id = i.inventory_id
  JOIN staff_dim s ON p.staff_id = s.staff_id
  JOIN cal ON CAST(p.payment_date AS DATE) = cal.day
  GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY payment_id, payment_date_fk, inventory_fk, staff_fk) AS BIGINT) AS payment_pk,
       payment_id, amount, payment_date_fk, inventory_fk, staff_fk
FROM fp
"""


def _fact_rental(loads: int) -> str:
    return _dims_after(loads) + """,
fr AS (
  SELECT r.rental_id, i.inventory_pk AS inventory_fk, s.staff_pk AS staff_fk,
         CAST(strftime(CAST(r.rental_date AS DATE), '%Y%m%d') AS INTEGER) AS rental_date_fk,
         CAST(strftime(rc.day, '%Y%m%d') AS INTEGER) AS return_date_fk,
         CAST(count(*) AS SMALLINT) AS cnt, CAST(sum(p.amount) AS DECIMAL(7,2)) AS amount
  FROM ren r JOIN cal ON CAST(r.rental_date AS DATE) = cal.day
  JOIN inv_dim i ON r.inventory_id = i.inventory_id
  JOIN staff_dim s ON r.staff_id = s.staff_id
  LEFT JOIN pay p ON p.rental_id = r.rental_id
  LEFT JOIN cal rc ON CAST(r.return_date AS DATE) = rc.day
  GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY rental_id, inventory_fk, staff_fk, rental_date_fk, return_date_fk NULLS FIRST) AS BIGINT) AS rental_pk,
       rental_id, inventory_fk, staff_fk, rental_date_fk, return_date_fk, cnt, amount
FROM fr
"""


FACT_PAYMENT_SQL = _fact_payment(1)
FACT_RENTAL_SQL = _fact_rental(1)
FULL_LOAD_FIRST_RUN_SQL = FACT_RENTAL_SQL
FACT_PAYMENT_FOUR_RUNS_SQL = _fact_payment(4)
CORE_SINGLE_TABLE_LOADS_SQL = _fact_payment(2, staff_loads=1)
FACT_RENTAL_FOUR_RUNS_SQL = _fact_rental(4)

REVENUE_BY_MONTH_RATING_SQL = f"""
SELECT CAST(f.payment_date_fk // 100 AS INTEGER) AS month, i.rating,
       CAST(sum(f.amount) AS DECIMAL(20,2)) AS revenue, CAST(count(*) AS BIGINT) AS fact_rows
FROM ({FACT_PAYMENT_FOUR_RUNS_SQL}) f
JOIN ({DIM_INVENTORY_HISTORY_SQL}) i ON f.inventory_fk = i.inventory_pk
GROUP BY ALL
"""

UNPAID_RENTALS_BY_MONTH_SQL = f"""
SELECT month, CAST(count(*) AS BIGINT) AS rentals, CAST(sum(unpaid) AS BIGINT) AS unpaid,
       sum(unpaid) / count(*) AS unpaid_share
FROM (SELECT CAST(rental_date_fk // 100 AS INTEGER) AS month, rental_id,
             max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) AS unpaid
      FROM ({FACT_RENTAL_FOUR_RUNS_SQL}) GROUP BY ALL)
GROUP BY month
"""

# ------------------------------------------------------- staged-table reports

CUSTOMER_MONTHLY_REVENUE_SQL = f"""
SELECT customer_id, month, payments, amount,
       CAST(rank() OVER (PARTITION BY month ORDER BY amount DESC) AS INTEGER) AS month_rank
FROM (SELECT customer_id, CAST(year(payment_date) * 100 + month(payment_date) AS INTEGER) AS month,
             CAST(count(*) AS BIGINT) AS payments, CAST(sum(amount) AS DECIMAL(20,2)) AS amount
      FROM ({VALID_PAYMENT}) GROUP BY ALL)
"""

LATE_RETURNS_BY_MONTH_SQL = f"""
SELECT CAST(year(r.rental_date) * 100 + month(r.rental_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS returned,
       CAST(count(*) FILTER (WHERE r.return_date > r.rental_date + f.rental_duration * INTERVAL 1 DAY) AS BIGINT) AS late,
       count(*) FILTER (WHERE r.return_date > r.rental_date + f.rental_duration * INTERVAL 1 DAY) / count(*) AS late_share
FROM ({VALID_RENTAL}) r
JOIN (SELECT DISTINCT inventory_id, film_id FROM src_inventory WHERE snapshot_ts = {_ts(LOADS[3])}) i
  ON r.inventory_id = i.inventory_id
JOIN ({VALID_FILM}) f ON i.film_id = f.film_id
WHERE r.return_date IS NOT NULL
GROUP BY 1
"""

OPEN_RENTALS_MONTH_END_SQL = f"""
SELECT CAST(year(m) * 100 + month(m) AS INTEGER) AS month,
       CAST(count(r.rental_id) AS BIGINT) AS open_rentals,
       CAST(count(r.rental_id) FILTER (WHERE r.customer_id = 1) AS BIGINT) AS house_open
FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) t(m)
LEFT JOIN ({VALID_RENTAL}) r
  ON r.rental_date < m + INTERVAL 1 MONTH
 AND (r.return_date IS NULL OR r.return_date >= m + INTERVAL 1 MONTH)
GROUP BY 1
"""

DATE_KEY_LOOKUP_SQL = f"""
SELECT r.rental_id,
       CAST(strftime(c1.day, '%Y%m%d') AS INTEGER) AS rental_date_fk,
       CAST(strftime(c2.day, '%Y%m%d') AS INTEGER) AS return_date_fk
FROM ({VALID_RENTAL}) r
LEFT JOIN {_CALENDAR} c1 ON CAST(r.rental_date AS DATE) = c1.day
LEFT JOIN {_CALENDAR} c2 ON CAST(r.return_date AS DATE) = c2.day
"""

PAYMENT_FACT_RECONCILIATION_SQL = f"""
SELECT s.month, s.source_amount, coalesce(f.fact_amount, 0) AS fact_amount,
       CAST(coalesce(f.fact_amount, 0) - s.source_amount AS DECIMAL(20,2)) AS difference
FROM (SELECT CAST(year(payment_date) * 100 + month(payment_date) AS INTEGER) AS month,
             CAST(sum(amount) AS DECIMAL(20,2)) AS source_amount FROM ({VALID_PAYMENT})
      GROUP BY 1) s
LEFT JOIN (SELECT CAST(payment_date_fk // 100 AS INTEGER) AS month,
                  CAST(sum(amount) AS DECIMAL(20,2)) AS fact_amount
           FROM ({FACT_PAYMENT_FOUR_RUNS_SQL}) GROUP BY 1) f ON s.month = f.month
"""


# ------------------------------------------------------ quarantine and audits

QUARANTINE_AT_LAST_LOAD_SQL = f"""
SELECT table_name, row_id, reason FROM (
  SELECT 'src_film' AS table_name, film_id AS row_id, CASE
    WHEN film_id IS NULL THEN 'null:film_id' WHEN title IS NULL THEN 'null:title'
    WHEN length(title) > 255 THEN 'too_long:title' WHEN language_id IS NULL THEN 'null:language_id'
    WHEN rental_duration IS NULL THEN 'null:rental_duration' WHEN rental_rate IS NULL THEN 'null:rental_rate'
    WHEN replacement_cost IS NULL THEN 'null:replacement_cost' WHEN length(rating) > 10 THEN 'too_long:rating'
    WHEN last_update IS NULL THEN 'null:last_update' WHEN fulltext IS NULL THEN 'null:fulltext' END AS reason
  FROM src_film
  UNION ALL
  SELECT 'src_city', city_id, CASE WHEN city_id IS NULL THEN 'null:city_id' WHEN city IS NULL THEN 'null:city'
    WHEN length(city) > 50 THEN 'too_long:city' END FROM src_city
  UNION ALL
  SELECT 'src_address', address_id, CASE WHEN address_id IS NULL THEN 'null:address_id'
    WHEN address IS NULL THEN 'null:address' WHEN length(address) > 50 THEN 'too_long:address'
    WHEN district IS NULL THEN 'null:district' WHEN length(district) > 20 THEN 'too_long:district'
    WHEN city_id IS NULL THEN 'null:city_id' END FROM src_address
  UNION ALL
  SELECT 'src_store', store_id, CASE WHEN store_id IS NULL THEN 'null:store_id'
    WHEN address_id IS NULL THEN 'null:address_id' END FROM src_store
  UNION ALL
  SELECT 'src_rental', rental_id, CASE WHEN rental_id IS NULL THEN 'null:rental_id'
    WHEN rental_date IS NULL THEN 'null:rental_date' WHEN inventory_id IS NULL THEN 'null:inventory_id'
    WHEN customer_id IS NULL THEN 'null:customer_id' WHEN staff_id IS NULL THEN 'null:staff_id' END FROM src_rental
  UNION ALL
  SELECT 'src_payment', payment_id, CASE WHEN payment_id IS NULL THEN 'null:payment_id'
    WHEN customer_id IS NULL THEN 'null:customer_id' WHEN staff_id IS NULL THEN 'null:staff_id'
    WHEN rental_id IS NULL THEN 'null:rental_id' WHEN amount IS NULL THEN 'null:amount'
    WHEN payment_date IS NULL THEN 'null:payment_date' END FROM src_payment
  UNION ALL
  SELECT 'src_inventory', inventory_id, CASE WHEN inventory_id IS NULL THEN 'null:inventory_id'
    WHEN film_id IS NULL THEN 'null:film_id' WHEN store_id IS NULL THEN 'null:store_id'
    WHEN last_update IS NULL THEN 'null:last_update' END
  FROM src_inventory WHERE snapshot_ts = {_ts(LOADS[3])}
  UNION ALL
  SELECT 'src_staff', staff_id, CASE WHEN staff_id IS NULL THEN 'null:staff_id'
    WHEN first_name IS NULL THEN 'null:first_name' WHEN length(first_name) > 45 THEN 'too_long:first_name'
    WHEN last_name IS NULL THEN 'null:last_name' WHEN length(last_name) > 45 THEN 'too_long:last_name'
    WHEN store_id IS NULL THEN 'null:store_id' WHEN last_update IS NULL THEN 'null:last_update' END
  FROM src_staff WHERE snapshot_ts = {_ts(LOADS[3])}
) WHERE reason IS NOT NULL
"""

DELTA_KEY_CONFLICTS_SQL = f"""
SELECT load_ts, 'staging.inventory' AS table_name, inventory_id AS id, CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT DISTINCT * FROM ({INVENTORY_DELTAS_SQL})) GROUP BY load_ts, inventory_id HAVING count(*) > 1
UNION ALL
SELECT load_ts, 'staging.staff', staff_id, CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT * FROM ({STAFF_DELTAS_SQL})) GROUP BY load_ts, staff_id HAVING count(*) > 1
"""


def _vanished(table: str, key: str) -> str:
    parts = []
    for prev, cur in zip(LOADS, LOADS[1:]):
        parts.append(
            f"SELECT {_ts(cur)} AS load_ts, '{table}' AS table_name, {key} AS id, "
            f"bool_or(deleted IS NOT NULL) AS was_deleted FROM {table} "
            f"WHERE snapshot_ts = {_ts(prev)} AND {key} NOT IN "
            f"(SELECT {key} FROM {table} WHERE snapshot_ts = {_ts(cur)} AND {key} IS NOT NULL) "
            f"GROUP BY {key}"
        )
    return "\nUNION ALL\n".join(parts)


VANISHED_SOURCE_ROWS_SQL = _vanished("src_inventory", "inventory_id") + "\nUNION ALL\n" + _vanished("src_staff", "staff_id")


_SOURCE_COLUMNS = {
    "src_inventory": ("inventory_id", "film_id", "store_id", "last_update", "deleted"),
    "src_staff": (
        "staff_id", "first_name", "last_name", "address_id", "email", "store_id", "active",
        "username", "last_update", "deleted",
    ),
}


def _anomalies(table: str, key: str) -> str:
    same = " AND ".join(f"p.{c} IS NOT DISTINCT FROM n.{c}" for c in _SOURCE_COLUMNS[table])
    parts = []
    for prev, cur in zip(LOADS, LOADS[1:]):
        parts.append(f"""
SELECT DISTINCT {_ts(cur)} AS load_ts, '{table}' AS table_name, n.{key} AS id, 'missed' AS kind
FROM (SELECT DISTINCT * EXCLUDE (snapshot_ts) FROM {table} WHERE snapshot_ts = {_ts(cur)}) n
WHERE NOT coalesce(n.last_update > {_ts(prev)}, false) AND NOT coalesce(n.deleted > {_ts(prev)}, false)
  AND NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT * EXCLUDE (snapshot_ts) FROM {table}
                                 WHERE snapshot_ts = {_ts(prev)}) p
                  WHERE p.{key} = n.{key} AND {same})
UNION
SELECT DISTINCT {_ts(cur)}, '{table}', {key}, 'future' FROM {table}
WHERE snapshot_ts = {_ts(cur)} AND last_update > {_ts(cur)}""")
    return "\nUNION ALL\n".join(parts)


WATERMARK_ANOMALIES_SQL = _anomalies("src_inventory", "inventory_id") + "\nUNION ALL\n" + _anomalies("src_staff", "staff_id")

SCD2_INVARIANTS_SQL = f"""
WITH dims AS (
  SELECT 'dim_inventory' AS dimension, inventory_id AS natural_key, inventory_pk AS pk,
         effective_date_from AS f, effective_date_to AS t, is_active AS a
  FROM ({DIM_INVENTORY_HISTORY_SQL})
  UNION ALL
  SELECT 'dim_staff', staff_id, staff_pk, effective_date_from, effective_date_to, is_active
  FROM ({DIM_STAFF_HISTORY_SQL})
)
SELECT dimension, natural_key, 'many_active' AS rule, CAST(count(*) AS BIGINT) AS rows
FROM dims WHERE a GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT dimension, natural_key, 'inverted', CAST(count(*) AS BIGINT) FROM dims WHERE t < f GROUP BY ALL
UNION ALL
SELECT dimension, natural_key, 'active_not_open', CAST(count(*) AS BIGINT) FROM dims
WHERE a AND t <> {HIGH} GROUP BY ALL
UNION ALL
SELECT x.dimension, x.natural_key, 'overlap', CAST(count(DISTINCT x.pk) AS BIGINT)
FROM dims x JOIN dims y ON x.dimension = y.dimension AND x.natural_key = y.natural_key AND x.pk <> y.pk
WHERE x.f < x.t AND y.f < y.t AND x.f < y.t AND y.f < x.t
GROUP BY ALL
"""

_FOUR = _dims_after(4)

UNMATCHED_FACT_ROWS_SQL = _dims_after(1) + """
SELECT 'fact_payment' AS fact_name, reason, CAST(count(*) AS BIGINT) AS row_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS amount
FROM (SELECT p.amount, CASE
        WHEN p.rental_id NOT IN (SELECT rental_id FROM ren) THEN 'no_rental'
        WHEN NOT EXISTS (SELECT 1 FROM ren r JOIN inv_dim i ON r.inventory_id = i.inventory_id
                         WHERE r.rental_id = p.rental_id) THEN 'no_inventory'
        WHEN p.staff_id NOT IN (SELECT staff_id FROM staff_dim) THEN 'no_staff'
        WHEN CAST(p.payment_date AS DATE) NOT IN (SELECT day FROM cal) THEN 'outside_calendar' END AS reason
      FROM pay p)
WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'fact_rental', reason, CAST(count(*) AS BIGINT), CAST(NULL AS DECIMAL(20,2))
FROM (SELECT CASE
        WHEN CAST(r.rental_date AS DATE) NOT IN (SELECT day FROM cal) THEN 'outside_calendar'
        WHEN r.inventory_id NOT IN (SELECT inventory_id FROM inv_dim) THEN 'no_inventory'
        WHEN r.staff_id NOT IN (SELECT staff_id FROM staff_dim) THEN 'no_staff' END AS reason
      FROM ren r)
WHERE reason IS NOT NULL GROUP BY reason
"""


def _payments_in_time(loads: int) -> str:
    return _dims_after(loads) + """,
fp AS (
  SELECT p.payment_id, CAST(strftime(CAST(p.payment_date AS DATE), '%Y%m%d') AS INTEGER) AS payment_date_fk,
         i.inventory_pk AS inventory_fk, s.staff_pk AS staff_fk, CAST(sum(p.amount) AS DECIMAL(7,2)) AS amount
  FROM pay p JOIN ren r ON p.rental_id = r.rental_id
  JOIN inv_dim i ON r.inventory_id = i.inventory_id
   AND i.effective_date_from <= p.payment_date AND p.payment_date < i.effective_date_to
  JOIN staff_dim s ON p.staff_id = s.staff_id
   AND s.effective_date_from <= p.payment_date AND p.payment_date < s.effective_date_to
  JOIN cal ON CAST(p.payment_date AS DATE) = cal.day
  GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY payment_id, payment_date_fk, inventory_fk, staff_fk) AS BIGINT) AS payment_pk,
       payment_id, amount, payment_date_fk, inventory_fk, staff_fk
FROM fp
"""


FACT_PAYMENT_POINT_IN_TIME_SQL = _payments_in_time(4)

_SAME_ROW = " AND ".join(f"n.{c} = o.{c}" for c in ("payment_id", "payment_date_fk", "inventory_fk", "staff_fk"))
FACTS_REFRESH_AFTER_CHANGES_SQL = f"""
WITH o AS ({_payments_in_time(3)}), n AS ({FACT_PAYMENT_POINT_IN_TIME_SQL})
SELECT o.payment_pk, n.* EXCLUDE (payment_pk) FROM n JOIN o ON {_SAME_ROW}
UNION ALL
SELECT CAST((SELECT coalesce(max(payment_pk), 0) FROM o) + row_number() OVER (ORDER BY payment_pk) AS BIGINT), n.* EXCLUDE (payment_pk)
FROM n WHERE NOT EXISTS (SELECT 1 FROM o WHERE {_SAME_ROW})
"""

FACT_RENTAL_POINT_IN_TIME_SQL = _FOUR + """,
fr AS (
  SELECT r.rental_id, i.inventory_pk AS inventory_fk, s.staff_pk AS staff_fk,
         CAST(strftime(CAST(r.rental_date AS DATE), '%Y%m%d') AS INTEGER) AS rental_date_fk,
         CAST(strftime(rc.day, '%Y%m%d') AS INTEGER) AS return_date_fk,
         CAST(count(*) AS SMALLINT) AS cnt, CAST(sum(p.amount) AS DECIMAL(7,2)) AS amount
  FROM ren r JOIN cal ON CAST(r.rental_date AS DATE) = cal.day
  JOIN inv_dim i ON r.inventory_id = i.inventory_id
   AND i.effective_date_from <= r.rental_date AND r.rental_date < i.effective_date_to
  JOIN staff_dim s ON r.staff_id = s.staff_id
   AND s.effective_date_from <= r.rental_date AND r.rental_date < s.effective_date_to
  LEFT JOIN pay p ON p.rental_id = r.rental_id
  LEFT JOIN cal rc ON CAST(r.return_date AS DATE) = rc.day
  GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY rental_id, inventory_fk, staff_fk, rental_date_fk, return_date_fk NULLS FIRST) AS BIGINT) AS rental_pk,
       rental_id, inventory_fk, staff_fk, rental_date_fk, return_date_fk, cnt, amount
FROM fr
"""

FACT_PAYMENT_DROPPED_SQL = _FOUR + """
SELECT * FROM (
  SELECT p.payment_id, p.customer_id, p.staff_id, p.rental_id, p.amount, p.payment_date, CASE
    WHEN NOT EXISTS (SELECT 1 FROM ren r JOIN inv_dim i ON r.inventory_id = i.inventory_id
                     WHERE r.rental_id = p.rental_id AND i.effective_date_from <= p.payment_date
                       AND p.payment_date < i.effective_date_to) THEN 'no_inventory_version'
    WHEN NOT EXISTS (SELECT 1 FROM staff_dim s WHERE s.staff_id = p.staff_id
                       AND s.effective_date_from <= p.payment_date
                       AND p.payment_date < s.effective_date_to) THEN 'no_staff_version'
    WHEN CAST(p.payment_date AS DATE) NOT IN (SELECT day FROM cal) THEN 'outside_calendar' END AS reason
  FROM pay p)
WHERE reason IS NOT NULL
"""

FACT_RENTAL_DROPPED_SQL = _FOUR + """
SELECT * FROM (
  SELECT r.rental_id, r.rental_date, r.inventory_id, r.customer_id, r.return_date, r.staff_id, CASE
    WHEN NOT EXISTS (SELECT 1 FROM inv_dim i WHERE r.inventory_id = i.inventory_id
                       AND i.effective_date_from <= r.rental_date
                       AND r.rental_date < i.effective_date_to) THEN 'no_inventory_version'
    WHEN NOT EXISTS (SELECT 1 FROM staff_dim s WHERE s.staff_id = r.staff_id
                       AND s.effective_date_from <= r.rental_date
                       AND r.rental_date < s.effective_date_to) THEN 'no_staff_version'
    WHEN CAST(r.rental_date AS DATE) NOT IN (SELECT day FROM cal) THEN 'outside_calendar' END AS reason
  FROM ren r)
WHERE reason IS NOT NULL
"""

# ---------------------------------------------------------------- row counts

UPDATE_STAGING_COUNTS_SQL = f"""
SELECT 'film' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({VALID_FILM})
UNION ALL SELECT 'city', count(*) FROM ({VALID_CITY})
UNION ALL SELECT 'address', count(*) FROM ({VALID_ADDRESS})
UNION ALL SELECT 'store', count(*) FROM ({VALID_STORE})
UNION ALL SELECT 'rental', count(*) FROM ({VALID_RENTAL})
UNION ALL SELECT 'payment', count(*) FROM ({VALID_PAYMENT})
UNION ALL SELECT 'inventory', count(*) FROM ({INVENTORY_DELTAS_SQL}) WHERE load_ts = {_ts(LOADS[0])}
UNION ALL SELECT 'staff', count(*) FROM ({STAFF_DELTAS_SQL}) WHERE load_ts = {_ts(LOADS[0])}
UNION ALL SELECT 'last_update', 2
"""

UPDATE_CORE_COUNTS_SQL = f"""
SELECT 'dim_date' AS table_name, CAST(731 AS BIGINT) AS row_count
UNION ALL SELECT 'dim_inventory', count(*) FROM ({DIM_INVENTORY_INITIAL_SQL})
UNION ALL SELECT 'dim_staff', count(*) FROM ({DIM_STAFF_INITIAL_SQL})
UNION ALL SELECT 'fact_payment', count(*) FROM ({FACT_PAYMENT_SQL})
UNION ALL SELECT 'fact_rental', count(*) FROM ({FACT_RENTAL_SQL})
"""

FACT_DELETE_COUNTS_SQL = f"""
SELECT 'dim_date' AS table_name, CAST(731 AS BIGINT) AS row_count
UNION ALL SELECT 'dim_inventory', count(*) FROM ({DIM_INVENTORY_INITIAL_SQL})
UNION ALL SELECT 'dim_staff', count(*) FROM ({DIM_STAFF_INITIAL_SQL})
UNION ALL SELECT 'fact_payment', 0
UNION ALL SELECT 'fact_rental', 0
"""

APPLY_DEFAULTS_SQL = f"""
SELECT * EXCLUDE (effective_date_from, effective_date_to, is_active),
       {LOW} AS effective_date_from, {HIGH} AS effective_date_to, true AS is_active
FROM ({DIM_INVENTORY_INITIAL_SQL})
"""

RESET_WAREHOUSE_SQL = f"""
WITH look AS ({VALID_FILM}),
d AS (SELECT DISTINCT inventory_id, film_id, store_id, last_update, deleted FROM ({VALID_INVENTORY})
      WHERE snapshot_ts = {_ts(LOADS[3])} AND (deleted > {LOW} OR last_update > {LOW}))
SELECT CAST(row_number() OVER (ORDER BY d.inventory_id) AS BIGINT) AS inventory_pk, d.inventory_id, d.film_id,
       f.title, f.rental_duration, f.rental_rate, f.length, f.rating, {LOW} AS effective_date_from,
       coalesce(d.deleted, {HIGH}) AS effective_date_to, d.deleted IS NULL AS is_active
FROM d JOIN look f ON d.film_id = f.film_id
"""

# ------------------------------------------------------- four-load reports

REVENUE_BY_CITY_MONTH_SQL = f"""
SELECT s.city_name, CAST(f.payment_date_fk // 100 AS INTEGER) AS month,
       CAST(sum(f.amount) AS DECIMAL(20,2)) AS revenue, CAST(count(DISTINCT f.payment_id) AS BIGINT) AS payments
FROM ({FACT_PAYMENT_FOUR_RUNS_SQL}) f JOIN ({DIM_STAFF_HISTORY_SQL}) s ON f.staff_fk = s.staff_pk
GROUP BY ALL
"""

RENTALS_BY_WEEKDAY_SQL = f"""
SELECT year(CAST(strptime(CAST(f.rental_date_fk AS VARCHAR), '%Y%m%d') AS DATE)) :: INTEGER AS year_actual,
       dayname(CAST(strptime(CAST(f.rental_date_fk AS VARCHAR), '%Y%m%d') AS DATE)) AS day_name,
       bool_or(isodow(CAST(strptime(CAST(f.rental_date_fk AS VARCHAR), '%Y%m%d') AS DATE)) >= 6) AS weekend_indr,
       CAST(count(DISTINCT f.rental_id) AS BIGINT) AS rentals, CAST(count(*) AS BIGINT) AS fact_rows
FROM ({FACT_RENTAL_FOUR_RUNS_SQL}) f
GROUP BY 1, 2
"""

STAFF_REVENUE_RANK_SQL = f"""
WITH s AS ({DIM_STAFF_HISTORY_SQL}),
rev AS (SELECT s.staff_id, CAST(sum(f.amount) AS DECIMAL(20,2)) AS revenue
        FROM ({FACT_PAYMENT_FOUR_RUNS_SQL}) f JOIN s ON f.staff_fk = s.staff_pk GROUP BY s.staff_id)
SELECT rev.staff_id, a.city_name, rev.revenue,
       CAST(rank() OVER (PARTITION BY a.city_name ORDER BY rev.revenue DESC) AS INTEGER) AS city_rank
FROM rev LEFT JOIN (SELECT staff_id, city_name FROM s WHERE is_active) a ON rev.staff_id = a.staff_id
"""

TOP_FILMS_BY_REVENUE_SQL = f"""
WITH i AS ({DIM_INVENTORY_HISTORY_SQL}),
per AS (SELECT year(CAST(strptime(CAST(f.payment_date_fk AS VARCHAR), '%Y%m%d') AS DATE))::INTEGER AS year_actual,
               quarter(CAST(strptime(CAST(f.payment_date_fk AS VARCHAR), '%Y%m%d') AS DATE))::INTEGER AS quarter_actual,
               i.film_id, CAST(sum(f.amount) AS DECIMAL(20,2)) AS revenue
        FROM ({FACT_PAYMENT_FOUR_RUNS_SQL}) f JOIN i ON f.inventory_fk = i.inventory_pk GROUP BY ALL),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY year_actual, quarter_actual ORDER BY revenue DESC) AS INTEGER) AS film_rank FROM per)
SELECT r.year_actual, r.quarter_actual, r.film_id, t.title, r.revenue, r.film_rank
FROM ranked r LEFT JOIN (SELECT film_id, max(title) AS title FROM i GROUP BY film_id) t ON r.film_id = t.film_id
WHERE r.film_rank <= 10
"""

INVENTORY_UTILIZATION_BY_MONTH_SQL = f"""
WITH i AS ({DIM_INVENTORY_HISTORY_SQL}),
f AS ({FACT_RENTAL_FOUR_RUNS_SQL}),
months AS (SELECT m FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) t(m)),
active AS (SELECT CAST(year(m) * 100 + month(m) AS INTEGER) AS month, count(DISTINCT i.inventory_id) AS n
           FROM months JOIN i ON i.effective_date_from <= m + INTERVAL 1 MONTH
                             AND m + INTERVAL 1 MONTH < i.effective_date_to
           GROUP BY 1),
rented AS (SELECT CAST(f.rental_date_fk // 100 AS INTEGER) AS month, count(DISTINCT i.inventory_id) AS n
           FROM f JOIN i ON f.inventory_fk = i.inventory_pk GROUP BY 1)
SELECT CAST(year(m) * 100 + month(m) AS INTEGER) AS month,
       CAST(coalesce(a.n, 0) AS BIGINT) AS active_discs, CAST(coalesce(r.n, 0) AS BIGINT) AS rented_discs,
       CASE WHEN coalesce(a.n, 0) > 0 THEN coalesce(r.n, 0) / a.n END AS utilization
FROM months
LEFT JOIN active a ON a.month = CAST(year(m) * 100 + month(m) AS INTEGER)
LEFT JOIN rented r ON r.month = CAST(year(m) * 100 + month(m) AS INTEGER)
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH r AS (SELECT customer_id, date_trunc('month', rental_date) AS m FROM ({VALID_RENTAL})),
c AS (SELECT customer_id, min(m) AS first FROM r GROUP BY 1),
n AS (SELECT first, count(*) AS cohort_customers FROM c GROUP BY 1)
SELECT CAST(strftime(first, '%Y%m') AS INTEGER) AS cohort_month,
       CAST(date_diff('month', first, m) AS INTEGER) AS months_since, any_value(cohort_customers) AS cohort_customers,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / any_value(cohort_customers) AS retention
FROM r JOIN c USING (customer_id) JOIN n USING (first)
GROUP BY first, m
"""

RENTALS_WHILE_DISC_OUT_SQL = f"""
WITH r AS ({VALID_RENTAL})
SELECT r.rental_id, r.inventory_id, r.rental_date, count(*) AS still_out,
       count(*) FILTER (WHERE e.return_date IS NULL) AS never_returned
FROM r JOIN r e ON e.inventory_id = r.inventory_id
 AND (e.rental_date < r.rental_date OR (e.rental_date = r.rental_date AND e.rental_id < r.rental_id))
 AND (e.return_date IS NULL OR e.return_date > r.rental_date)
GROUP BY ALL
"""

DIM_DATE_FOR_SOURCE_SQL = f"""
WITH t AS (
  SELECT rental_date AS moment FROM ({VALID_RENTAL}) UNION ALL SELECT return_date FROM ({VALID_RENTAL})
  UNION ALL SELECT payment_date FROM ({VALID_PAYMENT})
),
days AS (
  SELECT CAST(unnest(generate_series(date_trunc('day', min(moment)), date_trunc('day', max(moment)), INTERVAL 1 DAY)) AS DATE) AS d
  FROM t
)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_dim_pk, d AS date_actual, CAST(epoch(d) AS BIGINT) AS epoch,
       isodow(d) AS day_of_week, dayofyear(d) AS day_of_year, strftime(d, '%G-W%V-%u') AS week_of_year_iso,
       monthname(d) AS month_name, last_day(d) AS last_day_of_month, isodow(d) > 5 AS weekend_indr
FROM days
"""


# -------------------------------------------------------------- shared customers

FILMS_RENTED_TOGETHER_SQL = f"""
WITH rented AS (
  SELECT DISTINCT d.film_id, r.customer_id FROM ({VALID_RENTAL}) r JOIN ({DIM_INVENTORY_HISTORY_SQL}) d
    ON d.inventory_id = r.inventory_id AND r.rental_date >= d.effective_date_from AND r.rental_date < d.effective_date_to
), sizes AS (SELECT film_id, count(*) AS n FROM rented GROUP BY 1
), pairs AS (
  SELECT a.film_id, b.film_id AS other_film_id, count(*) AS common
  FROM rented a JOIN rented b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id GROUP BY 1, 2
), ranked AS (
  SELECT p.film_id, p.other_film_id, p.common AS common_customers, p.common / (s.n + o.n - p.common) AS similarity,
         rank() OVER (PARTITION BY p.film_id ORDER BY p.common / (s.n + o.n - p.common) DESC) AS film_rank
  FROM pairs p JOIN sizes s ON s.film_id = p.film_id JOIN sizes o ON o.film_id = p.other_film_id
)
SELECT film_id, other_film_id, common_customers, similarity, CAST(film_rank AS INTEGER) AS film_rank
FROM ranked WHERE film_rank <= 10
"""


# ------------------------------------------------------------- repaired dimension

DIM_INVENTORY_RESYNC_SQL = f"""
WITH dim AS ({DIM_INVENTORY_HISTORY_SQL}
), snap AS (
  SELECT DISTINCT i.inventory_id, i.deleted, f.film_id IS NOT NULL AND i.deleted IS NULL AS live,
         f.film_id, f.title, f.rental_duration, f.rental_rate, f.length, f.rating
  FROM ({VALID_INVENTORY}) i LEFT JOIN ({VALID_FILM}) f ON f.film_id = i.film_id
  WHERE i.snapshot_ts = {_ts(LOADS[3])}
), judged AS (
  SELECT d.*, s.deleted AS gone, d.is_active AND NOT coalesce(
    s.live AND d.film_id = s.film_id AND d.title = s.title AND d.rental_duration = s.rental_duration
    AND d.rental_rate = s.rental_rate AND d.length IS NOT DISTINCT FROM s.length
    AND d.rating IS NOT DISTINCT FROM s.rating, false) AS closes
  FROM dim d LEFT JOIN snap s ON s.inventory_id = d.inventory_id
)
SELECT inventory_pk, inventory_id, film_id, title, rental_duration, rental_rate, length, rating, effective_date_from,
       CASE WHEN closes THEN coalesce(gone, {_ts(LOADS[3])}) ELSE effective_date_to END AS effective_date_to,
       is_active AND NOT closes AS is_active
FROM judged
UNION ALL
SELECT (SELECT max(inventory_pk) FROM dim) + row_number() OVER (ORDER BY inventory_id),
       inventory_id, film_id, title, rental_duration, rental_rate, length, rating, {_ts(LOADS[3])}, {HIGH}, true
FROM snap s
WHERE live AND NOT EXISTS (SELECT 1 FROM judged j WHERE j.inventory_id = s.inventory_id AND j.is_active AND NOT j.closes)
"""


# ----------------------------------------------------------------- load summary

def _summary_of_dimension(entity: str, k: int) -> str:
    """What load ``k`` did to a dimension, comparing its states before and after."""
    key, pk, lookup_key = (_DIMS[entity][n] for n in ("key", "pk", "lookup_key"))
    at = f"snapshot_ts = {_ts(LOADS[k - 1])}"
    valid = VALID_INVENTORY if entity == "inventory" else VALID_STAFF
    return f"""
SELECT {_ts(LOADS[k - 1])} AS load_ts, 'dim_{entity}' AS table_name,
  (SELECT count(*) FROM src_{entity} WHERE {at}) AS source_rows,
  (SELECT count(*) FROM src_{entity} WHERE {at}) - (SELECT count(*) FROM ({valid}) WHERE {at}) AS quarantined_rows,
  (SELECT count(*) FROM {entity}_deltas WHERE load_ts = {_ts(LOADS[k - 1])}) AS staged_rows,
  (SELECT count(*) FROM {entity}_dim{k} a WHERE a.{pk} NOT IN (SELECT {pk} FROM {entity}_dim{k - 1})) AS rows_added,
  (SELECT count(*) FROM {entity}_dim{k} a JOIN {entity}_dim{k - 1} b ON a.{pk} = b.{pk}
   WHERE b.is_active AND NOT a.is_active) AS rows_closed,
  (SELECT count(DISTINCT d.{key}) FROM {entity}_deltas d WHERE d.load_ts = {_ts(LOADS[k - 1])}
   AND d.{lookup_key} NOT IN (SELECT {lookup_key} FROM {entity}_look)
   AND (d.deleted IS NULL OR d.{key} NOT IN (SELECT {key} FROM {entity}_dim{k - 1}))) AS unresolved,
  (SELECT count(*) FROM {entity}_dim{k}) AS rows_after"""


def _summary_of_fact(fact: str, k: int) -> str:
    """What load ``k`` made of the staged events of a fact."""
    staged, build, met = {
        "payment": (VALID_PAYMENT, _fact_payment, """p.staff_id IN (SELECT staff_id FROM staff_dim)
      AND CAST(p.payment_date AS DATE) IN (SELECT day FROM cal)
      AND p.rental_id IN (SELECT rental_id FROM ren WHERE inventory_id IN (SELECT inventory_id FROM inv_dim))"""),
        "rental": (VALID_RENTAL, _fact_rental, """p.staff_id IN (SELECT staff_id FROM staff_dim)
      AND CAST(p.rental_date AS DATE) IN (SELECT day FROM cal) AND p.inventory_id IN (SELECT inventory_id FROM inv_dim)"""),
    }[fact]
    return f"""
SELECT {_ts(LOADS[k - 1])}, 'fact_{fact}', (SELECT count(*) FROM src_{fact}),
  (SELECT count(*) FROM src_{fact}) - (SELECT count(*) FROM ({staged})), (SELECT count(*) FROM ({staged})),
  (SELECT count(*) FROM ({build(k)})), 0,
  (SELECT count(*) FROM ({staged})) - (SELECT n FROM ({_dims_after(k)}
     SELECT count(*) AS n FROM ({staged}) p WHERE {met})), (SELECT count(*) FROM ({build(k)}))"""


LOAD_RUN_SUMMARY_SQL = (
    "WITH " + ",\n".join(_merge_ctes("inventory", 4, "inventory_") + _merge_ctes("staff", 4, "staff_"))
    + "\nUNION ALL\n".join(
        part
        for k in range(1, 5)
        for part in (
            *[_summary_of_dimension(entity, k) for entity in ("inventory", "staff")],
            *[_summary_of_fact(fact, k) for fact in ("payment", "rental")],
        )
    )
)


# ------------------------------------------------- subtotals, periods and spellings

REVENUE_AT_EVERY_LEVEL_SQL = f"""
SELECT grouping(quarter_actual) = 1 AS all_quarters, grouping(city_name) = 1 AS all_cities, grouping(rating) = 1 AS all_ratings,
       year_actual, quarter_actual, city_name, rating,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, count(DISTINCT payment_id) AS payments
FROM (SELECT f.amount, f.payment_id, s.city_name, i.rating, CAST(f.payment_date_fk // 10000 AS INTEGER) AS year_actual,
             CAST((f.payment_date_fk // 100 % 100 + 2) // 3 AS INTEGER) AS quarter_actual
      FROM ({FACT_PAYMENT_FOUR_RUNS_SQL}) f JOIN ({DIM_INVENTORY_HISTORY_SQL}) i ON i.inventory_pk = f.inventory_fk
      JOIN ({DIM_STAFF_HISTORY_SQL}) s ON s.staff_pk = f.staff_fk)
GROUP BY GROUPING SETS (
  (year_actual, quarter_actual, city_name, rating), (year_actual, quarter_actual, city_name), (year_actual, quarter_actual, rating),
  (city_name, rating), (year_actual, quarter_actual), (city_name), (rating), ())
HAVING count(*) > 0
"""

# exact counts, which the estimates must come near
DISTINCT_CUSTOMERS_ANY_PERIOD_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{period}' AS period, CAST(date_trunc('{period}', payment_date) AS DATE) AS first_day,
       CAST(count(DISTINCT customer_id) AS DOUBLE) AS customers
FROM ({VALID_PAYMENT}) GROUP BY 2"""
    for period in ("week", "month", "year")
)

ADDRESSES_WRITTEN_TWO_WAYS_SQL = f"""
WITH texts AS (
  SELECT address, trim(regexp_replace(lower(address), ' +', ' ', 'g'), ' ') AS plain, count(*) AS n
  FROM ({VALID_ADDRESS}) GROUP BY 1, 2
)
SELECT a.address, b.address AS other_address, CAST(levenshtein(a.plain, b.plain) AS INTEGER) AS edits,
       a.n AS address_rows, b.n AS other_rows,
       (SELECT count(DISTINCT x.city_id) FROM ({VALID_ADDRESS}) x JOIN ({VALID_ADDRESS}) y ON x.city_id = y.city_id
        WHERE x.address = a.address AND y.address = b.address) AS shared_cities
FROM texts a JOIN texts b ON a.address < b.address AND abs(length(a.plain) - length(b.plain)) <= 2
WHERE a.plain <> '' AND b.plain <> '' AND levenshtein(a.plain, b.plain) <= 2
"""

DIMENSION_CHANGE_FEED_SQL = _merge_chain("inventory", 4) + "\nUNION ALL\n".join(
    f"""SELECT {_ts(ts)} AS load_ts, CASE WHEN o.inventory_pk IS NULL THEN 'insert' ELSE 'close' END AS change, n.*
FROM dim{k} n LEFT JOIN dim{k - 1} o ON n.inventory_pk = o.inventory_pk
WHERE o.inventory_pk IS NULL OR o.is_active AND NOT n.is_active"""
    for k, ts in enumerate(LOADS, start=1)
)

# The peak falls on the start of a rental, so every start counts the rentals that hold it.
PEAK_DISCS_OUT_SQL = f"""
WITH i AS ({DIM_INVENTORY_HISTORY_SQL}),
r AS (SELECT *, lead(rental_date) OVER (PARTITION BY inventory_id ORDER BY rental_date, rental_id) AS next FROM ({VALID_RENTAL})),
o AS (SELECT rental_id, inventory_id, rental_date AS s,
             CASE WHEN return_date IS NULL OR next < return_date THEN next ELSE return_date END AS e FROM r),
f AS (SELECT DISTINCT o.rental_id, i.film_id, o.s, coalesce(o.e, {HIGH}) AS e FROM o JOIN i ON o.inventory_id = i.inventory_id
       AND i.effective_date_from <= o.s AND o.s < i.effective_date_to WHERE o.e IS NULL OR o.e > o.s),
c AS (SELECT a.film_id, a.s, count(*) AS n FROM (SELECT DISTINCT film_id, s FROM f) a
      JOIN f b ON a.film_id = b.film_id AND b.s <= a.s AND a.s < b.e GROUP BY ALL),
p AS (SELECT film_id, n AS peak_out, s AS peak_from FROM c
      QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY n DESC, s) = 1)
SELECT film_id, peak_out, peak_from,
       (SELECT count(DISTINCT inventory_id) FROM i WHERE i.film_id = p.film_id
         AND i.effective_date_from <= p.peak_from AND p.peak_from < i.effective_date_to) AS discs_owned
FROM p
"""
