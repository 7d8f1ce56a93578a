"""Readers for the operational source tables of the rental chain.

Sources are Parquet tables named ``src_<entity>`` under one folder, read
with their declared layouts.  Their timestamps are wall-clock values without
a zone and are read as TIMESTAMP_NTZ.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.functions.common import ntz

# Declared layouts of the raw tables: read with these instead of inferring
# them from file footers on every load.
SOURCE_SCHEMAS = {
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
SOURCE_TABLES = tuple(SOURCE_SCHEMAS)


def _as_ntz(df: DataFrame) -> DataFrame:
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampType):
            cols.append(F.col(field.name).cast("timestamp_ntz").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table ``name`` (for example ``src_film``) from ``source_dir``.

    Known tables are read with their declared layout; others are inferred.
    """
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    if name in SOURCE_SCHEMAS:
        return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)
    return _as_ntz(spark.read.parquet(path))


def read_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All eight source tables of ``source_dir``, keyed by table name."""
    return {name: read_source(spark, source_dir, name) for name in SOURCE_TABLES}


def snapshot_at(df: DataFrame, ts: str | _dt.datetime) -> DataFrame:
    """Rows of a snapshotted source (inventory, staff) read at load time ``ts``."""
    return df.where(F.col("snapshot_ts") == ntz(ts))
