"""Staging table layouts and the rules a source row must pass to be staged.

Each staging table keeps a fixed list of source columns, copied unchanged.
A source row that breaks a rule is set aside in quarantine with the first
rule it breaks, in column order: ``null:<column>`` for a missing required
value and ``too_long:<column>`` for text longer than the column width
(counted in Unicode characters, spaces included).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class StagingTable:
    """Layout and validation rules of one staging table."""

    name: str
    source: str
    columns: tuple[str, ...]
    required: tuple[str, ...]
    widths: dict[str, int] = field(default_factory=dict)
    incremental: bool = False
    id_column: str = ""

    @property
    def key(self) -> str:
        return self.id_column or self.columns[0]

    def rule_order(self, source_columns: list[str]) -> list[tuple[str, str]]:
        """(kind, column) rules in the source table's column order."""
        rules = []
        for c in source_columns:
            if c in self.required:
                rules.append(("null", c))
            if c in self.widths:
                rules.append(("too_long", c))
        return rules

    def reason(self, source_columns: list[str]) -> Column:
        """First broken rule of a row as 'null:<c>' / 'too_long:<c>', else NULL."""
        branches = None
        for kind, c in self.rule_order(source_columns):
            if kind == "null":
                cond = F.col(c).isNull()
            else:
                cond = F.coalesce(F.length(F.col(c)) > self.widths[c], F.lit(False))
            label = F.lit(f"{kind}:{c}")
            branches = F.when(cond, label) if branches is None else branches.when(cond, label)
        return branches if branches is not None else F.lit(None).cast("string")


# The staging layer: which source columns each table keeps, which of them may
# not be NULL and the widths of its bounded text columns.
STAGING: dict[str, StagingTable] = {
    t.name: t
    for t in (
        StagingTable(
            name="film",
            source="src_film",
            columns=(
                "film_id", "title", "description", "release_year", "language_id",
                "rental_duration", "rental_rate", "length", "replacement_cost",
                "rating", "last_update", "special_features", "fulltext",
            ),
            required=(
                "film_id", "title", "language_id", "rental_duration", "rental_rate",
                "replacement_cost", "last_update", "fulltext",
            ),
            widths={"title": 255, "rating": 10},
        ),
        StagingTable(
            name="city",
            source="src_city",
            columns=("city_id", "city"),
            required=("city_id", "city"),
            widths={"city": 50},
        ),
        StagingTable(
            name="address",
            source="src_address",
            columns=("address_id", "address", "district", "city_id"),
            required=("address_id", "address", "district", "city_id"),
            widths={"address": 50, "district": 20},
        ),
        StagingTable(
            name="store",
            source="src_store",
            columns=("store_id", "address_id"),
            required=("store_id", "address_id"),
        ),
        StagingTable(
            name="rental",
            source="src_rental",
            columns=(
                "rental_id", "rental_date", "inventory_id", "customer_id",
                "return_date", "staff_id",
            ),
            required=("rental_id", "rental_date", "inventory_id", "customer_id", "staff_id"),
        ),
        StagingTable(
            name="payment",
            source="src_payment",
            columns=(
                "payment_id", "customer_id", "staff_id", "rental_id", "amount",
                "payment_date",
            ),
            required=(
                "payment_id", "customer_id", "staff_id", "rental_id", "amount",
                "payment_date",
            ),
        ),
        StagingTable(
            name="inventory",
            source="src_inventory",
            columns=("inventory_id", "film_id", "store_id", "last_update", "deleted"),
            required=("inventory_id", "film_id", "store_id", "last_update"),
            incremental=True,
        ),
        StagingTable(
            name="staff",
            source="src_staff",
            columns=("staff_id", "first_name", "last_name", "store_id", "deleted", "last_update"),
            required=("staff_id", "first_name", "last_name", "store_id", "last_update"),
            widths={"first_name": 45, "last_name": 45},
            incremental=True,
        ),
    )
}

# Staging tables in the order a staging run loads them.
SNAPSHOT_TABLES = ("film", "city", "address", "store", "rental", "payment")
INCREMENTAL_TABLES = ("inventory", "staff")

# Name under which an incremental table logs its loads in the watermark log.
WATERMARK_NAMES = {"inventory": "staging.inventory", "staff": "staging.staff"}

WATERMARK_LOG_SCHEMA = "table_name string, update_dt timestamp_ntz"
QUARANTINE_SCHEMA = "table_name string, row_id bigint, reason string"
