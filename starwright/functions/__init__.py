"""Column expressions shared by the operators and plans."""

from starwright.functions.common import (
    HIGH,
    LOW,
    date_key,
    month_of_date_key,
    ntz,
    yyyymm,
)
from starwright.functions.calendar import calendar_columns

__all__ = [
    "HIGH",
    "LOW",
    "calendar_columns",
    "date_key",
    "month_of_date_key",
    "ntz",
    "yyyymm",
]
