"""Calendar attributes of a date, one expression per dimension column.

Names are English whatever the JVM locale, weeks start on Monday, and week
numbers and week-years follow ISO 8601.  Every expression is a built-in
Spark function, so a calendar of any length is a single narrow projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column names of the calendar dimension in table order, with their types.
CALENDAR_SCHEMA = (
    "date_dim_pk int, date_actual date, epoch bigint, day_suffix string, "
    "day_name string, day_of_week int, day_of_month int, day_of_quarter int, "
    "day_of_year int, week_of_month int, week_of_year int, "
    "week_of_year_iso string, month_actual int, month_name string, "
    "month_name_abbreviated string, quarter_actual int, quarter_name string, "
    "year_actual int, first_day_of_week date, last_day_of_week date, "
    "first_day_of_month date, last_day_of_month date, "
    "first_day_of_quarter date, last_day_of_quarter date, "
    "first_day_of_year date, last_day_of_year date, mmyyyy string, "
    "mmddyyyy string, weekend_indr boolean"
)


def calendar_columns(date_col: str = "d") -> list[Column]:
    """The 29 calendar columns derived from the date column ``date_col``."""
    d = date_col
    exprs = [
        f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INT) AS date_dim_pk",
        f"{d} AS date_actual",
        # seconds from 1970-01-01 to local midnight, no time zone applied
        f"CAST(unix_date({d}) AS BIGINT) * 86400 AS epoch",
        f"concat(CAST(day({d}) AS STRING), CASE WHEN day({d}) IN (1, 21, 31) THEN 'st' "
        f"WHEN day({d}) IN (2, 22) THEN 'nd' WHEN day({d}) IN (3, 23) THEN 'rd' "
        f"ELSE 'th' END) AS day_suffix",
        f"date_format({d}, 'EEEE') AS day_name",
        f"weekday({d}) + 1 AS day_of_week",
        f"day({d}) AS day_of_month",
        f"datediff({d}, trunc({d}, 'quarter')) + 1 AS day_of_quarter",
        f"dayofyear({d}) AS day_of_year",
        f"CAST((day({d}) + 6) div 7 AS INT) AS week_of_month",
        f"weekofyear({d}) AS week_of_year",
        f"format_string('%d-W%02d-%d', extract(YEAROFWEEK FROM {d}), "
        f"weekofyear({d}), weekday({d}) + 1) AS week_of_year_iso",
        f"month({d}) AS month_actual",
        f"date_format({d}, 'MMMM') AS month_name",
        f"date_format({d}, 'MMM') AS month_name_abbreviated",
        f"quarter({d}) AS quarter_actual",
        f"elt(quarter({d}), 'First', 'Second', 'Third', 'Fourth') AS quarter_name",
        f"year({d}) AS year_actual",
        f"date_sub({d}, weekday({d})) AS first_day_of_week",
        f"date_add({d}, 6 - weekday({d})) AS last_day_of_week",
        f"trunc({d}, 'month') AS first_day_of_month",
        f"last_day({d}) AS last_day_of_month",
        f"trunc({d}, 'quarter') AS first_day_of_quarter",
        f"date_sub(add_months(trunc({d}, 'quarter'), 3), 1) AS last_day_of_quarter",
        f"trunc({d}, 'year') AS first_day_of_year",
        f"make_date(year({d}), 12, 31) AS last_day_of_year",
        f"date_format({d}, 'MMyyyy') AS mmyyyy",
        # a fixed-width char(10) column: eight digits padded with two spaces
        f"rpad(date_format({d}, 'MMddyyyy'), 10, ' ') AS mmddyyyy",
        f"weekday({d}) >= 5 AS weekend_indr",
    ]
    return [F.expr(e) for e in exprs]
