"""Shared scalar and aggregate expression builders.

Functions take and return Spark SQL expression strings, for use in `selectExpr`, `where` and
`named`. Each expression is sent to the JVM in a single call, and no Python runs per row.
"""

from tallyhouse.functions.dates import (
    month_from_number,
    month_number,
    month_start,
    utc_date,
    week_start,
    whole_units_between,
)
from tallyhouse.functions.expressions import first_match, is_in, literal, mapped, named
from tallyhouse.functions.ids import id_bit, id_block, id_place
from tallyhouse.functions.measures import (
    Series,
    magnitude,
    mean,
    money,
    percent,
    percent_change,
    ratio,
    rounded_ratio,
    share_of_total,
    total,
)
from tallyhouse.functions.text import UNKNOWN, capped_count, clean_label

__all__ = [
    "UNKNOWN",
    "Series",
    "capped_count",
    "clean_label",
    "first_match",
    "id_bit",
    "id_block",
    "id_place",
    "is_in",
    "literal",
    "magnitude",
    "mapped",
    "mean",
    "money",
    "month_from_number",
    "month_number",
    "month_start",
    "named",
    "percent",
    "percent_change",
    "ratio",
    "rounded_ratio",
    "share_of_total",
    "total",
    "utc_date",
    "week_start",
    "whole_units_between",
]
