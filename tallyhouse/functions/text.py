"""Expressions for cleaning and formatting the labels that reports group by."""

from tallyhouse.functions.expressions import literal

UNKNOWN = "Unknown"

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def clean_label(column: str) -> str:
    """Trim a label, replacing null or blank values with Unknown so their rows are not dropped."""
    trimmed = f"btrim({column}, {literal(WHITE_SPACE)})"
    return f"if({trimmed} <> '', {trimmed}, {literal(UNKNOWN)})"


def capped_count(count: str, cap: int) -> str:
    """Format a count as a label, grouping all counts of `cap` or more: '1', '2', '3+'."""
    return f"if({count} >= {cap}, '{cap}+', string({count}))"
