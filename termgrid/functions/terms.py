"""Helpers for academic terms, which are formatted as `YYYYMM` and always compared as strings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from termgrid.functions import ColumnOrName, as_column

# Loading "all" terms covers the winter and autumn terms of these years. Summer terms are excluded.
STANDARD_YEARS = range(2007, 2022)
STANDARD_MONTHS = ("01", "09")

# Number of possible YYYYMM values, an upper bound on the size of any table with one row per term.
MAX_TERMS = 10_000 * 12

Terms = str | Iterable[str] | None


def standard_terms(
    years: Iterable[int] = STANDARD_YEARS, months: Iterable[str] = STANDARD_MONTHS
) -> list[str]:
    months = tuple(months)
    return [f"{year}{month}" for year in years for month in months]


def resolve_terms(terms: str | Iterable[str]) -> list[str]:
    """Resolve a list, a comma-separated string or "all" (the standard terms) to sorted, distinct terms."""
    if terms == "all":
        return standard_terms()
    items = terms.split(",") if isinstance(terms, str) else terms
    return sorted({item.strip() for item in items})


def in_exact_terms(terms: Iterable[str]) -> Column:
    """Check whether a row's term exactly matches one of `terms`."""
    return F.col("semester").isin(list(terms))


def in_terms(terms: Terms) -> Column:
    """Check whether a row's term is in `resolve_terms(terms)`. None matches all terms, including non-standard ones."""
    return F.lit(True) if terms is None else in_exact_terms(resolve_terms(terms))


def calendar_year(semester: ColumnOrName = "semester") -> Column:
    return F.substring(semester, 1, 4)


def term_month(semester: ColumnOrName = "semester") -> Column:
    return F.substring(semester, 5, 2)


def is_six_digits(semester: ColumnOrName = "semester") -> Column:
    return as_column(semester).rlike(r"\A[0-9]{6}\z")


def term_start_date(semester: ColumnOrName = "semester") -> Column:
    """Return the first day of the term's month, or null if the term is not a valid `YYYYMM`."""
    start_date = F.concat_ws(
        "-", calendar_year(semester), term_month(semester), F.lit("01")
    ).try_cast("date")
    return F.when(is_six_digits(semester), start_date)
