"""String helpers for Unicode whitespace, regex group extraction and wildcard matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from termgrid.functions import ColumnOrName

# Characters with the Unicode White_Space property, the same set that the regex `(?U)\s` matches.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's `trim` would leave line breaks and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalise_whitespace(text: ColumnOrName) -> Column:
    """Trim the string and collapse consecutive whitespace into a single space."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def extract_group(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, or return null if there is no match.

    `regexp_extract` cannot distinguish a failed match from an empty group.
    """
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def extract_int_group(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match as an integer. Return null on no match or 32-bit overflow."""
    return extract_group(text, pattern, group).try_cast("int")


def is_null_or_empty(text: ColumnOrName) -> Column:
    """Check whether a string is null or empty."""
    return F.coalesce(text, F.lit("")) == ""


def wildcard_to_regex(pattern: ColumnOrName) -> Column:
    """Convert a wildcard pattern to an anchored regex.

    `%` matches any string and `_` matches one character; there is no escape character. Each segment between two `%`
    becomes an atomic group that matches its first occurrence, so a malicious pattern cannot cause catastrophic
    backtracking.
    """
    escaped = F.regexp_replace(pattern, r"[\\^$.|?*+()\[\]{}]", r"\\$0")
    atomic_pattern = F.regexp_replace(
        F.translate(escaped, "_", "."), "%([^%]*)(?=%)", "(?>.*?$1)"
    )
    return F.concat(
        F.lit(r"(?s)\A"),
        F.replace(atomic_pattern, F.lit("%"), F.lit(".*")),
        F.lit(r"\z"),
    )


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire value matches a pattern, ignoring case. `%` matches any string and `_` one character."""
    return F.rlike(F.lower(text), wildcard_to_regex(F.lower(F.lit(pattern))))
