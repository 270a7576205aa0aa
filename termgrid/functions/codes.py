"""Column expressions for course codes such as `CSCI 1060U`.

A code consists of a subject, a number whose first digit is the year of study, and a level letter.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from termgrid.functions import ColumnOrName, any_of, as_column
from termgrid.functions.text import extract_group

# Course code formats in user input (`csci3030`, matched after upper-casing) and in stored requisite text.
INPUT_COURSE_PATTERN = r"(?sU)\A\s*([A-Z]+)\s*([0-9]+).*"
COURSE_CODE_PATTERN = r"[A-Z]+ [0-9]{4}U"

Subjects = str | Iterable[str] | None


def extract_subject(code: ColumnOrName = "code") -> Column:
    """Return the part of the code before the first space, or the whole code if it has no space."""
    return F.substring_index(code, " ", 1)


def extract_cohort(code: ColumnOrName = "code") -> Column:
    """Extract the subject and year of study, such as `CSCI 2`. Return null if no character follows a space."""
    return extract_group(code, r"(?s)\A([^ ]* .)")


def is_undergraduate(code: ColumnOrName = "code") -> Column:
    code = as_column(code)
    return code.endswith("U") | code.endswith("u")


def in_subjects(subjects: Subjects) -> Column:
    """Build a filter for subjects given in any case as a list or comma-separated string. None matches all rows.

    Uses prefix predicates on `code` so the filter is pushed down to the scan, which enables data skipping on tables
    sorted by code.
    """
    if subjects is None:
        return F.lit(True)
    items = subjects.split(",") if isinstance(subjects, str) else subjects
    code = F.col("code")
    names = sorted({item.strip().upper() for item in items})
    return any_of(
        [
            (code == name) | code.startswith(f"{name} ")
            for name in names
            if " " not in name
        ]
    )


def parse_course_codes(text: ColumnOrName) -> Column:
    """Parse comma-separated user input into sorted, distinct course codes, dropping invalid items.

    For example, `csci3030g lab` becomes `CSCI 3030U`.
    """
    items = F.split(F.upper(F.coalesce(text, F.lit(""))), ",")
    valid_items = F.filter(items, lambda item: item.rlike(INPUT_COURSE_PATTERN))
    codes = F.transform(
        valid_items, lambda item: F.regexp_replace(item, INPUT_COURSE_PATTERN, "$1 $2U")
    )
    return F.sort_array(F.array_distinct(codes))


def extract_requisite_courses(requisites: ColumnOrName) -> Column:
    """Extract the distinct course codes from prerequisite or corequisite text."""
    return F.array_distinct(
        F.regexp_extract_all(requisites, F.lit(COURSE_CODE_PATTERN), 0)
    )
