"""Column expressions for timetable values, using only Spark built-ins. String arguments are treated as column names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR as a balanced tree, since a chain of thousands would overflow the planner's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return any_of(conditions[: len(conditions) // 2]) | any_of(
        conditions[len(conditions) // 2 :]
    )
