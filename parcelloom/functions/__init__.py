"""Column expressions for business rules, implemented using only built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a `Column`, as built-in Spark functions do."""
    return F.col(value) if isinstance(value, str) else value
