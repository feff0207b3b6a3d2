"""Column expressions for short, fixed-length vectors stored as arrays of doubles.

The expressions are unrolled element by element so that Spark can use code generation and hash
aggregation; its higher-order array functions support neither.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def sum_elements(dim: int, element_sql: Callable[[int], str]) -> Column:
    """Sum the SQL expressions ``element_sql(i)`` for each ``i`` in ``range(dim)``."""
    return expr(" + ".join(element_sql(i) for i in range(dim)))
