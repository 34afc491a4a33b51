"""Table functions from a shipped Python module: each group in, any number of rows out."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keytally.operators.shipping import ship_library, ship_module, shipped_function


def table_with(
    spark: SparkSession, df: DataFrame, key: str, value: str, module: str, function: str, returns: str
) -> DataFrame:
    """Rows that ``function(values, counts)`` of the Python file ``module`` makes of each ``key``.

    The file travels with the job, so workers need nothing installed.  The function is
    called once per key with all its distinct non-null values in ascending order and how
    often each occurs, as arrays, and returns or yields tuples of the columns ``returns``.
    Spark counts equal values first: a key with most of the rows sends each value once per
    map task.  Null is a key of its own; a key without values gives no rows.  The result
    has ``key`` and the returned columns."""
    ship_library(spark)
    shipped = ship_module(spark, module)

    class GroupRows:
        """Gathers one key's values; Spark makes a new one for every key."""

        def __init__(self):
            self.values, self.counts = [], []

        def eval(self, row):
            self.key = row[0]
            self.values.append(row[1])
            self.counts.append(row[2])

        def terminate(self):
            if self.values:
                for made in shipped_function(shipped, function)(np.array(self.values), np.array(self.counts)):
                    yield (self.key, *made)

    counted = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("count"))
    schema = StructType([df.schema[key], *StructType.fromDDL(returns)])
    return F.udtf(GroupRows, returnType=schema)(counted.asTable().partitionBy(key).orderBy(value))
