"""Persisted stream history for jobs that must join arbitrarily late data."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelloom.functions import ColumnOrName
from parcelloom.functions.periods import epoch_seconds, truncate_to_month
from parcelloom.sources.storage import StoragePath


def _epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert to integer epoch seconds, as Spark cannot push TIMESTAMP_NTZ filters down to Parquet."""
    return epoch_seconds(timestamp).cast("bigint")


def _merge_overlapping_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort ranges and merge overlapping ones to reduce the predicates evaluated per row."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


class MonthlyLog:
    """A Parquet log partitioned by the month of `time_column` and by batch.

    Unlike streaming state, the log lives on shared storage. Each batch lists only the month
    partitions it can match and skips files outside the requested time ranges.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, time_column: str
    ):
        self._spark = spark
        self._root = StoragePath(spark, path)
        self._schema = StructType([*schema]).add("second", "long")
        self._time = time_column

    def add(self, df: DataFrame, batch_id: str) -> None:
        """Write a batch to the log. Retrying the batch overwrites its partitions."""
        log_df = df.withColumns(
            {
                "second": _epoch_seconds(self._time),
                "month": truncate_to_month(self._time),
                "batch": F.lit(batch_id),
            }
        )
        writer = log_df.hint("rebalance", "month").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(str(self._root), "overwrite", partitionBy=["month", "batch"])

    def around(
        self, ranges_df: DataFrame, start: Column, end: Column, batch_id: str
    ) -> DataFrame:
        """Read the rows in the given time ranges from all batches except `batch_id`.

        Ranges are aggregated per month they overlap, so only one is collected per month. The result
        may therefore also include rows that fall between the requested ranges.
        """
        months = F.explode(
            F.sequence(
                truncate_to_month(start),
                truncate_to_month(end),
                F.expr("INTERVAL 1 MONTH"),
            )
        )
        by_month = ranges_df.withColumn("month", months).groupBy(
            F.col("month").cast("string")
        )
        paths, ranges = [], []
        for month, *bounds in by_month.agg(
            F.min(_epoch_seconds(start)), F.max(_epoch_seconds(end))
        ).collect():
            month_paths = self._root.glob(f"month={month}/batch=*")
            if other_batch_paths := [
                path for path in month_paths if not path.endswith(f"={batch_id}")
            ]:
                paths += other_batch_paths
                ranges.append(tuple(bounds))
        predicates = [
            F.lit(False),
            *(
                F.col("second").between(*bounds)
                for bounds in _merge_overlapping_ranges(ranges)
            ),
        ]
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*paths).filter(reduce(or_, predicates)).drop("second")
