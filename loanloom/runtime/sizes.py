"""Size checks that do not trigger a Spark job."""

from pyspark.sql import DataFrame, SparkSession


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate from file sizes, or a very large value if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether ``df`` fits in ``max_bytes``, by default the session's broadcast threshold."""
    if max_bytes is None:
        max_bytes = _broadcast_threshold(df.sparkSession)
    return estimated_bytes(df) <= max_bytes
