"""Tables that one job writes for itself and reads several times."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from pricecast.sources.storage import new_run_dir


@contextmanager
def written_table(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """``df`` as a Parquet table in the shared folder, removed when the block ends."""
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
