"""Streams over a table of many part files."""

from __future__ import annotations

import os
import shutil

from pricecast.plans import jobs


def test_stream_reads_all_part_files(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/market_quotes.parquet").repartition(3).write.parquet(f"{tmp_path}/market_quotes.parquet")
    shutil.copy(os.path.join(small_dir, "fx_rates.parquet"), tmp_path)
    streamed = jobs.stream_quote_ingest(spark, str(tmp_path))
    assert streamed.count() == jobs.ingest_quotes(spark, small_dir).count() > 0
