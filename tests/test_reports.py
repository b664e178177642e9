"""Reports on deliveries: per-file feed decoding and quarantined quotes."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricecast.plans import jobs
from pricecast.plans.inputs import Inputs


def test_feed_file_report_counts_every_line(spark, odd_dir):
    report = jobs.feed_file_report(spark, odd_dir)
    lines = Inputs(spark, odd_dir).raw("feed_lines")
    assert report.agg(F.sum("n_lines")).first()[0] == lines.count()
    assert report.count() == lines.select("file_name").distinct().count()
    kept = jobs.ingest_feed_files(spark, odd_dir).count()
    assert kept == lines.count() - report.agg(F.sum("n_dropped_short")).first()[0]


def test_quarantine_and_clean_split_the_counted_quotes(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    counted = inputs.raw("market_quotes").select("quote_id").distinct().count()
    q = jobs.quarantined_quotes(spark, odd_dir)
    assert q.filter(F.col("reason").isNull()).count() == 0
    assert q.count() + inputs.clean.count() == counted
