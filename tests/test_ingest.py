"""Ingestion: deduplication and quarantine, text feeds, upserts and streaming restarts."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from pricecast.sources import quotes
from pricecast.streaming.quotes import run_quote_ingest
from pricecast.streaming.store import QuoteBatches, alerts_from_bars
from pricecast.operators.resample import monthly_price_bars
from pricecast.sources.tables import read_table
from tests.conftest import assert_same_rows

TS = dt.datetime
RAW = ("quote_id bigint, fecha string, mercado string, producto string, precio string, "
       "source_file string, received_at timestamp_ntz")


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_corrections_repeats_and_quarantine(spark):
    rows = [
        (1, "05-03-19", "Bolsa A", "Maiz duro", "182,50", "f1", TS(2019, 3, 6)),
        (1, "05-03-19", "Bolsa A", "Maiz duro", "182,50", "f1", TS(2019, 3, 6)),  # exact repeat
        (1, "05-03-19", "Bolsa A", "Maiz duro", "190,00", "f2", TS(2019, 3, 9)),  # correction
        (2, "31-02-2020", "Bolsa A", "Soja", "100", "f1", TS(2020, 3, 1)),         # impossible day
        (3, "01-01-20", None, "  ", "100", "f1", TS(2020, 1, 2)),                 # empty product
        (4, "01-01-20", "Bolsa B", "Trigo", "s/c", "f2", TS(2020, 1, 2)),         # no price
        (5, "01-01-20", "Bolsa B", "TRIGO", "$ 1.234", "f2", TS(2020, 1, 2)),
        (6, "01-01-20", "Bolsa B", "Trigo", "120", "f2", TS(2020, 1, 2)),
        (6, "01-01-20", "Bolsa B", "Trigo", "-", "f2", TS(2020, 2, 2)),           # correction to unreadable
    ]
    res = quotes.ingest_quotes(_raw(spark, rows))
    clean = {r["quote_id"]: r for r in res.clean.collect()}
    assert set(clean) == {1, 5}
    assert clean[1]["price"] == 190.0 and clean[1]["series_id"] == "maiz duro"
    assert clean[5]["price"] == 1.234 and clean[5]["series_id"] == "trigo"
    reasons = {r["quote_id"]: r["reason"] for r in res.quarantine.collect()}
    assert reasons == {2: "bad_date", 3: "empty_product", 4: "bad_price", 6: "bad_price"}
    c = res.counts.first()
    assert (c["rows_read"], c["rows_repeated"], c["rows_corrected"], c["rows_kept"], c["rows_quarantined"]) == (9, 1, 2, 2, 4)


def test_filter_product_pattern(spark):
    rows = [
        (1, "01-01-20", "m", "MAIZ duro", "1", "f", TS(2020, 1, 2)),
        (2, "01-01-20", "m", "maiz ", "1", "f", TS(2020, 1, 2)),
        (3, "01-01-20", "m", "Maíz", "1", "f", TS(2020, 1, 2)),
        (4, "01-01-20", "m", "Trigo", "1", "f", TS(2020, 1, 2)),
        (5, "01-01-20", "m", None, "1", "f", TS(2020, 1, 2)),
    ]
    kept = sorted(r["quote_id"] for r in quotes.filter_product(_raw(spark, rows)).collect())
    assert kept == [1, 2]


def _store(spark):
    return QuoteBatches(spark, tempfile.mkdtemp(prefix="store-", dir=spark.conf.get("spark.checkpoint.dir")) + "/quotes")


def test_upsert_any_batches_equals_batch_ingest(spark, odd_dir):
    raw = read_table(spark, odd_dir, "market_quotes").withColumn("_k", F.rand(7))
    expected = quotes.clean_quotes(raw.drop("_k")).toPandas()
    store = _store(spark)
    cuts = [0.0, 0.3, 0.55, 0.9, 1.01]
    parts = [raw.filter((F.col("_k") >= a) & (F.col("_k") < b)).drop("_k") for a, b in zip(cuts, cuts[1:])]
    random.Random(3).shuffle(parts)
    for i, p in enumerate(parts):
        store.add(p, i)
    store.add(parts[0], 0)  # applying a batch again changes nothing
    assert_same_rows(store.clean(), expected, ["quote_id"], rel=0, abs_tol=0)
    bars = monthly_price_bars(quotes.clean_quotes(raw.drop("_k"))).toPandas()
    assert_same_rows(store.bars(), bars, ["series_id", "period"], rel=1e-9, abs_tol=1e-9)


def test_stream_restart_resumes_without_loss(spark, small_dir):
    raw = read_table(spark, small_dir, "market_quotes")
    expected = quotes.clean_quotes(raw).toPandas()
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    # Deliveries of the test: the table cut into files by month of arrival.
    months = sorted(r["m"] for r in raw.select(F.date_trunc("month", "received_at").alias("m")).distinct().collect())
    first, second = months[: len(months) // 2], months[len(months) // 2:]

    def deliver(ms, tag):
        part = raw.filter(F.date_trunc("month", "received_at").isin(ms))
        part.coalesce(3).write.mode("overwrite").parquet(f"{landing}/{tag}")

    store = _store(spark)
    ckpt = f"{store.root}-checkpoint"
    deliver(first, "d1")
    run_quote_ingest(spark, landing + "/*", store, ckpt, max_files_per_trigger=1)
    deliver(second, "d2")
    run_quote_ingest(spark, landing + "/*", store, ckpt, max_files_per_trigger=2)
    assert_same_rows(store.clean(), expected, ["quote_id"], rel=0, abs_tol=0)
    alerts = alerts_from_bars(store.bars()).collect()
    assert all(r["previous_price"] is not None for r in alerts)


def _delivery(spark, *rows):
    """Made-up deliveries of one market: id, date, price and day received."""
    return _raw(spark, [(i, day, "Rosario", "Maiz duro", price, "f1", TS(2024, 6, received)) for i, day, price, received in rows])


def _levels(store):
    return [(r["price"], r["n_quotes"]) for r in store.bars().orderBy("period").collect()]


@pytest.mark.parametrize("written", [False, True])
def test_quotes_survive_a_stop_in_a_batch(spark, monkeypatch, written):
    first = _delivery(spark, (1, "05-01-24", "100", 1), (2, "06-01-24", "200", 1), (3, "01-03-24", "50", 1))
    # Quote 1 moves from January to February, and quote 3 becomes unreadable.
    second = _delivery(spark, (1, "05-02-24", "100", 2), (3, "01-03-24", "none", 2))
    store = _store(spark)
    assert store.clean().collect() == []
    store.add(first, 0)
    before, after = [(150.0, 2), (50.0, 1)], [(200.0, 1), (100.0, 1)]
    assert _levels(store) == before

    writer, parquet = type(first.write), type(first.write).parquet

    def stopping(self, path, *args, **kwargs):
        if written:
            parquet(self, path, *args, **kwargs)
        raise InterruptedError(path)

    with monkeypatch.context() as patched:
        patched.setattr(writer, "parquet", stopping)
        with pytest.raises(InterruptedError):
            store.add(second, 1)
    assert _levels(store) == (after if written else before)

    store.add(second, 1)
    assert _levels(store) == after
    assert [r["quote_id"] for r in store.quarantine().collect()] == [3]
