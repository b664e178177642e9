"""File readers: CSV with header, ';'-separated quotes and raw lines of either encoding."""

from __future__ import annotations

import os
import tempfile

from pricecast.sources import files


def _folder():
    return tempfile.mkdtemp(prefix="files-", dir="/tmp")


def test_scan_csv_infers_or_takes_schema(spark):
    d = _folder()
    with open(os.path.join(d, "fx.csv"), "w") as f:
        f.write("indice_tiempo,dolar_estadounidense\n2020-01-02,59.8\n2020-01-03,\n")
    inferred = files.scan_csv(spark, d)
    assert inferred.count() == 2 and dict(inferred.dtypes)["dolar_estadounidense"] == "double"
    typed = files.scan_csv(spark, d, "indice_tiempo string, dolar_estadounidense double")
    assert [r[1] for r in typed.orderBy("indice_tiempo").collect()] == [59.8, None]


def test_scan_delimited_keeps_header_as_data(spark):
    d = _folder()
    with open(os.path.join(d, "q.csv"), "w") as f:
        f.write("Fecha;Mercado;Producto;Precio\n05-03-19;Rosario;Maiz;182,50\n")
    rows = files.scan_delimited(spark, d).collect()
    assert [r["fecha"] for r in rows] == ["Fecha", "05-03-19"] and rows[1]["precio"] == "182,50"


def test_large_files_are_read_in_parts(spark):
    d = _folder()
    # Made-up lines with bytes of either encoding, empty lines and a last line without an end.
    wanted = [(f"{i};Ca\u00f1adas;Ma\u00edz;{i}" * (i % 5)).encode("latin-1" if i % 2 else "utf-8") for i in range(3000)]
    with open(os.path.join(d, "a.txt"), "wb") as f:
        f.write(b"\n".join(wanted))
    whole = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = files.read_raw_lines(spark, d)
        found = {r["line_no"]: bytes(r["raw"]) for r in lines.collect()}
        assert spark.read.text(d).rdd.getNumPartitions() > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", whole)
    assert found == dict(enumerate(wanted, 1)) and lines.select("line_id").distinct().count() == len(wanted)
