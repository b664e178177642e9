"""Feed decoding agrees with a plain-Python decoding of the same lines."""

from __future__ import annotations

from pricecast.plans import jobs
from pricecast.sources.tables import read_table


def _python_lines(rows):
    files = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append(r)
    out = {}
    for name, lines in files.items():
        data = [bytes(r["raw"]) for r in lines]
        try:
            for b in data:
                b.decode("utf-8")
            enc = "utf-8"
        except UnicodeDecodeError:
            enc = "latin-1"
        for r, b in zip(lines, data):
            fields = b.decode(enc).split(";")
            if len(fields) < 4:
                continue
            # Python's strip() also removes non-ASCII spaces; the reader trims ASCII white space.
            f = [x.strip(" \t\n\r\x0b\x0c") for x in fields[:4]]
            f = [f[0]] + [x.replace('"', "") for x in f[1:]]
            out[r["line_id"]] = (name, r["line_no"], *f)
    return out


def test_feed_decoding_matches_plain_python(spark, odd_dir):
    raw = read_table(spark, odd_dir, "feed_lines").collect()
    expected = _python_lines(raw)
    got = {
        r["line_id"]: (r["file_name"], r["line_no"], r["fecha"], r["mercado"], r["producto"], r["precio"])
        for r in jobs.ingest_feed_files(spark, odd_dir).collect()
    }
    assert got == expected
