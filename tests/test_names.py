"""Spellings of one name come together; different names stay apart."""

from __future__ import annotations

from pricecast.operators.names import common_names, with_common_names


def test_spellings_share_the_most_frequent_name(spark):
    # Made-up spellings; the last accent of "Maíz" is a character of its own.
    products = ["Maíz", "Maíz", "MAIZ", " maiz ", "Mai\u0301z", "Maiz duro", "maiz  duro", "Ñandú", "nandu", None, "  "]
    rows = [(i, p, "Río" if i % 2 else "RIO", float(i), None if p and p.strip() else "empty_product") for i, p in enumerate(products)]
    judged = spark.createDataFrame(rows, "quote_id long, producto string, market string, price double, reason string")
    judged = judged.selectExpr("*", "date'2024-01-01' AS date", "timestamp_ntz'2024-01-02' AS received_at")
    names = common_names(judged)
    found = {(r["kind"], r["spelling"]): (r["name"], r["n_quotes"]) for r in names.collect()}
    assert found == {
        ("product", "Maíz"): ("Maíz", 2), ("product", "MAIZ"): ("Maíz", 1), ("product", " maiz "): ("Maíz", 1), ("product", "Mai\u0301z"): ("Maíz", 1),
        ("product", "Maiz duro"): ("Maiz duro", 1), ("product", "maiz  duro"): ("Maiz duro", 1),
        ("product", "Ñandú"): ("nandu", 1), ("product", "nandu"): ("nandu", 1),
        ("market", "RIO"): ("RIO", 6), ("market", "Río"): ("RIO", 5),
    }
    quotes = with_common_names(judged, names).collect()
    assert {r["quote_id"]: r["product"] for r in quotes} == {i: found["product", p][0] for i, p in enumerate(products[:9])}
    assert {r["market"] for r in quotes} == {"RIO"}
