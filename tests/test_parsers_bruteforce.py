"""Board date and price readers agree with a plain-Python reading on random texts."""

from __future__ import annotations

import datetime as dt
import random
import re

from pricecast.functions.columns import parse_board_date, parse_board_price


def _python_date(text):
    if text is None:
        return None
    m = re.fullmatch(r"\s*([0-9]{1,2})-([0-9]{1,2})-([0-9]{2}|[0-9]{4})\s*", text, flags=re.ASCII)
    if not m:
        return None
    d, mo, y = int(m.group(1)), int(m.group(2)), m.group(3)
    year = int(y) if len(y) == 4 else (2000 + int(y) if int(y) <= 68 else 1900 + int(y))
    try:
        return dt.date(year, mo, d) if year >= 1 else None
    except ValueError:
        return None


def _python_price(text):
    if text is None:
        return None
    m = re.search(r"[0-9.,]+", text, flags=re.ASCII)
    if not m:
        return None
    run = m.group(0).replace(",", ".")
    if not re.fullmatch(r"[0-9]+\.?[0-9]*|\.[0-9]+", run):
        return None
    return float(run)


def _random_texts(seed: int, n: int, alphabet: str, max_len: int):
    rng = random.Random(seed)
    out = [None, "", " "]
    for _ in range(n):
        out.append("".join(rng.choice(alphabet) for _ in range(rng.randint(1, max_len))))
    return out


def test_dates_match_plain_reading(spark):
    texts = _random_texts(1, 3000, "0123456789--- /\tab", 11)
    rng = random.Random(2)
    texts += [f"{rng.randint(0, 40)}-{rng.randint(0, 14)}-{rng.choice(['', '0'])}{rng.randint(0, 2100)}" for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["d"] for r in df.select(parse_board_date("t").alias("d")).collect()]
    for t, g in zip(texts, got):
        assert g == _python_date(t), t


def test_prices_match_plain_reading(spark):
    texts = _random_texts(3, 5000, "0123456789.,.,- $USc/t", 12)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["p"] for r in df.select(parse_board_price("t").alias("p")).collect()]
    for t, g in zip(texts, got):
        assert g == _python_price(t), t
