"""One name for all spellings of a product or market that case, accents and spacing keep apart."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.functions.columns import normalize_text
from pricecast.operators.joins import bounded_broadcast

KINDS = {"product": "producto", "market": "market"}


def _accented_letters(last: int = 0x1EFF) -> dict[str, str]:
    """Letters up to ``last`` that stand for another letter with marks, and that letter."""
    parts = {chr(i): unicodedata.normalize("NFD", chr(i)) for i in range(0xC0, last + 1)}
    return {c: p[0] for c, p in parts.items() if len(p) > 1 and all(map(unicodedata.combining, p[1:]))}


def plain_name(text: Column | str) -> Column:
    """``text`` in lower case, without accents and other marks, and with single inner spaces."""
    letters = _accented_letters()
    bare = F.translate(normalize_text(text), "".join(letters), "".join(letters.values()))
    return F.regexp_replace(bare, r"\p{M}+", "")


def common_names(judged: DataFrame) -> DataFrame:
    """Every spelling in the counted quotes with the name of its group: ``kind, spelling, name, n_quotes``.

    Spellings belong together if their plain names are equal. The most frequent one names the group, the first in code-point
    order on ties. Null and blank texts are left out.
    """
    texts = judged.select(*[F.col(c).alias(kind) for kind, c in KINDS.items()]).unpivot([], list(KINDS), "kind", "spelling")
    counts = texts.filter(normalize_text("spelling") != "").groupBy("kind", "spelling").agg(F.count(F.lit(1)).alias("n_quotes"))
    counts = counts.withColumn("_plain", plain_name("spelling"))
    first = counts.groupBy("kind", "_plain").agg(F.min(F.struct((-F.col("n_quotes")).alias("n"), "spelling")).alias("_first"))
    return counts.join(first, ["kind", "_plain"]).select("kind", "spelling", F.col("_first.spelling").alias("name"), "n_quotes")


def with_common_names(judged: DataFrame, names: DataFrame) -> DataFrame:
    """The clean quotes with product and market under their common names."""
    quotes = judged.filter(F.col("reason").isNull())
    for kind, column in KINDS.items():
        own = names.filter(F.col("kind") == kind).select(F.col("spelling").alias(column), F.col("name").alias(f"_{kind}"))
        quotes = quotes.join(bounded_broadcast(own), column, "left")
    return quotes.select("quote_id", F.col("_product").alias("product"), F.col("_market").alias("market"), "date", "price", "received_at")
