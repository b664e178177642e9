"""Remove passages that an earlier document already has.

Texts are cut into lines, and lines into sentences, so that a passage is found
wherever it was pasted. Each unit is normalised and hashed; of equal units the one
in the lowest document stays. Short sentences recur by chance, so a repeated one only goes with
repeated neighbours that make it a passage. What goes is reported by its place in the original text.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from xxhash import xxh3_128_digest

from pricecast.llm.copies import ROW, identified, later_copies
from pricecast.llm.texts import map_texts

#: A line, or a part of it up to the end of a sentence, with the white space that follows.
UNIT = re.compile(r"[^\n]*?(?:[.!?](?=\s)\s*|\n\s*|\Z)")


def hash_units(text: bytes | None, min_words: int) -> list[dict]:
    """Every unit of at least ``min_words`` words: its number, start, end, words, and digest, letter case and spacing aside."""
    found = []
    for unit in UNIT.finditer((text or b"").decode("utf-8", "replace")):
        own = unit.group().lower().split()
        if len(own) >= min_words:
            found.append({"n": len(found), "start": unit.start(), "end": unit.end(), "words": len(own), "digest": xxh3_128_digest(" ".join(own))})
    return found


def repeated_units(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """Every unit that occurs earlier: id, version, n, start, end, words, and id and start of the first.

    Earlier means in a document with a smaller id, or further up in the same one. ``docs`` is
    as ``identified`` gives it.
    """
    fields = "units array<struct<n: int, start: int, end: int, words: int, digest: binary>>"
    units = map_texts(docs, lambda text: (hash_units(text, min_words),), fields, ROW).select(*ROW, F.inline("units"))
    later = later_copies(units, ["digest"], [*ROW, "start"])
    return later.select(*ROW, "n", "start", "end", "words", F.col("first.id").alias("first_id"), F.col("first.start").alias("first_start"))


def repeated_passages(units: list[dict], min_passage: int) -> list[dict]:
    """The repeated ``units`` of a text that stand in an unbroken row of at least ``min_passage`` words."""
    found, row = [], []
    for unit in [*units, None]:
        if row and (unit is None or unit["n"] != row[-1]["n"] + 1):
            if sum(u["words"] for u in row) >= min_passage:
                found += row
            row = []
        row.append(unit)
    return found


def remove_repeats(docs: DataFrame, min_words: int = 5, min_passage: int = 15) -> DataFrame:
    """Documents without the lines and sentences that occur earlier in the table.

    One row per row of ``docs`` (doc_id, text; other columns are not read): doc_id,
    ``text`` without the repeats, and ``removed``, the places that went, as start and end in
    characters of the original text with the document and place that keep them. What recurs by chance stays: units
    of fewer than ``min_words`` words, and repeats that, with the repeats next to them, have fewer than
    ``min_passage`` words. Rows equal in both columns are one
    document and keep the same parts. A null text stays null; null doc_ids come first.
    """
    docs = identified(docs, F.col("doc_id"))
    spans = F.struct("n", "start", "end", "words", F.col("first_id").alias("first_doc_id"), "first_start")
    repeats = repeated_units(docs, min_words).groupBy(*ROW).agg(F.sort_array(F.collect_set(spans)).alias("repeats"))
    joined = docs.join(repeats, ROW, "left").select("doc_id", "text", "repeats")
    places = "removed array<struct<start: int, end: int, first_doc_id: bigint, first_start: int>>"
    schema = T.StructType([docs.schema["doc_id"], docs.schema["text"], *T.StructType.fromDDL(places)])
    arrow = to_arrow_schema(schema)

    def cut(batches):
        for batch in batches:
            texts, removed = [], []
            for text, repeats in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                spans = repeated_passages(repeats or [], min_passage)
                if spans:
                    ends = [0, *(s["end"] for s in spans)]
                    text = "".join(text[a:b] for a, b in zip(ends, [*(s["start"] for s in spans), len(text)]))
                texts.append(text)
                removed.append([{place: s[place] for place in arrow.field("removed").type.value_type.names} for s in spans])
            columns = [batch.column(0), pa.array(texts, pa.string()), pa.array(removed, arrow.field("removed").type)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return joined.mapInArrow(cut, schema)
