"""Shared helpers for operators that read whole texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

WORD_BREAK = r"[\x20\x09-\x0D]+"
#: Texts are judged in groups of about so many bytes, since a judge may need several times their size in memory.
GROUP_BYTES = 4 << 20


def words(text: Column) -> Column:
    """The words of ``text``: runs of characters other than ASCII white space."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), lambda w: w != "")


def map_text_batches(
    docs: DataFrame, judge: Callable[[list], list[tuple]], fields: str, keep: Sequence[str], kind: str = "binary"
) -> DataFrame:
    """One row per document: its ``keep`` columns, then what ``judge`` says of its whole text.

    ``judge`` gets a list of texts, as ``kind`` or None, and returns a tuple for each in the
    order of ``fields``. Rows never leave their partition, and a text that is kept is handed over once.
    """
    at = keep.index("text") if "text" in keep and docs.schema["text"].dataType == T.StringType() else len(keep)
    sent = docs.select(*keep) if at < len(keep) else docs.select(*keep, F.col("text").cast(kind).alias("whole_text"))
    schema = T.StructType([docs.schema[c] for c in keep] + T.StructType.fromDDL(fields).fields)
    arrow = to_arrow_schema(schema)

    def run(batches):
        for whole in batches:
            rows = max(1, whole.num_rows * GROUP_BYTES // max(1, whole.column(at).nbytes))
            for start in range(0, whole.num_rows, rows):
                batch = whole.slice(start, rows)
                found = zip(*judge(batch.column(at).cast(kind).to_pylist()))
                added = [pa.array(v, f.type) for v, f in zip(found, list(arrow)[len(keep):])]
                kept = [batch.column(i).cast(arrow.field(i).type) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays(kept + added, schema=arrow)

    return sent.mapInArrow(run, schema)


def map_texts(
    docs: DataFrame, judge: Callable[[bytes | None], tuple], fields: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """As ``map_text_batches``, text by text; each comes as UTF-8 bytes or None."""
    return map_text_batches(docs, lambda texts: [judge(text) for text in texts], fields, keep)
