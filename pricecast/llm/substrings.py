"""Remove every string of some length that occurs more than once, wherever it begins.

Each string of that length has an anchor: the smallest hash among the short strings inside it.
Equal strings have equal anchors, so it is enough to compare text around equal anchors. Documents are cut into pieces of
neighbouring strings with the same anchor. Copies of a piece are counted, and one of them goes with its number of copies
to the task of its anchor, where a suffix array finds the maximal repeats. What these cover is removed from all copies.

The pieces of an anchor that too many different ones share, such as those at the edges of a passage found in countless documents,
are cut into single strings instead. These are compared as a whole, by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from xxhash import xxh3_64_intdigest

from pricecast.llm.copies import ROW, identified
from pricecast.llm.suffixes import covered_spans
from pricecast.llm.tables import written_table
from pricecast.llm.texts import map_texts
from pricecast.operators.joins import bounded_broadcast
from pricecast.sources.storage import checkpointed

#: The most strings of one piece, and different pieces of one anchor that a suffix array takes.
PIECE_STRINGS, ANCHOR_PIECES = 1024, 1000
#: A suffix array is built over about so many bytes.
ARRAY_BYTES = 1 << 20
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def string_hashes(text: bytes, length: int, seed: int = 0) -> np.ndarray:
    """64-bit hashes of all strings of ``length`` bytes (8 or more), by doubling."""
    hashes = np.frombuffer(text, np.uint8).astype(np.uint64)
    for size in (1, 2, 4):
        hashes = hashes[:-size] | (hashes[size:] << np.uint64(8 * size))
    hashes ^= np.uint64(seed)
    size = 8
    while size < length:
        step = min(size, length - size)
        hashes = hashes[:-step] * np.uint64(MULTIPLIERS[0]) + hashes[step:]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(MULTIPLIERS[1])
        hashes ^= hashes >> np.uint64(29)
        size += step
    return hashes


def smallest_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def anchored_pieces(text: bytes, length: int, anchor_length: int) -> list[dict]:
    """Neighbouring strings with one anchor: the anchor, where the first begins, their number and a hash of the piece.

    ``again`` says that the piece has its anchor more than once, without which it cannot repeat itself.
    """
    if len(text) < length:
        return []
    hashes, width = string_hashes(text, anchor_length), length - anchor_length
    anchors = smallest_of_each(hashes, width + 1)
    changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    edges = [0, *changes.tolist(), len(anchors)]
    starts = [i for a, b in zip(edges, edges[1:]) for i in range(a, b, PIECE_STRINGS)]
    return [
        {
            "anchor": anchor, "start": a, "strings": b - a, "digest": xxh3_64_intdigest(text[a : b + length - 1]) - (1 << 63),
            "again": np.count_nonzero(hashes[a : b + width] == anchors[a]) > 1,
        }
        for a, b, anchor in zip(starts, [*starts[1:], len(anchors)], anchors[starts].view(np.int64).tolist())
    ]


def repeats_of_anchors(pieces: DataFrame, length: int) -> DataFrame:
    """What repeats in each piece (anchor, digest, copies, piece): anchor, digest, from and to in bytes."""

    def find(held: list[tuple]) -> pa.RecordBatch:
        anchors, digests, copies, texts = zip(*held)
        found = covered_spans(texts, copies, length)
        of, starts, ends = zip(*found) if found else ((), (), ())
        columns = [[anchors[i] for i in of], [digests[i] for i in of], starts, ends]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "digest", "from", "to"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                # Pieces of one anchor stay together.
                if size > ARRAY_BYTES and row[0] != held[-1][0]:
                    yield find(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield find(held)

    dealt = pieces.select("anchor", "digest", "copies", "piece").repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(run, "anchor long, digest long, from long, to long")


def repeats_of_strings(texts: DataFrame, length: int) -> DataFrame:
    """As ``repeats_of_anchors``, for pieces of whatever number: all strings are compared by two hashes."""

    def hashes(piece: bytes) -> tuple:
        return ([{"h1": a, "h2": b} for a, b in zip(*(string_hashes(piece, length, seed).view(np.int64).tolist() for seed in (1, 2)))],)

    keys = ["anchor", "digest", "copies"]
    strings = map_texts(texts.withColumnRenamed("piece", "text"), hashes, "strings array<struct<h1: long, h2: long>>", keys)
    strings = strings.select(*keys, F.posexplode("strings").alias("from", "h")).select(*keys, "from", "h.*")
    repeated = strings.groupBy("h1", "h2").agg(F.sum("copies").alias("n")).where("n > 1")
    found = strings.join(repeated, ["h1", "h2"]).select("anchor", "digest", F.col("from").cast("long").alias("from")).distinct()
    # Neighbouring strings have the same distance to their rank, and become one span.
    stretch = F.col("from") - F.row_number().over(W.partitionBy("anchor", "digest").orderBy("from"))
    spans = found.withColumn("stretch", stretch).groupBy("anchor", "digest", "stretch")
    return spans.agg(F.min("from").alias("from"), (F.max("from") + length).alias("to")).drop("stretch")


def repeated_spans(docs: DataFrame, length: int, anchor_length: int = 64) -> DataFrame:
    """Where strings of ``length`` bytes that occur more than once lie: id, version, and spans as from and to.

    ``docs`` is as ``identified`` gives it. Spans may touch and overlap.
    """
    fields = "pieces array<struct<anchor: long, start: int, strings: int, digest: long, again: boolean>>"
    pieces = map_texts(docs, lambda text: (anchored_pieces(text or b"", length, anchor_length),), fields, ROW)
    with written_table(pieces.select(*ROW, F.inline("pieces")), "text-pieces") as places:
        shared = places.groupBy("anchor").agg((F.count("*") > 1).alias("several"), F.max("again").alias("again")).where("several or again")
        places = checkpointed(places.drop("again").join(shared.select("anchor"), "anchor"))
    size = (F.first("strings") + (length - 1)).alias("size")
    pieces = places.groupBy("anchor", "digest").agg(F.min(F.struct(*ROW, "start")).alias("first"), F.count("*").alias("copies"), size)
    crowded = pieces.groupBy("anchor").count().where(F.col("count") > ANCHOR_PIECES).select("anchor", F.lit(True).alias("crowded"))
    pieces = pieces.join(bounded_broadcast(crowded), "anchor", "left").select("first.*", "anchor", "digest", "copies", "size", "crowded")
    piece = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("size"))
    texts = docs.select(*ROW, "text").join(pieces, ROW).select("anchor", "digest", "copies", piece.alias("piece"), "crowded")
    if crowded.isEmpty():
        found = repeats_of_anchors(texts, length)
    else:
        texts = checkpointed(texts)
        found = repeats_of_anchors(texts.where("crowded is null"), length).union(repeats_of_strings(texts.where("crowded"), length))
    # A piece is short, so that its spans fit in one row; each copy then joins with one row.
    found = found.groupBy("anchor", "digest").agg(F.collect_set(F.struct("from", "to")).alias("found"))
    moved = F.transform("found", lambda s: F.struct((F.col("start") + s["from"]).alias("start"), (F.col("start") + s["to"]).alias("end")))
    return places.join(found, ["anchor", "digest"]).select(*ROW, moved.alias("spans")).groupBy(*ROW).agg(F.flatten(F.collect_set("spans")).alias("spans"))


def cut_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Documents without the bytes of any string of ``length`` bytes that begins at more than one place in the table.

    All occurrences go, the first too. One row per row of ``docs`` (doc_id, text): ``doc_id``; ``n_bytes`` of the
    whole text in UTF-8; ``removed``, what went, as start and end in bytes; and ``kept``, the other bytes in order. A cut may
    part a character, hence ``kept`` is binary. Strings end with their document. Repeated rows are copies of each other, so nothing
    long enough is left of them. A null text counts as empty; a null doc_id is passed on. Other columns are not read, and an
    empty table gives an empty result.
    """
    spans = repeated_spans(identified(docs), length)
    joined = identified(docs, F.col("doc_id")).join(spans, ROW, "left").select("doc_id", F.col("text").cast("binary").alias("text"), "spans")
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("n_bytes long, removed array<struct<start: long, end: long>>, kept binary").fields])
    arrow = to_arrow_schema(schema)

    def cut(text: bytes, spans: list[dict]) -> tuple[int, list, bytes]:
        removed: list[dict] = []
        for span in sorted(spans, key=lambda s: s["start"]):
            if removed and span["start"] <= removed[-1]["end"]:
                removed[-1]["end"] = max(removed[-1]["end"], span["end"])
            else:
                removed.append(dict(span))
        ends = [0, *(s["end"] for s in removed)]
        return len(text), removed, b"".join(text[a:b] for a, b in zip(ends, [*(s["start"] for s in removed), len(text)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [cut(t or b"", s or []) for t, s in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            if found:
                columns = [pa.array(c, f.type) for c, f in zip(zip(*found), list(arrow)[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema=arrow)

    return joined.mapInArrow(run, schema)
