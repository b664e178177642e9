"""Pack tokenized documents into fixed-length training sequences.

Only the histogram of lengths matters for a good packing, and it has as many
entries as a sequence has tokens, whatever the number of documents. Patterns of
two or three lengths that fill a sequence exactly are fitted to it by
non-negative least squares; the rounded fit places the documents it covers, and what
is left goes where it fits best. Workers then look up the place of each document
by its length and its rank among documents of that length.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pricecast.llm.texts import map_texts
from pricecast.sources.storage import checkpointed

END_OF_TEXT = 0
#: A text that contains this mark has a single token for it, numbered after all others.
TEXT_MARK = "<|endoftext|>"
#: How the vocabulary splits texts into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space around a space, where token boundaries depend on more than the next word.
LOOSE_SPACE = re.compile(r"\s \s|\s \Z")


class WordIds(dict):
    """Token ids of a word with its leading space, as little-endian 32-bit numbers; kept up to a limit."""

    def __init__(self, tokenizer_file: str, most: int = 300_000):
        with open(tokenizer_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("file", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.most, self.mark = most, len(ranks).to_bytes(4, "little")

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        ids = self[word] = self.encode(word)
        return ids


@lru_cache(maxsize=1)
def _word_ids(tokenizer_file: str) -> WordIds:
    return WordIds(tokenizer_file)


def token_ids(text: str, known: WordIds) -> bytes:
    """Ids of a whole text. A byte-level vocabulary never joins across a space before a word, so words are looked up."""
    if TEXT_MARK in text:
        return known.mark.join(token_ids(part, known) for part in text.split(TEXT_MARK))
    if LOOSE_SPACE.search(text):
        return known.encode(text)
    first, *rest = text.split(" ")
    return b"".join([known[first] if first else b"", *[known[" " + word] for word in rest]])


def cut_pieces(ids: bytes, most: int) -> list[dict]:
    """Pieces of a document with its end mark: whole sequences, and before them what is left over."""
    ids += END_OF_TEXT.to_bytes(4, "little")
    total = len(ids) // 4
    starts = [0, *range(total % most or most, total, most)]
    return [
        {"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a : 4 * b])}
        for i, (a, b) in enumerate(zip(starts, [*starts[1:], total]))
    ]


def exact_patterns(counts: np.ndarray) -> list[tuple[int, ...]]:
    """Two or three occurring lengths that fill a sequence exactly; ``counts`` by length from 0."""
    most = len(counts) - 1
    there = [n for n in range(1, most) if counts[n]]
    pairs = [(n, most - n) for n in there if n <= most - n and counts[most - n]]
    return pairs + [(a, b, most - a - b) for a in there for b in there if a <= b <= most - a - b and counts[most - a - b]]


def fit_patterns(counts: np.ndarray, sweeps: int = 6) -> list[tuple[tuple[int, ...], int]]:
    """How often to use each exact pattern: non-negative least squares by coordinate descent, rounded down."""
    patterns = exact_patterns(counts)
    left, uses = counts.astype(float).tolist(), [0.0] * len(patterns)
    for _ in range(sweeps):
        for k, pattern in enumerate(patterns):
            short = sum([left[n] for n in pattern])
            if short > 1e-3 or uses[k]:
                move = max(short / sum([pattern.count(n) for n in pattern]), -uses[k])
                uses[k] += move
                for n in pattern:
                    left[n] -= move
    free, fitted = counts.tolist(), []
    for k in sorted(range(len(patterns)), key=lambda k: -uses[k]):
        times = min(int(uses[k] + 1e-6), *(free[n] // patterns[k].count(n) for n in patterns[k]))
        if times > 0:
            fitted.append((patterns[k], times))
            for n in patterns[k]:
                free[n] -= times
    return fitted


def best_fit(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Pack lengths from the longest down, each where the least room is left; equal sequences are handled together."""
    most = len(counts) - 1
    by_room: dict[int, list] = {}
    rooms: list[int] = []

    def put(content: tuple[int, ...], times: int, room: int) -> None:
        if room not in by_room:
            by_room[room] = []
            insort(rooms, room)
        by_room[room].append((content, times))

    for n in range(most, 0, -1):
        left = int(counts[n])
        while left:
            at = bisect_left(rooms, n)
            if at < len(rooms):
                room = rooms[at]
                content, times = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room], rooms[at]
            else:
                room, content, times = most, (), left
            each = min(room // n, left)
            used = min(times, left // each)
            put(content + (n,) * each, used, room - each * n)
            if times > used and content:
                put(content, times - used, room)
            left -= each * used
    return [x for own in by_room.values() for x in own]


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Where documents go: rows of first item, first sequence and offset.

    Items are numbered by length and, within a length, by rank. A row holds for the items from its first
    to the next row's: each stands in a sequence of its own, at the same offset.
    """
    fitted = fit_patterns(counts)
    left = counts.copy()
    for pattern, times in fitted:
        for n in pattern:
            left[n] -= times
    item, sequence, runs = np.cumsum(counts) - counts, 0, []
    for pattern, times in fitted + best_fit(left):
        offset = 0
        for n in pattern:
            runs.append((item[n], sequence, offset))
            item[n] += times
            offset += n
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 3)


def number_by_length(pieces: DataFrame, group_rows: int = 200_000) -> DataFrame:
    """Add ``item``: the rank of each row among rows of its length, counted in groups of bounded size."""
    n_groups = max(1, pieces.count() // group_rows)
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", "serial"), F.lit(n_groups)))
    sizes = grouped.groupBy("length", "part").agg(F.count("*").alias("size"))
    before = F.sum("size").over(W.partitionBy("length").orderBy("part")) - F.col("size")
    within = F.row_number().over(W.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32", "serial"))
    offsets = sizes.select("length", "part", before.alias("before"))
    ranked = grouped.withColumn("within", within).join(offsets, ["length", "part"])
    return ranked.withColumn("item", F.col("before") + F.col("within") - 1).drop("before", "within", "part")


def pack_documents(docs: DataFrame, tokenizer_file: str, most: int = 2048) -> DataFrame:
    """Tokenize whole documents and pack them into as few sequences of ``most`` tokens as possible.

    ``docs`` has doc_id and text; other columns are not read. Every document ends with id 0;
    a null text is empty. Documents longer than a sequence are cut into full pieces, the first one
    taking what is left over. One row per piece: doc_id, piece, start, length, ids_crc32 (of the
    little-endian 32-bit ids), sequence_id and offset. Repeated rows are packed each; a null doc_id is
    passed on. ``tokenizer_file`` has the ranks of a byte-level BPE
    vocabulary, and every worker can read it.
    """
    fields = "pieces array<struct<piece: int, start: long, length: long, ids_crc32: long>>"

    def tokenize(text: bytes | None) -> tuple:
        return (cut_pieces(token_ids((text or b"").decode("utf-8", "replace"), _word_ids(tokenizer_file)), most),)

    found = map_texts(docs, tokenize, fields)
    pieces = checkpointed(found.select("doc_id", F.monotonically_increasing_id().alias("serial"), F.inline("pieces")))
    counts = np.zeros(most + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    runs, first_item = plan_sequences(counts), np.cumsum(counts) - counts

    def place(batches):
        for batch in batches:
            items = batch.column("item").to_numpy() + first_item[batch.column("length").to_numpy()]
            first, sequence, offset = runs[np.searchsorted(runs[:, 0], items, "right") - 1].T
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence + items - first), pa.array(offset)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return number_by_length(pieces).mapInArrow(
        place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
