"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

The 64 bits of a fingerprint fall into blocks, and every table blanks out as
many blocks as there may be differing bits. Whatever bits two linked
fingerprints differ in, some table blanks out all of them, so the pair meets
there: no link is missed. A bucket holds distinct fingerprints that differ in
the blanked bits alone, which bounds its size whatever the number of copies.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pricecast.llm.graph import connected_components
from pricecast.llm.texts import map_texts
from pricecast.sources.storage import checkpointed

BITS, SEED, CHUNK = 64, 42, 1 << 16


def simhash(text: bytes | None, shingle_words: int = 3) -> int:
    """The fingerprint as a signed 64-bit number: bit by bit the majority among the shingles' hashes.

    Words are split at ASCII white space and A-Z are lower-cased; a text with fewer
    words than a shingle is one shingle, and one without words has fingerprint 0.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    runs = zip(*(found[i:] for i in range(shingle_words))) if len(found) >= shingle_words else [found]
    hashes = np.array([xxh64_intdigest(b" ".join(run), SEED) for run in runs], dtype=">u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), CHUNK):
        part = hashes[at : at + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def covering_masks(max_distance: int, n_blocks: int) -> list[int]:
    """For every choice of ``max_distance`` blocks, the bits outside them, as signed 64-bit numbers."""
    edges = [BITS * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    full = (1 << BITS) - 1
    masks = [full ^ sum(chosen) for chosen in combinations(blocks, max_distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def bucket_links(values: np.ndarray, max_distance: int) -> np.ndarray:
    """For each sorted distinct fingerprint of a bucket, the first one it hangs together with."""
    if len(values) <= 256:
        near = np.bitwise_count(values[:, None] ^ values[None, :]) <= max_distance
        left, right = np.nonzero(np.triu(near, 1))
    else:
        free = [np.uint64(1 << b) for b in range(BITS) if len(np.unique(values >> np.uint64(b) & np.uint64(1))) > 1]
        pairs = []
        for size in range(1, max_distance + 1):
            for flipped in combinations(free, size):
                other = values ^ np.bitwise_or.reduce(flipped)
                at = np.minimum(np.searchsorted(values, other), len(values) - 1)
                hit = np.nonzero((values[at] == other) & (other > values))[0]
                pairs.append(np.stack([hit, at[hit]]))
        left, right = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), np.int64)
    first = np.arange(len(values))
    while True:
        low = np.minimum(first[left], first[right])
        after = first.copy()
        np.minimum.at(after, left, low)
        np.minimum.at(after, right, low)
        np.minimum.at(after, first, after)
        after = after[after]
        if np.array_equal(after, first):
            return values[first]
        first = after


def fingerprint_links(prints: DataFrame, max_distance: int = 2, n_blocks: int = 6) -> DataFrame:
    """Links (a, b) that join exactly the fingerprints reachable over ``max_distance`` differing bits or fewer.

    ``prints`` has distinct non-null ``bits``. There are at most as many links
    as fingerprints and tables, never all pairs of a group.
    """
    tables = [
        F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("key"))
        for i, m in enumerate(covering_masks(max_distance, n_blocks))
    ]
    buckets = (
        prints.select("bits", F.explode(F.array(*tables)).alias("t"))
        .groupBy("t.mask", "t.key")
        .agg(F.collect_list("bits").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def link(batches):
        for batch in batches:
            pairs = [np.zeros((2, 0), np.uint64)]
            for members in batch.column(0):
                own = np.sort(members.values.to_numpy().view(np.uint64))
                first = bucket_links(own, max_distance)
                pairs.append(np.stack([own, first])[:, first != own])
            a, b = np.concatenate(pairs, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return buckets.mapInArrow(link, "a long, b long").distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) whose fingerprints hang together.

    One row per input row, repeated rows included: ``doc_id``, ``fingerprint``
    (16 hexadecimal digits) and ``component_id``, the smallest doc_id that can be
    reached over fingerprints with ``max_distance`` differing bits or fewer.
    Null and blank texts have fingerprint zero. A null doc_id is passed on and
    names no group. Other columns are not read.
    """
    hashed = checkpointed(map_texts(docs, lambda text: (simhash(text, shingle_words),), "bits long"))
    prints = hashed.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(prints.select("bits"), max_distance))
    named = (
        prints.join(groups.withColumnRenamed("node", "bits"), "bits", "left")
        .select("bits", "first_id", F.coalesce("component", "bits").alias("component"))
    )
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = named.join(lowest, "component").select("bits", "component_id")
    return hashed.join(ids, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
