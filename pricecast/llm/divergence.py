"""How the vocabulary of each source differs from that of the other sources of its language.

Terms get numbers, in buckets of about a thousand. In each bucket and for every source, all terms that occur
equally often there form a set of bits. Two sets of two sources have in common as many terms as their AND has bits, and
all these terms differ alike, so one value is computed for them together. Terms that one of the sources lacks need no set:
what all terms would add if both lacked them is known, and is corrected for those that occur.

Values are whole numbers in billionths, computed without rounding errors.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pricecast.operators.joins import bounded_broadcast
from pricecast.sources.storage import checkpointed

SCALE = 1_000_000_000
BUCKET_TERMS = 1024
#: A task hands on its counts when it holds so many, which bounds its memory.
HELD_COUNTS = 500_000
#: Makes A-Z lower-case, and white space of all other ASCII characters but a-z.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences of terms and documents with them, counted within tasks: lang, source, term, n, n_docs."""

    def count(batches):
        held: dict[tuple, tuple[Counter, Counter]] = {}

        def rows():
            for (lang, source), (occurrences, documents) in held.items():
                size = len(occurrences)
                columns = [[lang] * size, [source] * size, list(occurrences), list(occurrences.values())]
                yield pa.RecordBatch.from_pydict(
                    dict(zip(("lang", "source", "term", "n", "n_docs"), [*columns, [documents[t] for t in occurrences]]))
                )
            held.clear()

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                terms = (text or b"").translate(LETTERS).split()
                if terms:
                    occurrences, documents = held.setdefault((lang, source), (Counter(), Counter()))
                    occurrences.update(terms)
                    documents.update(set(terms))
            if sum(len(occurrences) for occurrences, _ in held.values()) > HELD_COUNTS:
                yield from rows()
        yield from rows()

    texts = docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "lang string, source string, term binary, n long, n_docs long")


def share(n: Column, total: Column, n_terms: Column) -> Column:
    """The smoothed share of a term with ``n`` of ``total`` occurrences, in billionths, from 1."""
    numerator = (n.cast("decimal(20,0)") + 2) * F.lit(SCALE).cast("decimal(10,0)")
    whole = F.greatest(total.cast("decimal(20,0)") + 2 * n_terms.cast("decimal(20,0)"), F.lit(1).cast("decimal(20,0)"))
    return 1 + F.call_function("div", numerator, whole)


def distance(p: Column, q: Column) -> Column:
    """The squared difference of two shares over their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def common_terms(table: pa.Table) -> pa.Table:
    """For each two sources of one bucket, what the terms that both have add to their distance.

    The value of a term is that beyond the values it would have if either or both sources lacked it.
    """
    sources = table.column("source").to_pylist()
    names = sorted(set(sources))
    number = {name: i for i, name in enumerate(names)}
    own = np.array([number[s] for s in sources])
    place, n, p, p0 = (table.column(c).to_numpy() for c in ("place", "n", "p", "p_absent"))
    _, first, of = np.unique(np.stack([own, n]), axis=1, return_index=True, return_inverse=True)
    bits = np.zeros((len(first), place.max() // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (of.ravel(), place // 64), np.uint64(1) << (place % 64).astype(np.uint64))
    owner, p, p0 = own[first], p[first], p0[first]

    def far(a, b):
        return (a - b) ** 2 // (a + b)

    found = []
    for i in range(len(names) - 1):
        left, right = np.flatnonzero(owner == i), np.flatnonzero(owner > i)
        cells = np.zeros((len(left), len(right)), np.int64)
        for word in range(bits.shape[1]):
            cells += np.bitwise_count(bits[left, word][:, None] & bits[right, word][None, :])
        x, y = np.nonzero(cells)
        a, b = left[x], right[y]
        values = cells[x, y] * (far(p[a], p[b]) - far(p[a], p0[b]) - far(p0[a], p[b]) + far(p0[a], p0[b]))
        sums = np.zeros(len(names), np.int64)
        np.add.at(sums, owner[b], values)
        found += [(names[i], names[j], int(sums[j])) for j in range(i + 1, len(names))]
    lang = table.column("lang")[0].as_py()
    a, b, value = zip(*found) if found else ((), (), ())
    return pa.table({
        "lang": pa.array([lang] * len(found), pa.string()), "a": pa.array(a, pa.string()),
        "b": pa.array(b, pa.string()), "value": pa.array(value, pa.int64()),
    })


def source_distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """The distance of every two sources of a language, both ways round: lang, source, item, value.

    ``kept`` has one row per source and term that occurs there, ``groups`` one per source.
    """
    bucket = F.pmod(F.xxhash64("term"), F.ceil(F.col("n_terms") / BUCKET_TERMS))
    numbered = kept.select(
        "lang", "source", "n", "p", "p_absent", bucket.alias("bucket"),
        (F.dense_rank().over(W.partitionBy("lang", bucket).orderBy("term")) - 1).cast("long").alias("place"),
    )
    common = numbered.groupBy("lang", "bucket").applyInArrow(common_terms, "lang string, a string, b string, value long")
    common = common.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))

    equal = kept.groupBy("lang", "source", "p", "p_absent").count()
    others = bounded_broadcast(groups.select("lang", F.col("source").alias("item"), F.col("p_absent").alias("q")))
    beyond = distance(F.col("p"), F.col("q")) - distance(F.col("p_absent"), F.col("q"))
    single = equal.join(others, "lang").where("source != item").groupBy("lang", "source", "item").agg(F.sum(F.col("count") * beyond).alias("value"))
    absent = groups.join(others, "lang").where("source != item").select(
        "lang", "source", "item", (F.col("n_terms") * distance(F.col("p_absent"), F.col("q"))).alias("value")
    )
    parts = [
        absent, single, single.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"),
        common.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value"),
        common.select("lang", F.col("b").alias("source"), F.col("a").alias("item"), "value"),
    ]
    both = parts[0]
    for part in parts[1:]:
        both = both.union(part)
    return both.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare the sources of each language in ``docs`` (text, lang, source) by the terms they use.

    Terms are runs of letters, A-Z in lower case; any character beyond ASCII counts as a letter. A language keeps those in at least
    ``min_docs`` of its documents. The result has lang, source, part, item, value and rank, the largest value first:

    * part ``pair``: every other source of the language and its distance, summed over all kept terms;
    * part ``term``: the ``top_terms`` terms that set the source apart from its whole language by being more frequent.

    Nulls count as empty texts and names. Repeated rows count each. A source without kept terms is compared too; if its
    language keeps none, its distances are 0. Other columns are not read, and an empty table gives an empty result.
    """
    docs = docs.select("text", *(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")))
    term = W.partitionBy("lang", "term")
    # Dealt by language and term alone, the counts of a term and of its sources need no further shuffle.
    counts = count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    counts = counts.withColumn("lang_docs", F.sum("n_docs").over(term)).withColumn("lang_n", F.sum("n").over(term))
    kept = checkpointed(counts.where(F.col("lang_docs") >= min_docs).select("lang", F.col("term").cast("string").alias("term"), "source", "n", "lang_n"))

    langs = kept.groupBy("lang").agg(F.countDistinct("term").alias("n_terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0)
    groups = checkpointed(groups.withColumn("p_absent", share(F.lit(0), F.col("total"), F.col("n_terms"))))
    kept = kept.join(bounded_broadcast(groups), ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("n_terms")))

    q = share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))
    terms = kept.withColumn("q", q).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value")
    )
    pairs = source_distances(kept, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(W.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms))
