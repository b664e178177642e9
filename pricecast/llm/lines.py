"""Remove lines that nearly repeat an earlier line, by an exact set-similarity join.

Lines are compared as sets of words. With the words of every line in one order, rarest
first, two lines can only be similar enough if they share a word near their
beginning, at places that leave enough words to share, and if their sizes are
close. Only such pairs are compared in full. No pair above the threshold is missed.

A family of many versions of one line is not compared pair by pair. Where a line
passes the filters with the first line of its family, it is compared with that one alone;
if the full comparison then fails, it is compared with all others after all.

Arrays are exploded by the ``outer`` functions here: for the others Spark adds a filter on the array's
size, which would compute costly arrays twice over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pricecast.llm.copies import ROW, identified, later_copies
from pricecast.llm.tables import written_table
from pricecast.llm.texts import WORD_BREAK, words
from pricecast.operators.joins import bounded_broadcast
from pricecast.sources.storage import checkpointed, shuffles_removed

PLACE = [*ROW, "n"]
#: What the filters need to know of a line with a word at place ``at``.
DATA = [*PLACE, "size", "parity", "at"]
#: Numbers of words: the order of magnitude of their count, then so many bits of their hash.
HASH_BITS = 56
#: Word counts are kept in one slot per 128 bytes of text, but in no fewer and no more than so many bits' worth.
MIN_SLOT_BITS, MAX_SLOT_BITS = 12, 24
BLOCK_BITS = 12


def line_words(line: Column) -> Column:
    return F.array_remove(F.split(line, WORD_BREAK), "")


def slot_of(word: Column, bits: int) -> Column:
    return F.hash(word).bitwiseAND(F.lit((1 << bits) - 1))


def word_classes(docs: DataFrame) -> tuple[bytes, int]:
    """The order of magnitude of word counts by slot, one ASCII character each, and the bits of a slot's number.

    Words of one slot are counted together, so a word of class 0 occurs once in all texts. The number of slots
    grows with the texts up to 16 million (16 MB). With more words than that the order is less exact and more lines are
    compared; which lines are found stays the same.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max((size >> 7).bit_length(), MIN_SLOT_BITS), MAX_SLOT_BITS)
    found = docs.select(F.explode_outer(F.split("text", WORD_BREAK)).alias("word")).where("word != ''")
    every = docs.sparkSession.range(1 << bits).select(F.col("id").cast("int").alias("slot"), F.lit(0).alias("one"))
    slots = found.select(slot_of(F.col("word"), bits).alias("slot"), F.lit(1).alias("one")).union(every)
    top = slots.groupBy("slot").agg(F.sum("one").alias("count"))
    letter = F.char(F.ceil(2 * F.log2(F.greatest("count", F.lit(1)))))
    block = F.shiftright("slot", BLOCK_BITS).alias("block")
    blocks = top.groupBy(block).agg(F.sort_array(F.collect_list(F.struct("slot", letter.alias("letter")))).alias("found"))
    rows = blocks.select("block", F.array_join("found.letter", "").alias("letters")).collect()
    return "".join(r.letters for r in sorted(rows)).encode("ascii"), bits


def line_tokens(line: Column, classes: bytes, bits: int) -> Column:
    """The different words of a line as numbers, rarest first."""

    def token(word: Column) -> Column:
        letter = F.substring(F.lit(classes), slot_of(word, bits) + 1, 1)
        leading = F.shiftleft(F.ascii(letter.cast("string")).cast("long"), HASH_BITS)
        return leading.bitwiseOR(F.shiftrightunsigned(F.xxhash64(word), 64 - HASH_BITS))

    return F.sort_array(F.array_distinct(F.transform(line_words(line), token)))


def parity(tokens: Column) -> Column:
    """64 bits that tell odd from even numbers of tokens; two sets differ in at least as many tokens as bits."""
    one = F.lit(1).cast("long")
    return F.aggregate(tokens, F.lit(0).cast("long"), lambda bits, token: bits.bitwiseXOR(F.call_function("shiftleft", one, token.bitwiseAND(F.lit(63)).cast("int"))))


def needed_overlap(a: Column, b: Column, threshold: float) -> Column:
    """Fewest common tokens with which sets of sizes ``a`` and ``b`` reach the threshold."""
    return F.ceil(F.lit(threshold / (1 + threshold)) * (a + b) - F.lit(1e-9))


def passes(x: str, y: str, threshold: float) -> Column:
    """Whether two lines with a common word may be similar, by their sizes, the word's places and the parities.

    Never null, so that Spark derives no filter from it for one side of a join alone, and both sides share one shuffle.
    """
    size, at, bits = ([F.col(f"{side}.{c}") for side in (x, y)] for c in ("size", "at", "parity"))
    needed = needed_overlap(*size, threshold)
    differing = F.bit_count(bits[0].bitwiseXOR(bits[1]))
    found = (F.least(size[0] - at[0], size[1] - at[1]) >= needed) & (differing <= size[0] + size[1] - 2 * needed)
    return F.coalesce(found, F.lit(False))


def prefix_size(size: Column, threshold: float) -> Column:
    """How many of its rarest words a line must be looked up by."""
    return (size - F.ceil(F.lit(threshold) * size - F.lit(1e-9)) + 1).cast("int")


def hashed_lines(docs: DataFrame, threshold: float, min_words: int) -> DataFrame:
    """Every line of at least ``min_words`` words: id, version, n from 0, and its set of words.

    The set has two hashes s1 and s2, its ``size``, its ``parity`` and in ``start`` its rarest words, one more than are looked up.
    Words that occur once in all texts are null there, since no other line has them.
    """
    classes, bits = word_classes(docs)
    lines = docs.select(*ROW, F.posexplode_outer(F.split("text", "\n")).alias("n", "line"))
    lines = lines.where(F.col("line").rlike(rf"(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+){{{min_words}}}"))
    lines = lines.select(*PLACE, line_tokens(F.col("line"), classes, bits).alias("tokens"))
    size = F.size("tokens")
    start = F.slice("tokens", F.lit(1), prefix_size(size, threshold) + 1)
    shared = F.transform(start, lambda token: F.when(token >= 1 << HASH_BITS, token.bitwiseAND(F.lit((1 << 31) - 1)).cast("int")))
    hashes = F.xxhash64("tokens").alias("s1"), F.xxhash64(F.lit(1), "tokens").alias("s2")
    return lines.select(*PLACE, *hashes, size.alias("size"), parity(F.col("tokens")).alias("parity"), shared.alias("start"))


def postings(sets: DataFrame, threshold: float) -> DataFrame:
    """One row per set and word it is looked up by: token, the next one, and the place and data of the set's first line."""
    rows = sets.select("first.*", "size", "parity", "start", F.posexplode_outer("start").alias("at", "token"))
    rows = rows.where(F.col("token").isNotNull() & (F.col("at") < prefix_size(F.col("size"), threshold)))
    return rows.select("token", F.coalesce(F.get("start", F.col("at") + 1), F.lit(-1)).alias("next"), *DATA)


def place_of(side: str) -> Column:
    return F.struct(*(F.col(f"{side}.{c}").alias(c) for c in PLACE))


def earlier_lines(own: DataFrame, posts: DataFrame, threshold: float, how: str = "left") -> DataFrame:
    """Pairs of a line x and an earlier line y that pass the filters, or the ``lead`` of x alone if x is ``led``."""
    y = posts.alias("y")
    known = (F.col("own_next") == F.col("y.next")) & (place_of("y") == F.col("lead"))
    earlier = (place_of("y") < place_of("x")) & ~known
    met = (F.col("own_token") == F.col("y.token")) & ~F.col("led") & passes("x", "y", threshold) & earlier
    other = F.when(F.col("led"), F.col("lead")).when(F.col("y.token").isNotNull(), place_of("y"))
    pairs = own.join(y, met, how).select(place_of("x").alias("x"), other.alias("y"), "led")
    return pairs.where("y is not null").distinct()


def candidate_pairs(posts: DataFrame, threshold: float) -> DataFrame:
    """Lines x with earlier lines y to compare them with.

    That is the first line of x's family, those with the same two words in a row, if it passes the filters
    (``led``), and else every earlier line that does.
    """
    posts = posts.repartition("token")
    family = W.partitionBy("token", "next").orderBy(*PLACE)
    own = posts.select(F.struct(*DATA).alias("x"), F.first(F.struct(*DATA)).over(family).alias("lead"), "token", "next")
    led = (place_of("lead") != place_of("x")) & passes("x", "lead", threshold)
    own = own.select("x", place_of("lead").alias("lead"), led.alias("led"), F.col("token").alias("own_token"), F.col("next").alias("own_next"))
    return earlier_lines(own, posts, threshold)


def all_candidates(some: DataFrame, posts: DataFrame, threshold: float) -> DataFrame:
    """For ``some`` lines (x) every earlier line that passes the filters."""
    own = posts.join(bounded_broadcast(some), F.struct(*PLACE) == F.col("x"))
    own = own.select(F.struct(*DATA).alias("x"), F.lit(False).alias("led"), F.col("x").alias("lead"), F.col("token").alias("own_token"), F.col("next").alias("own_next"))
    return earlier_lines(bounded_broadcast(checkpointed(own)), posts, threshold, "inner")


def similar_pairs(pairs: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose sets of words reach the threshold, compared in full."""
    wanted = pairs.select("x.*").union(pairs.select("y.*")).groupBy(*ROW).agg(F.collect_set("n").alias("ns"))
    found = docs.join(bounded_broadcast(checkpointed(wanted)), ROW).select(*ROW, F.split("text", "\n").alias("lines"), F.explode("ns").alias("n"))
    tokens = F.array_distinct(F.transform(line_words(F.get("lines", F.col("n"))), lambda word: F.xxhash64(word)))
    found = checkpointed(found.select(F.struct(*PLACE).alias("place"), tokens.alias("tokens")))
    xs, ys = (found.select(F.col("place").alias(side), F.col("tokens").alias(f"{side}_tokens")) for side in "xy")
    common = F.size(F.array_intersect("x_tokens", "y_tokens"))
    enough = common >= needed_overlap(F.size("x_tokens"), F.size("y_tokens"), threshold)
    return pairs.join(xs, "x").join(ys, "y").where(enough).select("x", "y")


def near_repeats(sets: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Pairs of a set's first line x and the first line y of a similar set, at least one for every x that has any."""
    posts = postings(sets, threshold)
    pairs = checkpointed(candidate_pairs(posts, threshold))
    similar = checkpointed(similar_pairs(pairs.select("x", "y").distinct(), docs, threshold))
    missed = checkpointed(pairs.where("led").select("x").distinct().join(similar, "x", "left_anti"))
    if missed.isEmpty():
        return similar
    more = checkpointed(all_candidates(missed, posts, threshold).select("x", "y"))
    return similar.union(checkpointed(similar_pairs(more, docs, threshold)))


def repeated_lines(docs: DataFrame, threshold: float = 0.8, min_words: int = 1) -> DataFrame:
    """Places (id, version, n) of all lines to remove, each with an earlier line it repeats (``first``).

    Lines with the same set of words are joined with the first of them; only these firsts are searched for similar ones.
    """
    keys = ["s1", "s2"]
    with written_table(hashed_lines(docs, threshold, min_words), "lines") as lines:
        data = [F.first(c).alias(c) for c in ("size", "parity", "start")]
        firsts = lines.groupBy(*keys).agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("copies"), *data)
        with written_table(firsts, "line-sets") as sets:
            copies = checkpointed(later_copies(lines.select(*PLACE, *keys), keys, PLACE, sets))
            similar = near_repeats(sets, docs, threshold)
    nearly = similar.groupBy("x").agg(F.min("y").alias("first")).select("x.*", "first")
    return copies.select(*PLACE, "first").union(nearly)


def dedup_lines(docs: DataFrame, threshold: float = 0.8, min_words: int = 1, keep: Sequence[str] = ("doc_id", "text")) -> DataFrame:
    """Documents without the lines that repeat or nearly repeat an earlier line.

    ``docs`` has doc_id (a whole number) and text. A line goes if the words of
    some earlier line, in a document with a smaller doc_id or further up, have a Jaccard
    similarity of ``threshold`` or more with its own. Lines of fewer than ``min_words`` words stay;
    by default those without any. One row per input row: the columns ``keep``, with ``text`` without those lines; ``removed``,
    their numbers from 0; and ``emptied``, whether no word is left because of that. Rows equal
    in doc_id and text are one document and keep the same lines; null texts stay null; null doc_ids come first.
    Kept columns called removed or emptied are replaced.
    """
    keep = [c for c in keep if c not in ("removed", "emptied")]
    others = [docs[c].alias(f"kept{i}") for i, c in enumerate(keep) if c != "text"]
    with shuffles_removed(docs.sparkSession):
        gone = repeated_lines(identified(docs), threshold, min_words).groupBy(*ROW).agg(F.sort_array(F.collect_set("n")).alias("gone"))
        gone = bounded_broadcast(checkpointed(gone))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("gone", i))
    worded = F.exists(kept, lambda line: F.size(words(line)) > 0)
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return identified(docs, *others).join(gone, ROW, "left").select(
        *[(text if c == "text" else F.col(f"kept{i}")).alias(c) for i, c in enumerate(keep)],
        F.coalesce("gone", F.array().cast("array<int>")).alias("removed"),
        (F.col("gone").isNotNull() & ~worded).alias("emptied"),
    )
