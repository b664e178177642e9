"""Document fingerprints by one-permutation MinHash.

Each shingle is hashed once. The top bits of the hash choose a bin, and a bin
keeps its smallest hash. Bins that stay empty borrow from a full one: each has a
fixed random order in which it asks the others, so equal sets of full bins lead
to equal choices. Four low-order bits of every bin are stored, as one
hexadecimal digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricecast.llm.texts import words

BIN_BITS = 8
BINS = 1 << BIN_BITS
SHIFT = 64 - BIN_BITS
#: Low-order bits kept of each bin, and how often two unlike bins agree by chance.
DIGIT_BITS = 4
CHANCE = 1 / (1 << DIGIT_BITS)
#: Bins asked one by one before all full bins are ranked.
FIRST_ASKED = 6


def shingle_hashes(found: Column, shingle_words: int = 5) -> Column:
    """One hash per run of ``shingle_words`` words; a shorter text is one run."""
    hashed = F.transform(found, lambda w: F.xxhash64(w))
    starts = F.sequence(F.lit(0), F.greatest(F.size(found) - shingle_words, F.lit(0)))

    def run(hashes: Column) -> Column:
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(shingle_words))))

    return _let(hashed, run)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _asked(i: Column, attempt: int) -> Column:
    """The bin that bin ``i`` asks at an attempt."""
    return F.xxhash64(i, F.lit(attempt)).bitwiseAND(F.lit(BINS - 1)).cast("int")


def _fill_empty(smallest: Column) -> Column:
    """Give each empty bin (null) the value of the first full bin in its own random order.

    The value is hashed with the bin's number, so that bins which borrow the same one don't agree by chance all at once.
    """

    def borrow(i: Column) -> Column:
        full = F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda j: F.get(smallest, j).isNotNull())
        first = F.array_min(F.transform(full, lambda j: F.struct(F.xxhash64(i, j).alias("rank"), j.alias("bin"))))
        return F.get(smallest, first["bin"])

    return F.transform(
        smallest,
        lambda own, i: F.coalesce(
            own, F.xxhash64(F.coalesce(*(F.get(smallest, _asked(i, t)) for t in range(FIRST_ASKED)), borrow(i)), i)
        ),
    )


def minhash_fingerprint(text: Column, shingle_words: int = 5) -> Column:
    """The fingerprint of a whole text: 256 hexadecimal digits, or '' if it has no word.

    Equal texts have equal fingerprints; a null text counts as empty.
    """
    # One guard per bin, larger than any hash in it: what stands first in a bin after
    # sorting is its smallest hash, or the guard if the bin is empty.
    guard_bits = F.lit((1 << SHIFT) - 1)
    tops = F.sequence(F.lit(-(BINS // 2)), F.lit(BINS // 2 - 1))
    guards = F.transform(tops, lambda top: F.shiftleft(top.cast("long"), SHIFT).bitwiseOR(guard_bits))

    def smallest(ordered: Column) -> Column:
        firsts = F.filter(
            ordered, lambda h, i: (i == 0) | (F.shiftright(h, SHIFT) != F.shiftright(F.get(ordered, i - 1), SHIFT))
        )
        return F.transform(firsts, lambda h: F.when(h.bitwiseAND(guard_bits) != guard_bits, h))

    def pack(found: Column) -> Column:
        ordered = F.sort_array(F.concat(shingle_hashes(found, shingle_words), guards))
        bins = _let(_let(ordered, smallest), _fill_empty)
        digits = F.transform(bins, lambda h: F.hex(h.bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))))
        return F.when(F.size(found) > 0, F.lower(F.array_join(digits, ""))).otherwise(F.lit(""))

    return _let(words(text), pack)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two fingerprints have in common, from 0 to 1.

    The share of equal digits, less what chance alone makes equal. Two texts
    without words are alike (1); one with and one without words are not (0).
    Null if a fingerprint is null.
    """
    equal = F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y), lambda same: same))
    estimate = F.greatest(F.lit(0.0), (equal / F.lit(float(BINS)) - CHANCE) / (1 - CHANCE))
    return F.when(a == b, F.lit(1.0)).when((a == "") | (b == ""), F.lit(0.0)).otherwise(estimate)
