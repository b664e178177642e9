"""Find stretches of text that repeat one group of words over and over.

The words of a text are read one by one. Every completed block of 1, 2, 4, ... words
gets a name by its content, so that the latest words are recognised as a copy of an
earlier block without comparing them. A block near enough catches: from then on each
new word is compared with the one a period earlier, for as long as they agree.
As soon as the copy is as long as the period there is a square (a group of words
twice in a row), and the squares of one catch merge into a run.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from pricecast.llm.texts import map_texts

MAX_PARTINGS = 40


@dataclass
class Blocks:
    """The completed blocks of one size, which begin at multiples of it."""

    size: int
    names: dict = field(default_factory=dict)  # content: the names of both halves, or the word itself
    latest: dict = field(default_factory=dict)  # name: where the last such block begins
    earlier: dict = field(default_factory=dict)  # beginning: that of the block of the same name before it
    own: dict = field(default_factory=dict)  # beginning: name
    copies: dict = field(default_factory=dict)  # last word of a copy of a block, at any place: name

    def complete(self, start: int, content) -> None:
        name = self.own[start] = self.names.setdefault(content, len(self.names))
        if name in self.latest:
            self.earlier[start] = self.latest[name]
        self.latest[name] = start


def find_runs(words: Sequence) -> list[tuple[int, int, int]]:
    """Every run of ``words`` as (start, length, period), by start and period.

    A run is at least two periods long and as long as it can be; its period is the smallest it has.
    The work grows with the number of words times its logarithm at most.
    """
    levels, caught, runs = [Blocks(1)], {}, {}

    def close(period: int, end: int) -> None:
        start = caught.pop(period)
        if end - start >= 2 * period:
            runs[start, end] = min(period, runs.get((start, end), period))

    def catch(blocks: Blocks, name: int, n: int) -> None:
        """Take up every period for which blocks of this size are in charge and that the last words show."""
        size, reach = blocks.size, n + 3 - 5 * blocks.size
        for period, begin in caught.items():
            if period <= size and begin <= reach:
                return  # All that this size could find are multiples of a period in hand.
        start = blocks.latest[name]
        while start is not None and (period := n + 1 - size - start) <= 4 * size - 2:
            if period >= 2 * size - 1 and not any(p == period or period % p == 0 and b <= start for p, b in caught.items()):
                begin = start
                while begin and words[begin - 1] == words[begin - 1 + period]:
                    begin -= 1
                caught[period] = begin
            start = blocks.earlier.get(start)

    for n, word in enumerate(words):
        for period in [p for p in caught if words[n - p] != word]:
            close(period, n)
        content = word
        for blocks in levels:
            name = blocks.names.get(content)
            if name is None:
                break
            blocks.copies[n] = name
            catch(blocks, name, n)
            before = blocks.copies.get(n - blocks.size)
            if before is None:
                break
            content = before, name
        levels[0].complete(n, word)
        for level in range(1, ((n + 1) & -(n + 1)).bit_length()):
            if level == len(levels):
                levels.append(Blocks(1 << level))
            half, start = levels[level - 1], n + 1 - (1 << level)
            levels[level].complete(start, (half.own[start], half.own[start + half.size]))
    for period in list(caught):
        close(period, len(words))
    return sorted((start, end - start, period) for (start, end), period in runs.items())


def frequent_stretches(words: Sequence, times: int, shortest: int) -> Iterator[tuple[int, Sequence]]:
    """Stretches that hold all runs of at least ``times`` periods and ``shortest`` words, with where they begin.

    A run has each of its words ``times`` times, so a word that a stretch has less often parts it.
    Parts are parted again, up to ``MAX_PARTINGS`` times, which bounds the work.
    """
    open_stretches = [(0, words, 0)]
    while open_stretches:
        at, stretch, partings = open_stretches.pop()
        rare = {word for word, count in Counter(stretch).items() if count < times}
        if not rare or partings == MAX_PARTINGS:
            yield at, stretch
            continue
        cuts = [-1, *(i for i, word in enumerate(stretch) if word in rare), len(stretch)]
        open_stretches += [(at + a + 1, stretch[a + 1 : b], partings + 1) for a, b in zip(cuts, cuts[1:]) if b - a > shortest]


def long_runs(words: Sequence, min_periods: int = 4, min_words: int = 6) -> list[tuple[int, int, int]]:
    """The runs of at least ``min_periods`` (two or more) periods and ``min_words`` words, as ``find_runs`` gives them."""
    found = [
        (at + start, length, period)
        for at, stretch in frequent_stretches(words, min_periods, min_words)
        for start, length, period in find_runs(stretch)
        if length >= max(min_words, min_periods * period)
    ]
    return sorted(found)


FIELDS = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def collapse_runs(docs: DataFrame, min_periods: int = 4, min_words: int = 6) -> DataFrame:
    """Find the runs of every whole text of ``docs`` (doc_id, text), and keep one period of each.

    One row per input row, repeated rows included: ``doc_id``; ``n_words``, the words between ASCII
    white space; ``runs`` of at least ``min_periods`` periods and ``min_words`` words, by start and period, with
    words numbered from 0; and ``collapsed``, the words that no run holds beyond its first period, joined by single spaces.
    Null and blank texts have no words and collapse to an empty one. A null doc_id is passed on. Columns other than
    these two are not read, and an empty table gives an empty result.
    """

    def judge(text: bytes | None) -> tuple:
        words = (text or b"").split()
        runs = long_runs(words, min_periods, min_words)
        kept, end = [], 0
        for start, stop in sorted((start + period, start + length) for start, length, period in runs):
            kept += words[end:start]
            end = max(end, stop)
        kept += words[end:]
        found = [{"start": start, "length": length, "period": period} for start, length, period in runs]
        return len(words), found, b" ".join(kept).decode("utf-8", "replace")

    return map_texts(docs, judge, FIELDS)
