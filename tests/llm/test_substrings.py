"""Removal of repeated strings against counting every string."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from pricecast.llm import substrings
from pricecast.llm.substrings import cut_repeated_strings
from pricecast.llm.suffixes import SuffixArray, covered_spans, maximal_repeats


def spans_by_counting(texts: list[bytes], copies: list[int], length: int) -> list[tuple[int, int, int]]:
    counts: Counter = Counter()
    for text, n in zip(texts, copies):
        for i in range(len(text) - length + 1):
            counts[text[i : i + length]] += n
    found: list[tuple[int, int, int]] = []
    for number, text in enumerate(texts):
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                if found and found[-1][0] == number and i <= found[-1][2]:
                    found[-1] = (number, found[-1][1], i + length)
                else:
                    found.append((number, i, i + length))
    return found


def made_up_texts(rng: random.Random) -> list[bytes]:
    letters = rng.choice([1, 2, 3, 25])
    texts = [bytes(rng.randrange(letters) for _ in range(rng.randint(0, 60))) for _ in range(rng.randint(1, 5))]
    if rng.random() < 0.6:
        passage = bytes(rng.randrange(30) for _ in range(rng.randint(8, 40)))
        texts = [t[: len(t) // 2] + passage + t[len(t) // 2 :] for t in texts]
    return texts


def repeats_by_listing(texts: list[bytes], length: int) -> set:
    places = defaultdict(set)
    for number, text in enumerate(texts):
        for i in range(len(text)):
            for j in range(i + length, len(text) + 1):
                places[text[i:j]].add((number, i))
    found = set()
    for string, at in places.items():
        before = {texts[n][i - 1 : i] if i else n for n, i in at}
        after = {texts[n][i + len(string) : i + len(string) + 1] or n for n, i in at}
        if len(at) > 1 and len(before) > 1 and len(after) > 1:
            found.add((len(string), frozenset(at)))
    return found


@pytest.mark.parametrize("seed", range(4))
def test_covered_spans_match_counting(seed):
    rng = random.Random(seed)
    for _ in range(400):
        texts, length = made_up_texts(rng), rng.randint(8, 24)
        copies = [rng.choice([1, 1, 1, 2]) for _ in texts]
        assert covered_spans(texts, copies, length) == spans_by_counting(texts, copies, length)


def test_maximal_repeats_have_all_their_occurrences():
    rng = random.Random(9)
    for _ in range(150):
        texts, length = made_up_texts(rng), rng.randint(8, 20)
        if any(texts):
            array = SuffixArray(texts)
            of = lambda place: int(np.searchsorted(array.starts, place, "right")) - 1
            found = [(n, frozenset((of(p), int(p - array.starts[of(p)])) for p in at)) for n, at in maximal_repeats(array, length)]
            assert len(found) == len(set(found)) and set(found) == repeats_by_listing(texts, length)


@pytest.mark.parametrize("most_pieces", [1, 1000])
def test_repeats_across_documents(spark, monkeypatch, most_pieces):
    """Made-up documents that share passages; with few pieces allowed, most strings are compared one by one."""
    monkeypatch.setattr(substrings, "ANCHOR_PIECES", most_pieces)
    rng = random.Random(2)
    prose = lambda n: "".join(rng.choices("abcdé fg", k=n))
    shared = [prose(n) for n in (90, 150, 700)]
    texts = [prose(rng.randint(0, 300)) + rng.choice(shared) + prose(rng.randint(0, 300)) for _ in range(60)]
    texts += [shared[2], shared[2], prose(20) * 30, "", "x" * 99, "x" * 100, None, prose(5000)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    found = {r.doc_id: r for r in cut_repeated_strings(docs, length=100).collect()}
    raw = [(t or "").encode() for t in texts]
    want = defaultdict(list)
    for number, start, end in spans_by_counting(raw, [1] * len(raw), 100):
        want[number].append((start, end))
    assert {i: [tuple(s) for s in r.removed] for i, r in found.items()} == {i: want[i] for i in range(len(raw))}
    for i, text in enumerate(raw):
        gone = {j for a, b in want[i] for j in range(a, b)}
        assert found[i].n_bytes == len(text) and found[i].kept == bytes(b for j, b in enumerate(text) if j not in gone)


def test_repeated_rows_and_empty_tables(spark):
    text = "".join(random.Random(1).choices("abcdef ", k=600))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text[:450]), (2, text[::-1])], "doc_id long, text string")
    found = sorted((r.doc_id or 0, len(r.kept)) for r in cut_repeated_strings(docs).collect())
    assert found == [(0, 0), (1, 0), (1, 0), (2, 600)]
    assert cut_repeated_strings(docs.limit(0)).collect() == []
