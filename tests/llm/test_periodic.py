"""Run detection against a comparison of every word with every earlier one."""

from __future__ import annotations

import random

import pytest

from pricecast.llm.periodic import collapse_runs, find_runs, long_runs


def runs_by_comparison(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i - start >= period:
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((a, b - a, period) for (a, b), period in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_runs_match_brute_force(letters):
    rng = random.Random(letters)
    for _ in range(1500):
        words = [rng.randrange(letters) for _ in range(rng.randint(0, 45))]
        if rng.random() < 0.4:
            unit = words[: rng.randint(1, 9)]
            words[10:10] = unit * rng.randint(2, 5)
        want = runs_by_comparison(words)
        assert find_runs(words) == want
        assert long_runs(words) == [r for r in want if r[1] >= max(6, 4 * r[2])]


def test_work_stays_small_on_long_repetitive_texts():
    short, long = "a", "ab"
    while len(long) < 30_000:
        short, long = long, long + short
    assert find_runs("a" * 30_000) == [(0, 30_000, 1)]
    assert find_runs("abcaab" * 5_000)[0] == (0, 30_000, 6)
    assert len(find_runs(long)) < len(long)


def test_collapsed_texts_and_odd_rows(spark):
    # Made-up rows, with columns that are named like results.
    rows = [
        (1, "so  it it\nit it it it goes", "x"), (1, "so  it it\nit it it it goes", "x"), (2, None, "x"), (3, " \n", "x"),
        (None, "a b a b a b a b c", "x"), (4, "no no no no no", "x"), (5, "é è é è é è é è", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(collapse_runs(docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    assert [(r.doc_id, r.collapsed) for r in found] == [
        (1, "so it goes"), (1, "so it goes"), (2, ""), (3, ""), (4, "no no no no no"), (5, "é è"), (None, "a b c"),
    ]
    assert [tuple(x) for x in found[0].runs] == [(1, 6, 1)] and found[2].n_words == 0
    assert collapse_runs(docs.limit(0)).collect() == []
