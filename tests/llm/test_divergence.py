"""The source audit against plain counting with whole-number arithmetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pricecast.llm.divergence import BUCKET_TERMS, audit_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: chr(c + 32) for c in range(65, 91)}


def audit_by_counting(rows: list[tuple], min_docs: int) -> list[tuple]:
    occurrences, documents, found = defaultdict(Counter), defaultdict(Counter), []
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        occurrences[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    for lang, counts in documents.items():
        kept = [t for t, n in counts.items() if n >= min_docs]
        sources = {s: c for (of, s), c in occurrences.items() if of == lang}

        def shares(c: Counter) -> dict:
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 2) // total for t in kept}

        def far(a: int, b: int) -> int:
            return (a - b) ** 2 // (a + b)

        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(-sum(far(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-far(p[s][t], q[t]), t.encode()) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                found += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(values)]
    return sorted(found)


def made_up_rows(n: int, n_words: int) -> list[tuple]:
    rng = random.Random(n)
    words = [f"w{''.join(chr(97 + int(d)) for d in str(i))}{rng.choice(['', 'É', 'ß', 'X'])}" for i in range(n_words)]
    return [
        (" ".join(words[int(rng.paretovariate(0.4)) % n_words] + rng.choice([",", " 7", "", "-"]) for _ in range(60)), rng.choice("ab"), rng.choice("xyz"))
        for _ in range(n)
    ]


def test_matches_plain_counting(spark):
    rows = made_up_rows(400, 3 * BUCKET_TERMS)
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert sorted(tuple(r) for r in audit_sources(docs, min_docs=2).collect()) == audit_by_counting(rows, 2)


def test_odd_rows(spark):
    rows = made_up_rows(60, 40)
    rows += [(None, "a", "silent"), ("", None, None), ("12 34", None, "x"), ("one two", "rare", "x"), ("two", "rare", None)] + rows[:5]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, source string, n int, term int")
    found = sorted(tuple(r) for r in audit_sources(docs).collect())
    assert found == audit_by_counting(rows, 10)
    assert ("rare", "", "pair", "x", 0, 1) in found and ("", "", "pair", "x", 0, 1) in found
    assert audit_sources(docs.limit(0)).collect() == []
