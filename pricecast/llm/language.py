"""Language identification by cross-parsing entropy.

A text is cut from left to right into the longest phrases that occur in a
reference text of a language. The better the language fits, the longer the
phrases and the fewer of them. Phrase count times the bits that name a place in
the reference estimates the text's length under that language; the shortest wins.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pricecast.llm.texts import map_text_batches
from pricecast.operators.joins import bounded_broadcast

UNDETERMINED = "und"
#: Texts are parsed in blocks of so many characters, many blocks side by side.
BLOCK, SIDE_BY_SIDE = 512, 8192
PAD, GAP, OTHER = 0, 1, 2


def reference_texts(labelled: DataFrame, rows: int = 48, excerpt: int = 1500) -> dict[str, str]:
    """A bounded sample to learn from: per language up to ``rows`` different texts, ``excerpt`` characters of each.

    The rows are those with the smallest hash of their text, so the choice is random but
    repeatable. ``labelled`` has text and lang; rows without either are not used.
    """
    texts = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("pick"))
    place = F.row_number().over(W.partitionBy("lang").orderBy("pick"))
    picked = texts.select("lang", "pick").distinct().withColumn("place", place).where(F.col("place") <= rows)
    chosen = texts.join(bounded_broadcast(picked.select("lang", "pick")), ["lang", "pick"])
    found: dict[str, dict[int, str]] = {}
    for lang, pick, text in chosen.select("lang", "pick", F.substring("text", 1, excerpt)).distinct().collect():
        found.setdefault(lang, {})[pick] = text
    return {lang: " ".join(own[k] for k in sorted(own)) for lang, own in sorted(found.items())}


def letter_codes(references: tuple[str, ...], most: int = 250) -> np.ndarray:
    """Codes by code point: one per letter of the references, one for all other letters, one for the rest."""
    codes = np.full(0x110000, GAP, np.uint8)
    codes[[i for i in range(0x30000) if chr(i).isalpha()]] = OTHER
    letters = Counter(c for text in references for c in text.lower() if c.isalpha())
    for code, (letter, _) in enumerate(letters.most_common(most), OTHER + 1):
        codes[ord(letter)] = code
    return codes


def encode(text: str, codes: np.ndarray) -> np.ndarray:
    return codes[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]


def suffix_automaton(text: list[int], width: int) -> np.ndarray:
    """All substrings of ``text`` as a table: where each state goes on each code.

    Entries are row offsets. Where a state has no way on, the entry is the
    complement of where a new phrase that begins with this code stands.
    """
    # State 0 is never gone to, so 0 stands for no way on until all states are known.
    fresh = array("i", bytes(4 * width))
    ways, link, length = array("i", fresh), array("i", [-1]), array("i", [0])
    last = 0
    for c in text:
        new = len(link)
        ways.extend(fresh)
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and not ways[at * width + c]:
            ways[at * width + c] = new
            at = link[at]
        if at >= 0:
            to = ways[at * width + c]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                twin = len(link)
                ways.extend(ways[to * width : (to + 1) * width])
                link.append(link[to])
                length.append(length[at] + 1)
                while at >= 0 and ways[at * width + c] == to:
                    ways[at * width + c] = twin
                    at = link[at]
                link[to] = link[new] = twin
        last = new
    table = np.frombuffer(ways, np.int32).reshape(-1, width)
    table *= width
    np.copyto(table, ~table[0], where=table == 0)
    table[:, PAD] = 0
    return table.ravel()


def learn(text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns by code, and the table of ``text`` with these columns.

    All codes that do not occur in the text share the last column, so that a table is no wider than its own alphabet.
    """
    used = np.union1d([PAD], text)
    columns = np.full(width, len(used), np.int32)
    columns[used] = np.arange(len(used))
    return columns, suffix_automaton(columns[text].tolist(), len(used) + 1)


#: What the process has learned last, by its references.
_last_learned: dict[tuple[str, ...], tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]] = {}


def _learned(references: tuple[str, ...]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Codes and tables of ``references``. Tables of others are dropped before these are made."""
    if references not in _last_learned:
        _last_learned.clear()
        codes = letter_codes(references)
        width = int(codes.max()) + 1
        _last_learned[references] = codes, [learn(encode(text, codes), width) for text in references]
    return _last_learned[references]


def count_phrases(texts: list[str], references: tuple[str, ...]) -> np.ndarray:
    """Phrases of every whole text under every reference: an array of texts by references."""
    codes, tables = _learned(references)
    n_blocks = np.array([max(1, -(-len(t.lower()) // BLOCK)) for t in texts])
    rows = np.zeros((int(n_blocks.sum()), BLOCK), codes.dtype)
    for first, text in zip(np.cumsum(n_blocks) - n_blocks, texts):
        own = encode(text, codes)
        rows[first : first + -(-len(own) // BLOCK)].ravel()[: len(own)] = own
    counts = np.ones((len(rows), len(tables)), np.int32)
    for at in range(0, len(rows), SIDE_BY_SIDE):
        steps = np.ascontiguousarray(rows[at : at + SIDE_BY_SIDE].T)
        for k, (columns, table) in enumerate(tables):
            state, ended = np.zeros((2, steps.shape[1]), np.int32)
            for step in steps:
                state = table.take(state + columns.take(step), mode="clip")
                fresh = state >> 31
                ended -= fresh
                state ^= fresh
            counts[at : at + SIDE_BY_SIDE, k] += ended
    return np.add.reduceat(counts, np.cumsum(n_blocks) - n_blocks, axis=0)


def judge_languages(texts: list[str | None], references: dict[str, str]) -> list[tuple[str, float]]:
    """The language of each text and how sure that is, from 0 to 1."""
    found = [(UNDETERMINED, 0.0)] * len(texts)
    legible = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
    if not legible or not references:
        return found
    names = list(references)
    bits = count_phrases([texts[i] for i in legible], tuple(references.values())) * np.log2([len(t) + 2 for t in references.values()])
    odds = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000))
    best = bits.argmin(axis=1)
    for i, k, sure in zip(legible, best, 1 / odds.sum(axis=1)):
        found[i] = (names[k], float(sure))
    return found


def identify_languages(docs: DataFrame, references: dict[str, str], keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Name the language of every whole ``text`` of ``docs``: the columns ``keep``, then lang_pred and score.

    ``references`` are texts by language, as ``reference_texts`` gives them. One row per
    input row, repeated rows included. ``lang_pred`` is ``und`` with score 0 for a text that is
    null or has no letter, and for all texts if there are no references. Of equally good
    languages the first by name wins. Kept columns may be null, and give way to the two new ones if
    they have their names; other columns are not read.
    """
    keep = [c for c in keep if c not in ("lang_pred", "score")]
    added = "lang_pred string, score double"
    return map_text_batches(docs, lambda texts: judge_languages(texts, references), added, keep, "string")
