"""Line-first cleaning of web text.

Every line is judged on its own: lines without an end of sentence, menus and
notices go. A document is rejected if too much of its text goes, notices
included, or if it is very short or repeats itself.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pricecast.llm.texts import map_texts

SYMBOLS = b"#*$%&|<>"
#: Marks that may end a sentence, and quotes or brackets that may follow them.
SENTENCE_END = re.compile(rb"(?:[.!?:;]|\xe2\x80\xa6|\xe3\x80\x82)(?:[\"')\]]|\xe2\x80[\x99\x9d]|\xc2\xbb)*(?:\s|$)")
#: Separators between the entries of a menu or breadcrumb trail.
MENU_MARK = re.compile(rb"(?:^|\s)(?:\||>|\xc2\xbb|\xe2\x80\xba|\xc2\xb7|\xe2\x80\xa2)(?=\s|$)")
#: Phrases of notices and page furniture, in lower case.
STOCK_PHRASES = (
    b"all rights reserved", b"licensed under", b"released under the", b"terms of use", b"terms of service",
    b"privacy policy", b"cookie policy", b"we use cookies", b"enable javascript", b"lorem ipsum",
    b"subscribe to our newsletter", b"click here to",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds of the rules; shares are of characters or words."""

    min_words: int = 10
    max_repeated_percent: int = 20
    max_menu_share: float = 0.1
    max_symbol_share: float = 0.1
    min_kept_share: float = 0.5


def is_notice(line: bytes) -> bool:
    """Whether a line has a stock phrase of notices and page furniture."""
    lower = line.lower()
    return any(phrase in lower for phrase in STOCK_PHRASES)


def is_prose(line: bytes, rules: QualityRules = QualityRules()) -> bool:
    """Whether a line has the end of a sentence, and is neither a menu nor full of symbols."""
    if not SENTENCE_END.search(line) or len(MENU_MARK.findall(line)) > rules.max_menu_share * len(line.split()):
        return False
    return len(line) - len(line.translate(None, SYMBOLS)) <= rules.max_symbol_share * len(line)


def repeated_words(found: list[bytes], window: int = 5) -> int:
    """How many words stand in a run of ``window`` words that the text has more than once."""
    runs = list(zip(*(found[i:] for i in range(window))))
    if len(set(runs)) == len(runs):
        return 0
    counts, covered = Counter(runs), bytearray(len(found))
    for i, run in enumerate(runs):
        if counts[run] > 1:
            covered[i : i + window] = b"\1" * window
    return sum(covered)


def judge_text(text: bytes | None, rules: QualityRules = QualityRules()) -> tuple:
    """Counts, verdicts and the cleaned text of one document, in the order of ``FIELDS``."""
    text = text or b""
    found = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    passed = [line for line in lines if not is_notice(line) and is_prose(line, rules)]
    repeated = repeated_words(found)
    failed = len(found) < rules.min_words or 100 * repeated > rules.max_repeated_percent * len(found)
    enough = bool(passed) and sum(map(len, passed)) >= rules.min_kept_share * sum(map(len, lines))
    return (
        len(found),
        len(b"".join(found).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        failed,
        not failed and enough,
        len(lines) - len(passed),
        b"\n".join(passed).decode("utf-8", "replace"),
    )


FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, n_removed_lines long, clean_text string"
)


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Judge every whole text of ``docs`` (doc_id, text) line by line.

    One row per input row, repeated rows included: word, symbol and repetition
    counts, ``base_failed`` for short or repetitive texts, ``kept``, the number
    of lines removed and ``clean_text``, the lines that passed. A null text
    counts as empty and fails; a null doc_id is passed on. Columns other than
    these two are not read. An empty table gives an empty result.
    """
    return map_texts(docs, lambda text: judge_text(text, rules), FIELDS)
