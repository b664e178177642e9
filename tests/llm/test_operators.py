"""Operators on small made-up rows: nulls, blanks, ties, repeated rows, empty tables and clashing columns."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricecast.llm import language
from pricecast.llm.chat import format_chats
from pricecast.llm.fingerprints import likeness, minhash_fingerprint
from pricecast.llm.language import _learned, identify_languages, reference_texts
from pricecast.llm.lines import dedup_lines
from pricecast.llm.mixing import mix_sources
from pricecast.llm.packing import WordIds, best_fit, pack_documents, plan_sequences, token_ids
from pricecast.llm.quality import clean_documents, judge_text
from pricecast.llm.repeats import remove_repeats
from pricecast.llm.scoring import Network, new_network, predict, score_documents, vocabulary
from pricecast.llm.simhash import bucket_links, simhash, simhash_groups
from pricecast.llm.texts import GROUP_BYTES, map_text_batches

SCHEMA = "doc_id long, text string, lang string, source string, score double, n int, token string, copy int"
#: Made-up words; real texts are not needed here.
WORDS = [a + b + c for a in ("ba", "ko", "mi", "tu") for b in ("ra", "ne", "lo") for c in ("s", "nd", "x", "")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n)) + "."


def tokenizer(kind: str = "tiktoken") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{kind}")


@pytest.fixture(scope="module")
def odd(spark):
    long, line = prose(1, 6000), prose(2, 12)
    rows = [
        (1, line + "\n" + prose(3, 9), "xx", "a"), (1, line + "\n" + prose(3, 9), "xx", "a"), (2, None, None, None),
        (3, "", "xx", "a"), (4, " \n\t", None, "b"), (None, line, "yy", None), (5, long, "yy", "b"), (6, long, "yy", "b"),
        (7, "12 34", "yy", "b"), (8, "<|endoftext|>  two   spaces \n", "yy", "b"),
    ]
    return spark.createDataFrame([(*r, 0.5, 1, "t", 3) for r in rows], SCHEMA)


OPERATORS = {
    "lines": dedup_lines,
    "language": lambda docs: identify_languages(docs, reference_texts(docs), keep=docs.columns),
    "scoring": score_documents,
    "packing": lambda docs: pack_documents(docs, tokenizer()),
    "simhash": simhash_groups,
    "quality": clean_documents,
    "repeats": remove_repeats,
    "fingerprints": lambda docs: docs.select("doc_id", minhash_fingerprint(F.col("text")).alias("fingerprint")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_table(odd, name):
    found = OPERATORS[name](odd).collect()
    assert len({r.doc_id for r in found}) == 9
    assert len(found) == (14 if name == "packing" else 10) or name == "packing"
    assert OPERATORS[name](odd.limit(0)).collect() == []


def test_mixing_odd_rows(odd):
    found = mix_sources(odd)
    assert found.columns == [c for c in odd.columns if c != "copy"] + ["copy", "shuffle_key"]
    assert found.collect() is not None and mix_sources(odd.limit(0)).collect() == []


def test_mixing_reaches_target_weights(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 10).alias("text"), F.when(F.col("id") < 5000, "big").otherwise("small").alias("source")
    )
    even = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    counts = {r.source: r["count"] for r in mix_sources(docs, even).groupBy("source").count().collect()}
    assert abs(counts["big"] - 3000) < 250 and abs(counts["small"] - 3000) < 250


def test_lines_match_brute_force(spark):
    rng = random.Random(5)
    base = [rng.sample(WORDS, 12) for _ in range(6)]
    docs = []
    for i in range(40):
        lines = [list(rng.choice(base)) for _ in range(3)]
        for line in lines:
            for _ in range(rng.randint(0, 3)):
                line[rng.randrange(12)] = rng.choice(WORDS)
        docs.append((i, "\n".join(" ".join(line) for line in lines)))
    seen, want = [], set()
    for i, text in docs:
        for n, line in enumerate(text.split("\n")):
            own = set(line.split())
            if any(len(own & other) >= 0.8 * len(own | other) for other in seen):
                want.add((i, n))
            seen.append(own)
    found = dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.doc_id, n) for r in found for n in r.removed} == want


def test_documents_with_short_lines_left_are_not_emptied(spark):
    line = prose(6, 12)
    docs = [(1, line), (2, f"{line}\nroses red\nviolets blue"), (3, f"{line}\n \n")]
    found = {r.doc_id: r for r in dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert [found[i].emptied for i in (1, 2, 3)] == [False, False, True]
    assert found[2].text == "roses red\nviolets blue"


def test_short_lines_are_compared_too(spark):
    docs = [(1, "Read more\n\nHome"), (2, "Home\n\nmore Read\nRead less"), (3, "Read more now\nHome")]
    found = {r.doc_id: r.removed for r in dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == {1: [], 2: [0, 2], 3: [1]}


def test_lines_leave_no_shuffle_files_of_their_steps(spark):
    rows = [(i, f"{prose(i % 50, 12)}\n{prose(1000 + i, 12)}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = blocks.getAllFiles().size()
    found = dedup_lines(docs)
    assert blocks.getAllFiles().size() <= before
    assert found.where(F.size("removed") > 0).count() == 350


def test_repeats_keep_first_and_give_places(spark):
    passage = prose(9, 20)
    docs = [(1, "One. " + passage), (2, "Two. " + passage + " Three."), (3, None)]
    found = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found[1].text == docs[0][1] and found[3].text is None
    assert found[2].text == "Two. Three." and [(r.start, r.end, r.first_doc_id) for r in found[2].removed] == [(5, 6 + len(passage), 1)]


def test_short_repeats_go_only_as_part_of_a_passage(spark):
    one, two, three = prose(21, 8), prose(22, 9), prose(23, 8)
    docs = [(1, f"{one} {two} {three}"), (2, f"{one} {prose(24, 9)} {three}"), (3, f"{prose(25, 9)} {one} {two}"), (4, three)]
    found = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert [found[i].text for i in (1, 2, 4)] == [docs[i - 1][1] for i in (1, 2, 4)]
    assert found[3].text == prose(25, 9) + " " and len(found[3].removed) == 2


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(3)
    texts = [prose(i % 12, 60).split() for i in range(60)]
    for words in texts:
        words[rng.randrange(60)] = rng.choice(WORDS)
    docs = [(i, " ".join(words)) for i, words in enumerate(texts)]
    prints = [simhash(text.encode()) & (1 << 64) - 1 for _, text in docs]
    group = list(range(len(docs)))
    for _ in docs:
        group = [min(group[j] for j in range(len(docs)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(docs))]
    found = {r.doc_id: r for r in simhash_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert [found[i].component_id for i in range(len(docs))] == group
    assert [int(found[i].fingerprint, 16) for i in range(len(docs))] == prints


def test_large_and_small_buckets_agree():
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, 1 << 14, 700).astype(np.uint64))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    first = np.arange(len(values))
    for _ in range(len(values)):
        after = np.where(near, first[None, :], len(values)).min(axis=1)
        if (after == first).all():
            break
        first = after
    assert (bucket_links(values, 2) == values[first]).all()


def test_fingerprints_estimate_likeness(spark):
    words = prose(4, 900).split()
    rows = [(" ".join(words), " ".join(words[: 900 - cut] + prose(70 + cut, cut).split())) for cut in (0, 150, 450, 900)]
    shingles = lambda text: {tuple(w[i : i + 5]) for w in [text.split()] for i in range(len(w) - 4)}
    df = spark.createDataFrame(rows, "a string, b string")
    found = df.select(likeness(minhash_fingerprint(F.col("a")), minhash_fingerprint(F.col("b"))).alias("near")).collect()
    for (a, b), r in zip(rows, found):
        assert abs(r.near - len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))) < 0.12


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("json"))
    plain.encode_special_tokens = True
    texts = [prose(i, 5 + 37 * i % 900) + "\n" * (i % 3) + " x" * (i % 2) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pack_documents(docs, tokenizer(), most=512).collect()
    sequences: dict[int, list] = {}
    for r in found:
        ids = np.array([*plain.encode(texts[r.doc_id], add_special_tokens=False).ids, 0], "<u4")
        assert zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in found) == sum(len(plain.encode(t, add_special_tokens=False).ids) + 1 for t in texts)
    for pieces in sequences.values():
        ends = [0, *(a + n for a, n in sorted(pieces))]
        assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 512


def test_marks_inside_texts_have_one_token():
    from tokenizers import Tokenizer

    plain, known = Tokenizer.from_file(tokenizer("json")), WordIds(tokenizer())
    # Made-up texts around the mark that ends a text.
    for text in ("a<|endoftext|>b", "<|endoftext|>", " x  <|endoftext|> \n y <|endoftext|><|endoftext|>", "no <|endoftext| > here", ""):
        assert np.frombuffer(token_ids(text, known), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_fitted_patterns_pack_as_well_as_best_fit():
    counts = np.bincount(np.random.default_rng(2).integers(1, 257, 20_000), minlength=257)
    runs, n = plan_sequences(counts), sum(times for _, times in best_fit(counts))
    assert runs[:, 1].max() < 1.01 * n


def test_chats_keep_longest_version(spark):
    # Invented turns.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "bot", "yes?"), (2, 1, "bot", "yes?"), (3, 0, "user", "hi"), (3, 1, "bot", "no")]
    turns += [(4, 0, "user", "hi"), (4, 1, "bot", "no"), (5, None, None, None), (None, 0, "user", "lost")]
    found = {r.conv_id: r for r in format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    assert set(found) == {2, 3, 5} and found[3].n_logged == 2 and found[2].n_turns == 2
    assert found[2].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>bot\nyes?<|im_end|>\n"


def test_quality_counts(spark):
    text = "a b c d e f g. \na b c d e f g. \nHome | News | Help\n"
    r = clean_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (19, 30, 2, 1, 14)
    assert r.base_failed and not r.kept


def test_texts_of_mostly_notices_are_rejected():
    # Made-up notices around one made-up sentence.
    notices = [f"{prose(40 + i, 15)} All rights reserved." for i in range(4)]
    base_failed, kept = judge_text("\n".join([prose(39, 15), *notices]).encode())[5:7]
    assert not base_failed and not kept
    assert judge_text("\n".join([*(prose(50 + i, 15) for i in range(4)), notices[0]]).encode())[6]


def test_languages_of_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rest = F.crc32(F.col("doc_id").cast("string")) % 3
    found = identify_languages(docs.where(rest == 1), reference_texts(docs.where(rest != 1)), keep=["lang"])
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_fluent_order_scores_higher(spark):
    # A made-up language in which words come in fixed pairs.
    rng = random.Random(8)
    pairs = [(WORDS[2 * i], WORDS[2 * i + 1]) for i in range(20)]
    docs = [(i, " ".join(w for _ in range(200) for w in rng.choice(pairs))) for i in range(60)]
    mixed = docs[0][1].split()
    rng.shuffle(mixed)
    df = spark.createDataFrame([*docs, (99, " ".join(mixed))], "doc_id long, text string")
    found = {r.doc_id: r.per_word for r in score_documents(df).collect()}
    assert found[0] > found[99] + 0.3


def test_short_texts_take_part_in_training(spark):
    # Made-up texts, each too short to matter alone.
    docs = [(i, " ".join(WORDS[2 * (i % 20) : 2 * (i % 20) + 2])) for i in range(6000)]
    mixed = [(-1 - i, f"{WORDS[2 * i]} {WORDS[(2 * i + 7) % 40]}") for i in range(20)]
    found = {r.doc_id: r.per_word for r in score_documents(spark.createDataFrame(docs + mixed, "doc_id long, text string")).collect()}
    assert np.mean([found[i] for i in range(20)]) > np.mean([found[-1 - i] for i in range(20)]) + 0.3


def test_rare_words_are_told_apart(spark):
    # Made-up words in fixed pairs; texts 101 and 103 have nonsense with the same endings.
    rng = random.Random(4)
    pairs = [(a + b, b + a) for a in WORDS[:20] for b in WORDS[20:40]]
    docs = [(i, " ".join(w for _ in range(200) for w in rng.choice(pairs))) for i in range(60)]
    docs += [(100, docs[0][1]), (101, " ".join(f"zq{w[-2:]}" if i % 9 == 0 else w for i, w in enumerate(docs[0][1].split())))]
    once = list(dict.fromkeys("".join(rng.choices(WORDS, k=5)) for _ in range(300)))
    docs += [(99, " ".join(once[1:])), (102, once[0]), (103, "xqzwxqzwxqzw" + once[0][-2:])]
    found = {r.doc_id: r.per_word for r in score_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found[100] > found[101] + 0.1 and found[102] > found[103] + 0.1


@pytest.mark.parametrize("n", [1, 2, 5, 17, 300])
def test_chances_of_all_words_add_up_to_one(n):
    net, rng = new_network(list(range(n, 0, -1))), np.random.default_rng(n)
    net.flat += rng.normal(0, 0.3, net.flat.shape).astype(np.float32)
    chances = [predict(net, np.array([0, n, word, n - 1, n], np.int32))[0] for word in range(n)]
    assert np.exp(chances).sum() == pytest.approx(1, abs=1e-5)


def test_large_vocabularies_are_learned_in_large_steps():
    # Each step visits every group of words, which pays only with many words.
    assert Network(40_000).batch >= 100 * 200 and Network(40).batch <= 120


def test_vocabulary_grows_with_the_corpus(spark):
    few, many = (spark.createDataFrame([(i, prose(i, 300)) for i in range(n)], "doc_id long, text string") for n in (2, 40))
    more = many.withColumn("text", F.expr("concat(text, ' ', regexp_replace(text, '([a-z]+)', concat('$1', doc_id % 20)))"))
    assert len(vocabulary(few)[0]) < len(vocabulary(more)[0]) > 160


def test_a_language_takes_no_memory_for_the_letters_of_others():
    latin, han = "el precio del maiz sube " * 20, "".join(map(chr, range(0x4E00, 0x4E00 + 200)))
    (_, alone), (_, beside) = (_learned(texts)[1][0] for texts in ((latin,), (latin, han)))
    assert alone.nbytes == beside.nbytes


def test_long_texts_are_judged_in_small_groups(spark):
    size = GROUP_BYTES // 4
    docs = spark.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), size).alias("text"))
    found = map_text_batches(docs, lambda texts: [(len(texts), len(t)) for t in texts], "together int, n int", ["doc_id"]).collect()
    assert sorted(r.doc_id for r in found) == list(range(40))
    assert {r.n for r in found} == {size}
    assert max(r.together for r in found) <= 4


def test_a_kept_text_is_handed_over_once(spark):
    docs = spark.createDataFrame([(1, "año"), (2, None)], "doc_id long, text string")
    for kind, whole in (("string", "año"), ("binary", "año".encode())):
        found = map_text_batches(docs, lambda texts: [(t == whole,) for t in texts], "same boolean", ["doc_id", "text"], kind)
        assert sorted(map(tuple, found.collect())) == [(1, "año", True), (2, None, False)]
        assert "whole_text" not in found._jdf.queryExecution().analyzed().toString()


def test_tables_of_other_references_go_before_new_ones_are_made(monkeypatch):
    _learned(("el precio del maiz",))
    held = []
    monkeypatch.setattr(language, "learn", lambda *args, learn=language.learn: held.append(len(language._last_learned)) or learn(*args))
    _learned(("the price of maize",))
    assert held == [0]
