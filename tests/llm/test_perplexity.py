import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crashlake.llm import perplexity
from crashlake.llm.perplexity import CHAR_BITS, drop_low_quality, judge_quality, keys_of, kneser_ney


def plain_counts(text):
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text).split(" ") if w]
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    repeated = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(inside)


def test_counts_and_base_rules(make_docs):
    texts = [None, "", "a b c a b c", "x\nx\n \n \nx y\x1cz\x85w", "é# *$ %&|<> 😀", "one two three " * 30]
    texts += [" ".join(f"w{i}" for i in range(60)), "aaa aaa aaa aaa"]
    for r in judge_quality(make_docs(texts).withColumn("counts", F.lit(1))).collect():
        n = plain_counts(texts[r.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n
        assert r.base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0])
        assert not (r.kept and r.base_failed)


def test_model_equals_the_textbook_recursion(spark):
    text = "".join(random.Random(3).choices("abcd e", weights=[9, 5, 3, 2, 4, 1], k=4000))
    grams = Counter(int(k) for keys in keys_of(text) for k in keys)
    frame = spark.createDataFrame([("en", k, n) for k, n in grams.items()], "lang string, key long, n long")
    got = {r.key: r.logp for r in kneser_ney(frame).collect()}

    levels = [Counter(grams)]
    for order in (3, 2, 1):
        levels.insert(0, Counter(k & ((1 << CHAR_BITS * order) - 1) for k in levels[0]))

    def cut(level, n):
        t = [sum(v == i for v in level.values()) for i in range(5)]
        i = min(n, 3)
        if not t[i] or not t[1] + 2 * t[2]:
            return min(n, i / 2)
        return min(n, max(0, i - (i + 1) * t[1] / (t[1] + 2 * t[2]) * t[i + 1] / t[i]))

    below = defaultdict(lambda: 1 / len(levels[0]))
    for order, level in enumerate(levels, 1):
        total, left = Counter(), Counter()
        for k, n in level.items():
            total[k >> CHAR_BITS] += n
            left[k >> CHAR_BITS] += cut(level, n)
        mask = (1 << CHAR_BITS * (order - 1)) - 1
        below = {
            k: (n - cut(level, n) + left[k >> CHAR_BITS] * below[k & mask]) / total[k >> CHAR_BITS]
            for k, n in level.items()
        }
    assert got == pytest.approx({k: math.log(p) for k, p in below.items()}, rel=1e-5)


def test_long_texts_are_read_in_slices(monkeypatch):
    text = "slices of a text"
    whole = [k for keys in keys_of(text) for k in keys]
    monkeypatch.setattr(perplexity, "SLICE", 2)
    assert [k for keys in keys_of(text) for k in keys] == whole and len(whole) == len(text)


def test_odd_texts_of_a_language_are_dropped(make_docs, monkeypatch):
    draw = random.Random(9)
    words = ["".join(draw.choices("aeioubcdfg", k=draw.randrange(2, 8))) for _ in range(3000)]
    texts = [" ".join(draw.choices(words, k=300)) for _ in range(120)]
    texts.append("".join(draw.choices("QWXZ0123456789!? ", k=2000)))
    docs = make_docs(texts)
    kept = drop_low_quality(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert 120 not in ids and len(ids) >= 118
    monkeypatch.setattr(perplexity, "BLOCK_KEYS", 1000)
    assert {r.doc_id for r in drop_low_quality(docs).collect()} == ids
    assert drop_low_quality(make_docs([])).count() == 0


def test_copies_do_not_narrow_the_band(make_docs):
    draw = random.Random(12)
    words = ["".join(draw.choices("aeioubcdfg", k=draw.randrange(2, 8))) for _ in range(3000)]
    texts = [" ".join(draw.choices(words, k=300)) for _ in range(40)]
    texts += texts[:1] * 200
    assert drop_low_quality(make_docs(texts)).count() == len(texts)


def test_near_copies_leave_clean_texts_alone(make_docs):
    draw = random.Random(13)
    words = ["".join(draw.choices("aeioubcdfg", k=draw.randrange(2, 8))) for _ in range(3000)]
    clean = [" ".join(draw.choices(words, k=300)) for _ in range(40)]
    # Made-up text in capitals, copied with two words changed in each copy.
    copied = [w.upper() for w in draw.choices(words, k=300)]
    copies = []
    for _ in range(200):
        edited = copied.copy()
        for at in draw.sample(range(300), 2):
            edited[at] = draw.choice(words)
        copies.append(" ".join(edited))
    ids = {r.doc_id for r in drop_low_quality(make_docs(clean + copies)).collect()}
    assert len(ids & set(range(40))) >= 38


def test_symbols_after_every_word_are_rejected(make_docs):
    draw = random.Random(14)
    words = ["".join(draw.choices("aeioubcdfg", k=draw.randrange(2, 8))) for _ in range(3000)]
    texts = [" ".join(draw.choices(words, k=300)) for _ in range(100)]
    # Made-up garbled texts, several of one kind.
    texts += [" ".join(w + draw.choice(["###", "$$$", "%%%"]) for w in draw.choices(words, k=300)) for _ in range(5)]
    ids = {r.doc_id for r in drop_low_quality(make_docs(texts)).collect()}
    assert len(ids) >= 97 and not ids & set(range(100, 105))


def test_copies_are_near_copies_and_quotes_are_not(make_docs):
    draw = random.Random(15)
    text = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    copied, quote = text(200), text(20)
    texts = [copied, copied, copied + " end", *(f"{quote} {text(200)}" for _ in range(5)), "", "", None]
    docs = make_docs(texts).selectExpr("lang", "coalesce(text, '') as text", "xxhash64(text) as text_hash")
    found = [r.copies for r in perplexity.near_copies(docs).collect()]
    assert found == [3, 3]
