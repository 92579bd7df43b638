import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from crashlake.llm.mixture import area, fill_targets, mix_sources, rising_and_falling, training_order


def test_targets_share_by_weight_and_stop_at_three_times_the_source():
    assert fill_targets([100, 100, 100], [5, 2, 1]) == pytest.approx([187.5, 75, 37.5])
    # 10 words can give 30 at most; the other 180 are shared 2 : 1.
    assert fill_targets([10, 100, 100], [5, 2, 1]) == pytest.approx([30, 120, 60])
    assert fill_targets([], []) == [] and fill_targets([0, 4], [5, 1]) == [0, 4]
    assert [area(rising_and_falling(i)) for i in range(4)] == [5, 2, 1, 5]


def test_taken_words_meet_the_targets(make_docs):
    texts = [("w " * (i % 37), f"s{i % 5}" if i % 11 else None) for i in range(600)] + [("solo", "tiny"), (None, "s1")]
    texts[5] = ("two words\x0bnot\x1cthree", "s0")
    docs = make_docs(texts).withColumn("size", F.lit("clash")).withColumn("number", F.lit(0))
    rows = mix_sources(docs).collect()
    assert len(rows) == len(texts)
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, (t, _) in enumerate(texts)}
    total = defaultdict(int)
    for i, (_, source) in enumerate(texts):
        total[source] += words[i]
    names = sorted(n for n in total if n) + [None]
    targets = dict(zip(names, fill_targets([total[n] for n in names], [(5, 2, 1)[i % 3] for i in range(len(names))])))
    taken = defaultdict(int)
    for r in rows:
        assert r["size"] == words[r.row.doc_id] and r.source_size == total[r.row.source]
        assert r.target == pytest.approx(targets[r.row.source])
        assert 0 <= r.taken <= 3 * r["size"]
        assert all(0 <= m <= 1 for m in r.moments) and r.moments == sorted(r.moments)
        taken[r.row.source] += r.taken
    assert all(abs(taken[n] - targets[n]) <= 1 for n in names)


def test_readings_follow_the_schedules(make_docs):
    docs = make_docs([("word " * 10, "ab"[i % 2]) for i in range(2000)])
    fading, rising = [(0, 2), (1, 0)], [(0, 0), (1, 2)]
    rows = mix_sources(docs, lambda n: (fading, rising)[n]).collect()
    early = {s: sum(m < 0.5 for r in rows if r.row.source == s for m in r.moments) / 1000 for s in "ab"}
    assert early == pytest.approx({"a": 0.75, "b": 0.25}, abs=0.01)


def test_training_order_repeats_whole_documents(make_docs):
    docs = make_docs([("a b c", "s0"), ("d e f g h i j k l", "s1"), ("", "s1"), (None, None)])
    out = training_order(docs)
    assert out.columns == docs.columns
    texts = [r.text for r in out.collect()]
    assert texts.count("a b c") == 3 and "" not in texts and None not in texts
    assert training_order(make_docs([])).count() == 0
