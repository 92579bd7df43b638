import random

from pyspark.sql import functions as F

from crashlake.llm import decontamination
from crashlake.llm.decontamination import best_match, drop_leaked, find_leaks


def plain_distance(item, words):
    row = [0] * (len(words) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(words, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_distance_equals_the_table_of_all_prefixes():
    draw = random.Random(2)
    for _ in range(300):
        item = draw.choices("abcd", k=draw.randrange(1, 90))
        words = draw.choices("abcd", k=draw.randrange(0, 120))
        edits, end = best_match(item, words)
        assert edits == plain_distance(item, words) == plain_distance(item, words[:end])


def test_quotes_with_edits_are_found(spark, make_docs, monkeypatch):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    items = [[word() for _ in range(n)] for n in (8, 17, 40, 64, 5)]  # the last is quoted nowhere
    benchmark = spark.createDataFrame(
        [*((i, " ".join(w)) for i, w in enumerate(items)), (9, None), (10, ""), (11, "...")], "item_id long, text string"
    )
    filler = lambda n: [word() for _ in range(n)]
    texts, expected = [None, "", " ".join(filler(3000))], set()
    for i, item in enumerate(items[:4]):
        budget = len(item) // 8
        for edits in range(budget + 2):
            quote = list(item)
            for at in draw.sample(range(len(item)), edits):
                quote[at] = "changed"
            shown = [w.upper() + draw.choice([",", "", "!\n"]) for w in quote]
            if edits <= budget:
                expected.add((len(texts), i, edits))
            texts.append(" ".join(filler(draw.randrange(50)) + shown + filler(draw.randrange(50))))
    texts.append(" ".join(items[0] * 500 + items[1]))
    expected |= {(len(texts) - 1, 0, 0), (len(texts) - 1, 1, 0)}
    docs = make_docs(texts).withColumn("leaks", F.lit(1)).withColumn("item_id", F.lit("clash"))
    for block in (4_000_000, 300):
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
        found = find_leaks(docs, benchmark).collect()
        assert {(r.doc_id, r.item_id, r.edits) for r in found} == expected and len(found) == len(expected)
        kept = drop_leaked(docs, benchmark)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _, _ in expected}
    assert find_leaks(docs, benchmark.limit(0)).count() == 0
    assert find_leaks(make_docs([]), benchmark).count() == 0


def test_short_items_and_scripts_without_spaces(spark, make_docs):
    items = ["What is the capital of France?", "yes", "什么是法国的首都以及它有多少居民", "フランスの首都はどこ"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [
        "They ask: what is the capital of France, and why?",
        "What is the new capital of France?",
        "Oh yes.",
        "他问什么是法国的首都以及它有许多居民吗",  # one character more and one less
        "他问什么是法国首都",
        "問題:フランスの首都はどこですか",
        "yesterday",
    ]
    docs = make_docs(texts + texts[:1])
    found = sorted((r.doc_id, r.item_id, r.edits) for r in find_leaks(docs, benchmark).collect())
    assert found == [(0, 0, 0), (2, 1, 0), (3, 2, 2), (5, 3, 0), (7, 0, 0)]
    assert sorted(r.doc_id for r in drop_leaked(docs, benchmark).collect()) == [1, 2, 4, 6]
