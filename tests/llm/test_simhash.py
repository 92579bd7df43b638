import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from crashlake.llm import simhash
from crashlake.llm.components import connected_components
from crashlake.llm.simhash import codeword, drop_near_duplicates, fuzzy_keys, link_groups, near_duplicates


def roots_of(n, links):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(i) for i in range(n)]


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_every_word_is_within_three_bits_of_its_codeword():
    words = np.arange(1 << 23)
    index = codeword(words)
    assert np.bincount(index).tolist() == [2048] * 4096


def test_close_fingerprints_share_a_key():
    draw = random.Random(3)
    for _ in range(2000):
        a = draw.getrandbits(64)
        b = a
        for bit in draw.sample(range(64), draw.randrange(5)):
            b ^= 1 << bit
        rows, keys = fuzzy_keys(np.array([a, b], np.uint64).view(np.int64))
        assert set(keys[rows == 0]) & set(keys[rows == 1])
        assert len(set(keys[rows == 0])) == len(keys[rows == 0]) < 300


def test_groups_are_linked_like_all_pairs():
    draw = np.random.default_rng(5)
    prints = draw.integers(0, 1 << 12, 400)
    group = np.sort(draw.integers(0, 7, 400))
    a, b = link_groups(group, prints, 2)
    near = [
        (i, j)
        for i, j in combinations(range(400), 2)
        if group[i] == group[j] and int(prints[i] ^ prints[j]).bit_count() <= 2
    ]
    assert len(a) < 400 and roots_of(400, zip(a, b)) == roots_of(400, near)


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    star = [(100, i) for i in range(101, 160)]
    edges = spark.createDataFrame([*chain, *star, (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {i: 1 for i in range(2, 61)} | {i: 100 for i in range(101, 160)}


@pytest.mark.parametrize("block", [2048, 8])
def test_components_equal_those_of_all_pairs(make_docs, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    draw = random.Random(7)
    base = [[f"Word{draw.randrange(500)}" for _ in range(400)] for _ in range(12)]
    texts = [None, "", " \n\t", "one", "Two words", "a b c d e"]
    for words in base:
        for _ in range(14):
            copy = list(words)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(400)] = "Éother"
            texts.append(" ".join(copy))
    docs = make_docs(texts).withColumn("print", F.lit("clash")).withColumn("id", F.lit(1))
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = [plain_fingerprint((t or "").replace("\n", " ").replace("\t", " ")) for t in texts]
    assert [got[i].print % (1 << 64) for i in range(len(texts))] == prints
    near = [(i, j) for i, j in combinations(range(len(texts)), 2) if (prints[i] ^ prints[j]).bit_count() <= 4]
    assert [got[i].component_id for i in range(len(texts))] == roots_of(len(texts), near)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(roots_of(len(texts), near)))


def test_missing_ids_and_empty_tables(make_docs):
    docs = make_docs(["a b c", "a b c", "a b c", "other words here"], ids=[4, 4, None, None])
    assert sorted((r.component_id or -1) for r in near_duplicates(docs).collect()) == [-1, 4, 4, 4]
    assert drop_near_duplicates(docs).count() == 4
    assert near_duplicates(make_docs([])).count() == 0
