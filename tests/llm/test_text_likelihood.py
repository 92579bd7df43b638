import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlake.llm import gated_network, text_likelihood
from crashlake.llm.gated_network import GatedNetwork
from crashlake.llm.text_likelihood import Vocabulary, score_texts, word_counts


def plain_scores(texts, learnt):
    """n_tokens, n_known, train_tokens and the score by single words' counts."""
    tokens = ["".join(c.lower() if c < "\x80" else c for c in t or "").split() + [None] for t in texts]
    counts = Counter(w for t, used in zip(tokens, learnt) if used for w in t)
    total = sum(counts.values())
    base = lambda t: sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t)
    return [(len(t), sum(counts[w] > 0 for w in t), total, pytest.approx(base(t), abs=1e-6)) for t in tokens]


def scores(docs):
    return {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 3 != 1).collect()}


TEXTS = ["The cat sat", "the DOG sat\ton a\x0bmat", None, "", "É é caté", "a b c a b c " * 3000, "cat", "unseen words", "\n \n", "x" * 200_000]


@pytest.mark.parametrize("at_hand", [1 << 17, 3])
def test_counts_equal_a_plain_count(make_docs, monkeypatch, at_hand):
    monkeypatch.setattr(text_likelihood, "AT_HAND", at_hand)
    docs = make_docs(TEXTS).selectExpr("*", "1 as n", "2 as row", "3 as words")
    got = [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for _, r in sorted(scores(docs).items())]
    assert got == plain_scores(TEXTS, [i % 3 != 1 for i in range(len(TEXTS))])


def test_words_of_an_ending_share_its_chance(make_docs, monkeypatch):
    monkeypatch.setattr(text_likelihood, "ITEMS", 1 + text_likelihood.ENDINGS + 3)  # three words are items
    words = [f"w{i % 97}" for i in range(1000)] + ["a"] * 50
    counts = word_counts(make_docs([" ".join(words)]))
    vocabulary = Vocabulary.of(counts)
    shares = 1 / 10**vocabulary.log_share  # a place for unseen words
    for word, place in vocabulary.place.items():
        if vocabulary.item[place] <= text_likelihood.ENDINGS:
            assert vocabulary.item[place] == text_likelihood.ending(word)
            shares[vocabulary.item[place]] += 10 ** (vocabulary.log_count[place] - vocabulary.log_share[vocabulary.item[place]])
    assert shares == pytest.approx(np.ones(len(shares)))
    assert [r.n for r in counts.where("length(word) = 0").collect()] == [1]


def test_network_gives_all_items_chances_that_sum_to_one():
    network = GatedNetwork.from_counts(np.arange(1, 101))
    network.learn([np.array([5, 6, 7, 0])] * 300)
    begin = [7, 6]
    whole = np.exp(network.score([np.array([*begin, i]) for i in range(100)])).sum()
    assert whole == pytest.approx(np.exp(network.score([np.array(begin)])[0]), rel=1e-3)


def test_many_short_sequences_are_scored_side_by_side():
    table, places = gated_network.lanes_of([np.array([i, 0]) for i in range(1000)])
    assert table.shape == (2, 1000)
    assert [table[row, lane] for lane, row in places] == list(range(1000))


@pytest.mark.parametrize("largest", [1, 500])
def test_chances_equal_plain_ones(largest):
    network, random = GatedNetwork.from_counts(np.ones(200)), np.random.default_rng(5)
    for name in ("classes", "items", "item_bias"):
        network.weights[name] = random.uniform(-largest, largest, network.weights[name].shape).astype(np.float32)
    w = {name: a.astype(float) for name, a in network.weights.items()}
    states, items = random.uniform(-1, 1, (300, gated_network.STATE)), random.integers(0, 200, 300)
    log_share = lambda scores, i: scores[i] - scores.max() - np.log(np.exp(scores - scores.max()).sum())
    size, expected = gated_network.CLASS_ITEMS, []
    for state, item in zip(states, items):
        own = slice(item // size * size, (item // size + 1) * size)
        of_class = log_share(w["classes"] @ state + w["class_bias"][:, 0], item // size)
        expected.append(of_class + log_share(w["items"][own] @ state + w["item_bias"][own, 0], item % size))
    got = network._predict(states.astype(np.float32), items)[0]
    assert got == pytest.approx(np.maximum(expected, np.log(1e-30)), rel=1e-3, abs=1e-3)


def test_slopes_equal_measured_ones(monkeypatch):
    monkeypatch.setattr(gated_network, "CLASS_ITEMS", 4)
    random = np.random.default_rng(3)
    network = GatedNetwork.from_counts(np.ones(12))
    network.weights = {k: (v + 0.3 * random.standard_normal(v.shape)).astype(np.float64) for k, v in network.weights.items()}
    before, items = random.integers(0, 12, (5, 3)), random.integers(0, 12, (5, 3))
    state = np.zeros((3, gated_network.STATE))

    def chance():
        states, _ = network._read(before, state)
        return network._predict(states.reshape(15, -1).astype(np.float64), items.ravel())[0].sum()

    states, steps = network._read(before, state)
    slopes = {}
    back = network._predict(states.reshape(15, -1), items.ravel(), slopes)[1]
    network._slopes_of_reading(before, steps, back.reshape(states.shape), slopes)
    for name, weights in network.weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), weights.shape)
        weights[at] += 1e-2
        up = chance()
        weights[at] -= 2e-2
        down = chance()
        weights[at] += 1e-2
        assert slopes[name][at] == pytest.approx((up - down) / 2e-2, rel=0.02), name


def test_order_of_words_is_learnt(make_docs):
    texts = ["red green blue yellow " * 25 if i % 2 else "one two three four " * 25 for i in range(600)]
    got = scores(make_docs(texts))
    unseen = [r for i, r in got.items() if i % 3 == 1]
    assert sum(r.score for r in unseen) > 0.6 * sum(r.base_score for r in unseen)


def test_nothing_to_learn_from_and_empty_tables(make_docs):
    docs = make_docs(["a b", "a b"], ids=[None, None])
    rows = score_texts(docs, F.lit(False)).collect()
    assert [(r.n_known, r.train_tokens, r.base_score) for r in rows] == [(0, 0, 0.0)] * 2
    assert all(math.isfinite(r.score) for r in rows)
    assert score_texts(make_docs([]), F.lit(True)).count() == 0
