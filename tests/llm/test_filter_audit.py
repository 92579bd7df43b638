from collections import Counter
from itertools import permutations

from crashlake.llm.filter_audit import COUNTS, audit_filters

GOOD_WORDS = " ".join(f"w{i}" for i in range(60))


def brute_force(rows, labels):
    """Apply the five filters to the rows (doc_id, text, source) in every order."""

    def fails(i, text):
        words = text.split()
        return {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in rows),
        }

    out = {}
    for part in {s or "" for _, _, s in rows}:
        docs = [(i, fails(i, t or "")) for i, t, s in rows if (s or "") == part]
        removed_by = Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if d[1][f]]
                failing = sum(d[1][f] for d in docs)
                left = [d for d in left if not d[1][f]]
                removed_by[f] += len(gone)
                marks = [labels.get(i, (0, 0)) for i, _ in gone]
                unique = sum(d[1][f] and sum(d[1].values()) == 1 for d in docs)
                counts = (len(left), len(gone), failing - len(gone), unique, sum(q == 1 for q, _ in marks), sum(t == 1 for _, t in marks))
                out[part, "".join(order), step] = counts
        for key in [k for k in out if k[0] == part]:
            out[key] += (removed_by[key[1][key[2] - 1]],)
    return out


def result(docs, labels):
    return {(r.part, r.filter_order, r.step): tuple(r[c] for c in COUNTS) for r in audit_filters(docs, labels).collect()}


def test_equals_running_every_order(spark):
    texts = [
        GOOD_WORDS,
        GOOD_WORDS,
        GOOD_WORDS + " 50%",
        "word " * 80,
        "WORD " * 80,
        "SHOUT " + GOOD_WORDS.upper(),
        "a|b",
        None,
        "",
        "é" * 3 + " " + GOOD_WORDS,
        "x\x0by " * 40_000,
        GOOD_WORDS,
    ]
    rows = [(i, t, ("web", "books", None)[i % 3]) for i, t in enumerate(texts)]
    rows += [(3, "word " * 80, "web"), (None, GOOD_WORDS, "web"), (0, GOOD_WORDS, "books"), (20, GOOD_WORDS, "")]
    labels = {1: (1, 0), 2: (0, 1), 4: (1, 1), 11: (1, 0), 3: (None, 1)}
    docs = spark.createDataFrame([(*r, 0, 0, 0) for r in rows], "doc_id long, text string, source string, n int, failed int, good int")
    marked = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(1, 0, 0)], "doc_id long, quality int, toxic int")
    assert result(docs, marked) == brute_force(rows, labels)


def test_empty_table(spark, make_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert result(make_docs([]), labels) == {}
