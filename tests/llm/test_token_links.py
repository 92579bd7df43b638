import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from crashlake.llm import token_links
from crashlake.llm.token_links import BYTE_MODEL, PIECE_MODEL, link_digest

FOLDER = os.environ["TOKENIZER_DIR"]
COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def spans(ids, pieces):
    out, at = [], 0
    for i, piece in zip(ids, pieces):
        out.append((at, at + len(piece), i))
        at += len(piece)
    return out


@pytest.fixture(scope="module")
def tokenized():
    """Byte spans of both tokenizers' tokens, by the libraries that the vocabularies were made for."""
    first = Tokenizer.from_file(os.path.join(FOLDER, BYTE_MODEL))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, PIECE_MODEL))
    plain = [b for b in range(256) if 33 <= b < 127 or b > 160 and b != 173]
    rest = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}

    def both(text):
        if not text:
            return [], []
        ids = first.encode(" " + text, add_special_tokens=False).ids
        a = spans(ids, [bytes(byte_of[c] for c in first.id_to_token(i)) for i in ids])
        ids = second.encode(text)
        b = spans(ids, [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, map(second.id_to_piece, ids))])
        pieces = b"".join(bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in ids)
        return (a, b) if pieces == b" " + text.encode() else ([], [])

    return both


def brute_force(texts, tokenized):
    out, documents, linked = [], Counter(), []
    for text in texts:
        a, b = tokenized(text)
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        documents.update(set(links))
        linked.append(links)
        ends = sorted({x[1] for x in a} & {y[1] for y in b})
        within = lambda tokens, lo, hi: ",".join(str(t[2]) for t in tokens if lo < t[1] <= hi)
        groups = [within(a, lo, hi) + "|" + within(b, lo, hi) for lo, hi in zip([0, *ends], ends)]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        out.append([len(a), len(b), len(groups), len(links), digest])
    most = defaultdict(int)
    for (x, _), n in documents.items():
        most[x] = max(most[x], n)
    for row, links in zip(out, linked):
        row[4:4] = [sum(documents[k] == most[k[0]] for k in links), sum(documents[k] for k in links)]
    return [tuple(row) for row in out]


TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "The quick brown fox jumps over the lazy dog.",
    None,
    "",
    " ",
    "  two  spaces\n\n\tand tabs \n",
    "éclair naïve Ünïcödé 漢字かな 🙂👩‍👩‍👧 \x00\x07",
    "a▁b is not a space",
    "<|endoftext|> and </s> <unk> <0x41> are plain text",
    "unbelievablyantidisestablishmentarianism's 123456789,000.50",
    "ﬁ ligature ① full-width ＡＢＣ   x\r\nend",
    "don't we'll I'M THEY'VE",
    " line\u0085next",
]


def test_equals_comparing_all_pairs_of_tokens(spark, make_docs, tokenized):
    docs = make_docs(TEXTS).selectExpr("*", "1 as row", "2 as link", "3 as times")
    got = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in link_digest(docs, FOLDER).collect()}
    assert got == dict(enumerate(brute_force(TEXTS, tokenized)))


def test_small_memory_and_portions_change_nothing(tokenized, monkeypatch):
    monkeypatch.setattr(token_links, "MEMORY", 3)
    models = [open(os.path.join(FOLDER, m), "rb").read() for m in (BYTE_MODEL, PIECE_MODEL)]
    aligner = token_links.Aligner(token_links.ByteTokens(models[0]), token_links.PieceTokens(models[1]))
    rows = aligner.read(TEXTS).to_pylist()
    assert [(r["n_groups"], r["groups_sha256"]) for r in rows] == [(e[2], e[6]) for e in brute_force(TEXTS, tokenized)]
    assert [aligner.read([t]).to_pylist()[0] for t in TEXTS] == rows


def test_very_long_texts(make_docs):
    runs = ["x" * 300_000, " " * 1_200_000 + "y", "word " * 100_000]
    rows = {r.doc_id: r for r in link_digest(make_docs(runs), FOLDER).collect()}
    assert rows[1].n_a == 1_200_001 and rows[2].n_groups == 100_001 and rows[0].n_links > 0


def test_repeated_ids_and_empty_tables(make_docs):
    rows = link_digest(make_docs(["a b", "a b", "c"], ids=[1, 1, None]), FOLDER).collect()
    assert sorted((r.doc_id or 0, r.count_sum) for r in rows) == [(0, 1), (1, 4), (1, 4)]
    assert link_digest(make_docs([]), FOLDER).count() == 0
