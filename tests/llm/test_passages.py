import random

from pyspark.sql import functions as F

from crashlake.llm.passages import remove_repeated_passages, sentence_runs


def sentences(draw, n):
    return [" ".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=8)).capitalize() + "." for _ in range(n)]


def test_runs_ignore_case_and_spaces():
    text = "One two three four five six seven, eight nine ten eleven twelve. É" + " w" * 7 + "!\nLast one. End"
    starts, runs = sentence_runs(text)
    assert [text[a:b] for a, b in zip(starts, starts[1:])][3:] == ["Last one. ", "End"]
    assert runs == sentence_runs(text.upper().replace(" ", "  "))[1] and runs[0][:2] == (0, 3)
    assert sentence_runs("")[1] == sentence_runs(" \n ")[1] == []


def test_first_copy_of_a_passage_stays(make_docs):
    draw = random.Random(6)
    passage = sentences(draw, 8)
    own = [sentences(draw, 10) for _ in range(6)]
    texts = [" ".join(o[:5] + passage + o[5:]) for o in own[:3]] + [" ".join(own[3])]
    texts += [" ".join(own[4] + passage + own[4]), None, "", "the same. " * 30_000]
    ids = [5, 1, None, 3, 9, 10, 11, 12]
    docs = make_docs(texts, ids=ids).withColumn("run", F.lit(1)).withColumn("first", F.lit("clash"))
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert set(got) == {5, None, 9, 12}
    assert got[5].text == " ".join(own[0]) and got[5].first_doc_ids == [1]
    assert got[None].text == " ".join(own[2])
    assert got[9].text.strip() == " ".join(own[4]) and got[9].first_doc_ids == [1, 9]
    assert len(got[12].text) < 200


def test_repeated_rows_and_empty_tables(make_docs):
    text = " ".join(sentences(random.Random(8), 9))
    assert remove_repeated_passages(make_docs([text, text], ids=[4, 4])).count() == 0
    assert remove_repeated_passages(make_docs([])).count() == 0


def test_every_passage_of_51_words_holds_a_run():
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(500)]
    for ends in ([""], [""] * 30 + ["."], [""] * 5 + [","]):
        prose = lambda n: " ".join(draw.choice(vocabulary) + draw.choice(ends) for _ in range(n))
        for _ in range(300):
            passage = prose(51)
            one, other = ({run for *_, run in sentence_runs(f"{prose(40)} {passage} {prose(40)}")[1]} for _ in "ab")
            assert one & other


def test_passages_without_punctuation_are_removed(make_docs):
    draw = random.Random(7)
    prose = lambda n: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))
    passage, before, after = prose(120), prose(60), prose(60)
    texts = [f"{prose(50)} {passage} {prose(50)}", f"{before} {passage} {after}"]
    (row,) = remove_repeated_passages(make_docs(texts)).collect()
    assert row.doc_id == 1 and row.text.startswith(before) and row.text.endswith(after)
    assert len(row.text.split()) < 120 + 32
