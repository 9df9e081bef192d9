import random

import numpy as np

from candlewick.llm.queries import run_summary
from candlewick.llm.runs import collapse_runs, lyndon_lengths, runs_of_texts


def plain_lyndon_lengths(word):
    lengths = []
    for i in range(len(word)):
        ends = [e for e in range(i + 1, len(word) + 1) if all(word[i:e] < word[k:e] for k in range(i + 1, e))]
        lengths.append(max(ends) - i)
    return lengths


def plain_runs(words, least_words, least_repeats):
    """Every run by trying every period."""
    found = []
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            length = j + p - i
            whole = words[i:i + length]
            smallest = not any(whole[q:] == whole[:-q] for q in range(1, p))
            if j > i and smallest and length >= max(least_words, least_repeats * p):
                found.append((i, length, p))
            i = j + 1
    return sorted(found, key=lambda x: (x[0], x[2]))


def test_longest_lyndon_words():
    draw = random.Random(3)
    for _ in range(300):
        word = [draw.randrange(draw.choice([1, 2, 3])) for _ in range(draw.randrange(1, 20))]
        assert lyndon_lengths(np.array(word)).tolist() == plain_lyndon_lengths(word)


def test_runs_equal_those_of_every_period():
    draw = random.Random(5)
    for _ in range(400):
        texts = []
        for _ in range(draw.randrange(1, 5)):
            words = []
            for _ in range(draw.randrange(6)):
                unit = [draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randrange(1, 9))]
                words += unit * draw.randrange(1, 7) + unit[:draw.randrange(len(unit))]
            texts.append(words)
        for limits in ((24, 3), (8, 3), (6, 2)):
            found = [[tuple(x) for x in rows.tolist()] for rows in runs_of_texts(texts, *limits)]
            assert found == [plain_runs(words, *limits) for words in texts]


def test_documents_with_odd_rows(spark):
    """Made-up texts: a phrase said ten times, a long text of one word, blanks of several kinds, nulls, repeated rows."""
    phrase = "x " + "buy it now " * 10 + "y"
    rows = [(1, phrase, "k"), (1, phrase, "k"), (2, None, None), (3, "", "k"), (4, " \n\t ", "k"), (5, "la " * 50000, "k"),
            (6, "a b c d " * 12, "k"), (7, "plain words", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(tuple(r) for r in collapse_runs(docs).collect())
    assert [r[0] for r in found] == [1, 1, 2, 3, 4, 5, 6, 7]
    assert found[0] == found[1] == (1, [(1, 30, 3)], "x buy it now y")
    assert [r[1:] for r in found[2:5]] == [([], "")] * 3
    assert found[5][1:] == ([(0, 50000, 1)], "la")
    assert found[6][1:] == ([(0, 24, 2)], "a b c d")
    assert found[7][1:] == ([], "plain words")
    assert collapse_runs(docs.limit(0)).count() == 0


def test_summary_takes_the_run_that_repeats_most(spark):
    text = "a b c " * 9 + "z " + "d e " * 14 + "z " + "f g " * 14
    row = run_summary(collapse_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"))).orderBy("doc_id").collect()
    assert tuple(row[0])[1:6] == (3, 28, 28, 2, 14000)
    assert tuple(row[1])[1:6] == (0, None, None, None, None)
    assert row[1]["runs_sha256"] == row[1]["collapsed_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
