"""All personal data in these tests is made up."""

import random
import re
import string

from candlewick.llm.personal import BASIC_KINDS, SpanFinder, find_personal_data
from candlewick.llm.queries import personal_data


def luhn(digits):
    doubled = [int(x) * (1 + k % 2) for k, x in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


def plain_spans(text):
    number = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(number(m)) <= 19 and luhn(number(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(number(m)) <= 15)]
    return [(kind, *m.span()) for kind, rule, good in rules for m in re.finditer(rule, text) if good(m)]


def test_basic_spans_equal_plain_patterns():
    draw = random.Random(4)
    parts = ["@", ".", "a", "b.c", "x@y.zz", "1", "12", "255", "256.1.1.1", "10.0.0.1", "007.1.2.3", "+", "+1 (555) 010-0199", " ", "-", "é",
             "4111 1111 1111 1111", "4111111111111112", "(", ")", "\n"]
    finder = SpanFinder()
    for _ in range(4000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(1, 14)))
        found = [(kind, start, end) for kind, start, end, good in finder.basic(text) if good]
        assert found == plain_spans(text), text


def made_up_documents(count, seed):
    """Sentences with names, numbers and addresses, or with things that only look like them; and the true spans."""
    draw = random.Random(seed)
    digits = lambda n: "".join(draw.choice("23456789") for _ in range(n))
    names, surnames = ["Emma", "Robert", "Sophie", "Carlos"], ["Hollis", "Brandt", "Okafor", "Lindqvist"]
    true = [lambda: ("Her name is ", f"{draw.choice(names)} {draw.choice(surnames)}"),
            lambda: ("Call my phone at ", f"{digits(3)}-{digits(3)}-{digits(4)}"),
            lambda: ("The SSN on file: ", f"{digits(3)}-{digits(2)}-{digits(4)}"),
            lambda: ("They moved to ", f"{digits(2)} {draw.choice(surnames)} Street")]
    false = [lambda: ("See order number ", f"1{digits(2)}-1{digits(2)}-{digits(4)}"),
             lambda: ("The build serial is ", f"000-{digits(2)}-{digits(4)}"),
             lambda: ("This happened in ", "New Brandt")]
    rows, truth = [], set()
    for k in range(count):
        text = ""
        for _ in range(3):
            good = draw.random() < 0.5
            before, span = draw.choice(true if good else false)()
            filler = "".join(draw.choice(string.ascii_lowercase) for _ in range(60))
            text += f"{filler}. {before}"
            if good:
                truth.add((k, len(text), len(text) + len(span)))
            text += f"{span}. "
        rows.append((k, text))
    return rows, truth


def test_classifier_finds_held_out_spans(spark):
    rows, truth = made_up_documents(400, seed=9)
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = {(r.doc_id, x.start, x.end) for r in found for x in r.spans if x.kind not in BASIC_KINDS}
    assert len(spans & truth) >= 0.95 * len(truth)
    assert len(spans & truth) >= 0.95 * len(spans)


def test_odd_rows(spark, scratch):
    long = "a" * 300_000 + "1" * 300_000 + " me@host.example"
    rows = [(1, None, "x"), (2, "", None), (3, "me@host.example", "x"), (3, "me@host.example", "x"), (4, long, "x"), (5, "\U0001f600 10.1.2.3", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = sorted((r.doc_id, [tuple(x) for x in r.spans]) for r in find_personal_data(docs).collect())
    mail = ("email", 0, 15, True)
    assert found == [(1, []), (2, []), (3, [mail]), (3, [mail]), (4, [("email", 600_001, 600_016, True)]), (5, [("ip", 2, 10, True)])]
    assert find_personal_data(docs.limit(0)).count() == 0
    docs.write.parquet(f"{scratch}/documents.parquet")
    digest = personal_data(spark, scratch).where("doc_id = 5").first()
    assert tuple(digest)[:5] == (5, 0, 1, 0, 0) and digest.spans == "ip:2:10"
