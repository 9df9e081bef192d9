"""Personal data in texts, found by labelers that vote and a classifier that learns from them.

No labelled spans are needed.  Patterns propose spans; five labelers vote on each:
its form (check digits, value ranges), word lists, the words before it, words that speak
against it, and what it touches.  Expectation-maximisation estimates from
the agreement of the votes how reliable each labeler is for each kind of span, and how
probable it is that a span is personal data.  A logistic classifier is trained on those
probabilities, from the votes and from where a span stands, and decides.

Spans of four basic kinds are certain by their form and always reported.  They still
vote, as do those that fail the form, so the labelers are measured on clear cases too.
Only counts of equal vote patterns reach the driver, never rows; their number is
bounded by the number of patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tables import written

BASIC_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASIC_KINDS, "name", "local_phone", "national_id", "bank_account", "spelled_email", "street")
LABELERS = ("form", "word_list", "words_before", "words_against", "touching")
PLACES = ("near_other", "line_start", "repeated")
YES, NO = 1, 2

# Frequent given names in several languages.
GIVEN_NAMES = frozenset("""
James Mary Robert Patricia John Jennifer Michael Linda David Elizabeth William Barbara Richard Susan Joseph Jessica
Thomas Sarah Charles Karen Christopher Lisa Daniel Nancy Matthew Sandra Anthony Betty Mark Ashley Paul Emily Steven
Anna Andrew Emma Peter Maria Hans Petra Klaus Ursula Jürgen Sabine Stefan Monika Wolfgang Claudia Jean Marie Pierre
Nathalie Michel Isabelle François Sophie Nicolas Camille Antonio Carmen José Ana Manuel Isabel Francisco Laura Juan
Marta Carlos Lucía Wei Li Mohammed Fatima Ahmed Aisha Ivan Olga Yuki Hiroshi Priya Raj
""".split())
# Capitalised words that are no given names but often precede another capitalised word.
NO_NAMES = frozenset("""
The This That New San Los United North South East West Saint Mount Lake River January February March April May June
July August September October November December Monday Tuesday Wednesday Thursday Friday Saturday Sunday Chapter Section
Figure Table Part
""".split())
PUBLIC_MAIL = ("gmail.", "yahoo.", "hotmail.", "outlook.", "icloud.", "gmx.", "web.de", "proton.", "aol.")
SHARED_MAILBOXES = ("noreply", "no-reply", "info", "support", "sales", "admin", "webmaster", "postmaster", "help")
# Words that announce a kind of span just before it.
ANNOUNCE = {
    "email": r"e-?mail|mail|contact|write to|reach",
    "ip": r"\bip\b|address|host|login|from",
    "card": r"card|visa|mastercard|credit|payment|paid",
    "phone": r"phone|tel|call|mobile|fax|reach|contact",
    "name": r"\b(?:name is|name:|i am|i'm|mrs?\.?|ms\.?|dr\.?|dear|signed:?|contact:?|attn:?|patient:?) ?\Z",
    "local_phone": r"phone|tel|call|mobile|fax|reach|contact",
    "national_id": r"social security|\bssn\b|national|insurance|passport|\bid\b",
    "bank_account": r"iban|account|konto|transfer|bank",
    "spelled_email": r"e-?mail|mail|contact|write to|reach",
    "street": r"address|live|lives|living|home|ship to|street|moved to",
}
AGAINST = r"version|order|invoice|isbn|ticket|build|serial|model|release|part no|chapter|sample|dummy"
CANDIDATES = {
    "name": r"\b[A-ZÀ-Þ][a-zß-ÿ]{1,20}(?: [A-Z]\.)? [A-ZÀ-Þ][a-zß-ÿ]{1,20}(?:-[A-ZÀ-Þ][a-zß-ÿ]{1,20})?\b",
    "local_phone": r"(?<![\w+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])",
    "national_id": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "bank_account": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "spelled_email": r"\b[A-Za-z0-9._-]{2,40} ?[\[(]?at[\])]? ?[A-Za-z0-9-]{2,40} ?[\[(]?dot[\])]? ?[a-z]{2,10}\b",
    "street": r"\b[0-9]{1,5} [A-Z][a-z]{1,20}(?: [A-Z][a-z]{1,20})? (?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Way)\b",
}
SCANNED = "doc_id long, spans array<struct<kind:int,start:int,end:int,basic:boolean,votes:int>>"
# How far before a span, in characters, the labelers read.
LOOK_BACK = 40


def _card_is_valid(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(x), 10)) for x in digits[-2::-2]]
    return 13 <= len(digits) <= 19 and (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses, found from their @ signs, so that a long run of letters is read once."""
    local, domain = re.compile(r"[A-Za-z0-9._%+-]"), re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and local.match(text, start - 1):
            start -= 1
        found = domain.match(text, at + 1) if start < at else None
        done = found.end() if found else at + 1
        if found:
            yield start, done
        at = text.find("@", done)


class SpanFinder:
    """Proposes spans of a text and lets the labelers vote on them."""

    def __init__(self) -> None:
        self.ip = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
        self.digits = re.compile(r"[0-9]([\x20-]?[0-9])+")
        self.many_digits = re.compile(r"[0-9](?:[\x20-]?[0-9]){12}")
        self.phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
        self.more = {kind: re.compile(pattern) for kind, pattern in CANDIDATES.items()}
        self.announce = {kind: re.compile(pattern, re.I) for kind, pattern in ANNOUNCE.items()}
        self.against = re.compile(AGAINST, re.I)

    def basic(self, text: str) -> Iterator[tuple[str, int, int, bool]]:
        """All spans in the form of a basic kind, and whether they pass its checks."""
        for start, end in _emails(text):
            yield "email", start, end, True
        for match in self.ip.finditer(text):
            parts = [x.lstrip("0") for x in match[0].split(".")]
            yield "ip", *match.span(), all(len(x) <= 3 and int(x or 0) <= 255 for x in parts)
        if self.many_digits.search(text):
            for match in self.digits.finditer(text):
                digits = match[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19:
                    yield "card", *match.span(), _card_is_valid(digits)
        if "+" in text:
            for match in self.phone.finditer(text):
                yield "phone", *match.span(), 9 <= sum(x.isdigit() for x in match[0]) <= 15

    def form(self, kind: str, span: str) -> int:
        """Vote on check digits and value ranges."""
        digits = re.sub("[^0-9]", "", span)
        if kind == "national_id":
            good = digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"
        elif kind == "bank_account":
            code = span.replace(" ", "")
            good = int("".join(str(int(x, 36)) for x in code[4:] + code[:4])) % 97 == 1
        elif kind == "local_phone":
            good = digits[0] not in "01" and digits[3] not in "01"
        elif kind == "email":
            good = span.rpartition(".")[2].isalpha()
        else:
            return 0
        return YES if good else NO

    def word_list(self, kind: str, span: str) -> int:
        """Vote by lists of names, mail hosts and number ranges."""
        if kind == "name":
            first = span.split()[0]
            return YES if first in GIVEN_NAMES else NO if first in NO_NAMES else 0
        if kind == "email":
            box, _, host = span.lower().partition("@")
            return NO if box in SHARED_MAILBOXES else YES if host.startswith(PUBLIC_MAIL) else 0
        if kind == "ip":
            return NO if span.startswith(("0.", "10.", "127.", "192.168.", "255.")) else 0
        if kind == "card":
            return YES if span[0] in "3456" else NO
        return 0

    def find(self, text: str) -> list[tuple[int, int, int, bool, int]]:
        """Spans (kind, start, end, certain, votes) by kind and start."""
        spans = [(*x, True) for x in self.basic(text)]
        taken = bytearray(len(text))
        for _, start, end, passed, _ in spans:
            if passed:
                taken[start:end] = b"\1" * (end - start)
        for kind, pattern in self.more.items():
            if kind == "spelled_email" and "dot" not in text:
                continue
            for match in pattern.finditer(text):
                start, end = match.span()
                if kind == "name" and match[0].split()[0] not in GIVEN_NAMES and not self.announce[kind].search(
                        text, max(0, start - LOOK_BACK), start):
                    continue
                if 1 not in taken[start:end]:
                    taken[start:end] = b"\1" * (end - start)
                    spans.append((kind, start, end, None, False))
        if not spans:
            return []
        starts = np.sort([x[1] for x in spans])
        seen: dict[str, int] = {}
        for _, start, end, *_ in spans:
            seen[text[start:end]] = seen.get(text[start:end], 0) + 1
        found = []
        for kind, start, end, passed, basic in spans:
            span, before = text[start:end], text[max(0, start - LOOK_BACK):start]
            around = text[start - 1:start] + text[end:end + 1]
            votes = ((YES if passed else NO) if basic and kind != "email" else self.form(kind, span),
                     self.word_list(kind, span),
                     YES if self.announce[kind].search(before) else 0,
                     NO if self.against.search(before) else 0,
                     NO if re.search(r"[\w/=_-]", around) else 0)
            near = np.searchsorted(starts, start + 100) - np.searchsorted(starts, start - 100) > 1
            places = (near, not before.rpartition("\n")[2].strip(), seen[span] > 1)
            code = sum(vote << 2 * k for k, vote in enumerate(votes))
            code += sum(int(x) << 2 * len(votes) + k for k, x in enumerate(places))
            found.append((KINDS.index(kind), start, end, basic and passed, code))
        return sorted(found)


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the proposed spans of every whole text, with their votes packed into a number."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SpanFinder()
        names = ("kind", "start", "end", "basic", "votes")
        types = (pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.int32())
        for batch in batches:
            found = [finder.find(text.as_py() or "") for text in batch.column(1)]
            columns = list(zip(*(x for spans in found for x in spans))) or [()] * 5
            structs = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 fields=[pa.field(n, t) for n, t in zip(names, types)])
            offsets = pa.array(np.cumsum([0, *map(len, found)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, structs)], ["doc_id", "spans"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(scan, SCANNED)


def span_probabilities(kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """How probable each vote pattern is to be personal data, by expectation-maximisation.

    ``votes`` has a column per labeler (0: none).  Each kind has its own share of true spans,
    and each labeler its own reliability for each kind; both start from mild
    expectations, worth a few spans, which decide where a table holds hardly any.
    """
    said = votes[:, :, None] == np.arange(3)
    expected = 10 * np.array([[0.5, 0.1, 0.4], [0.5, 0.45, 0.05]])
    true = 1 / (1 + np.exp(-1.5 * ((votes == YES).sum(1) - (votes == NO).sum(1) - 0.5)))
    for _ in range(rounds):
        belief = np.stack([1 - true, true], axis=1)
        score = np.zeros((len(counts), 2))
        for kind in np.unique(kinds):
            rows = kinds == kind
            weight = belief[rows] * counts[rows, None]
            table = np.einsum("rc,rlv->clv", weight, said[rows]) + expected[:, None, :]
            table /= table.sum(axis=2, keepdims=True)
            share = (weight.sum(axis=0) + [6, 4]) / (weight.sum() + 10)
            score[rows] = np.log(share) + np.einsum("rlv,clv->rc", said[rows], np.log(table))
        true = 1 / (1 + np.exp(np.clip(score[:, 0] - score[:, 1], -30, 30)))
    return true


def _features(kinds: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Columns of the classifier: kind, yes and no of each labeler, places."""
    columns = [kinds == k for k in range(len(KINDS))]
    columns += [(codes >> 2 * k & 3) == vote for k in range(len(LABELERS)) for vote in (YES, NO)]
    columns += [(codes >> 2 * len(LABELERS) + k & 1) == 1 for k in range(len(PLACES))]
    return np.stack(columns, axis=1).astype(float)


def train_span_classifier(kinds: np.ndarray, codes: np.ndarray, counts: np.ndarray, steps: int = 25) -> np.ndarray:
    """Weights of a logistic classifier fitted to the estimated probabilities of all vote patterns."""
    votes = np.stack([codes >> 2 * k & 3 for k in range(len(LABELERS))], axis=1)
    target = span_probabilities(kinds, votes, counts)
    x = _features(kinds, codes)
    # Frequent patterns count more, but no kind drowns the others.
    weight = np.sqrt(counts)
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (weight * (target - p)) - 0.1 * weights
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return weights


def _accepts(weights: np.ndarray) -> str:
    """SQL condition on a span ``x`` that the classifier holds it for personal data."""
    kind, votes, places = np.split(weights, [len(KINDS), len(KINDS) + 2 * len(LABELERS)])
    terms = [f"element_at(array({', '.join(f'{w:.6f}D' for w in kind)}), x.kind + 1)"]
    terms += [f"element_at(array(0D, {yes:.6f}D, {no:.6f}D), (shiftright(x.votes, {2 * k}) & 3) + 1)"
              for k, (yes, no) in enumerate(votes.reshape(-1, 2))]
    terms += [f"(shiftright(x.votes, {2 * len(LABELERS) + k}) & 1) * {w:.6f}D" for k, w in enumerate(places)]
    return " + ".join(terms) + " > 0"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All personal data in the whole texts of ``docs``.

    Returns a row per row of ``docs`` with ``doc_id`` and ``spans``: an array of ``kind``,
    ``start``, ``end`` (in characters, end exclusive) and ``basic``, in the order of
    ``KINDS`` and then by ``start``.  Mail and IP addresses, card numbers and
    international phone numbers (``basic``) are always found; names, other numbers and
    street addresses where the trained classifier is more sure than not.  Null and empty
    texts have no spans.  Other columns of ``docs`` are not used.
    """
    scanned = written(scan_personal_data(docs), "proposed-spans")
    patterns = scanned.select(F.explode("spans").alias("x")).groupBy("x.kind", "x.votes").count().orderBy("kind", "votes").collect()
    more = "false"
    if patterns:
        kinds, codes, counts = (np.array(column) for column in zip(*patterns))
        more = f"x.kind >= {len(BASIC_KINDS)} and {_accepts(train_span_classifier(kinds, codes, counts))}"
    names = ", ".join(f"'{k}'" for k in KINDS)
    return scanned.select("doc_id", F.expr(
        f"transform(filter(spans, x -> x.basic or ({more})), x -> struct(element_at(array({names}), x.kind + 1) as kind,"
        " x.start as start, x.end as end, x.basic as basic))").alias("spans"))
