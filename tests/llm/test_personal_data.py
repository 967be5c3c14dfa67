"""Personal data: known formats against plain Python, and what the judge adds to them."""

import re

import pytest
from pyspark.sql import functions as F

from panelflow.llm.personal_data import KINDS, find_personal_data, train_judge

from .texts import ODD, frame, prose

# Made up for the test; the card numbers are public test numbers, valid or with a wrong last digit.
TEXTS = [
    "é ann.b@mail.example.org, 10.20.30.40 or 300.1.1.1; 4111 1111 1111 1111 and +1 (202) 555-0143.",
    "a@b.c@d.e _x@y.z x@y x@y..z .@-.- 1.2.3.4.5.6.7.8 01.002.3.255 1.2.3.256", "4111-1111-1111-1111-1 4111111111111111 4111 1111 1111 1112",
    "+12 +1234567890 +1234567890123456 +1 2 3 4 5 6 7 8 9 0 tel+49(30)1234-567.", "5500 0000 0000 0004, 12/26 5500.0000.0000.0004", *ODD, prose(1),
]
ADDED = {
    "visa 4111  1111  1111  1111": [("card", "4111  1111  1111  1111")],
    "visa 4111  1111  1111  1112": [],
    "card 4111 1111 1111 1111 12/26": [("card", "4111 1111 1111 1111")],
    "415-555-2671 415-555-2672": [("phone", "415-555-2671"), ("phone", "415-555-2672")],
    "please contact anna12 at mail dot com": [("email", "anna12 at mail dot com")],
    "The order 20240117 of 2023 had 12 parts, isbn 978-3-16-148410-0.": [],
    "555-123-4567x@y.zz": [("email", "555-123-4567x@y.zz")],
    "12 345 " * 500: [],
}


def luhn(number):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(n - 9 if n > 9 else n for n in twice) % 10 == 0


def known_formats(text):
    """The same formats in plain Python."""
    def digits(found):
        return re.sub("[^0-9]", "", found)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    spans = [(m.start(), KINDS.index(kind), kind, m.end()) for kind, (pattern, holds) in rules.items()
             for m in re.finditer(pattern, text or "") if holds(m.group())]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@pytest.fixture(scope="module")
def judge(spark):
    return train_judge(spark)


def test_known_formats_equal_plain_python_and_stay(spark, judge):
    known, found = find_personal_data(F.col("text"), judge)
    texts = [*TEXTS, *TEXTS[:3]]
    rows = frame(spark, texts).select("doc_id", known.alias("known"), found.alias("found")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [tuple(s) for s in row.known] == known_formats(texts[row.doc_id])
        assert set(row.known) <= set(row.found)
    assert frame(spark, []).select(found).collect() == []


def test_numbers_and_addresses_in_other_formats(spark, judge):
    _, found = find_personal_data(F.col("text"), judge)
    for row in frame(spark, list(ADDED)).select("text", found.alias("found")).collect():
        assert [(s.kind, row.text[s.start:s.end]) for s in row.found] == ADDED[row.text], row.text
