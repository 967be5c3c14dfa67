import random
from collections import Counter
from math import log2
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import functions as F

from panelflow.llm.secrets import find_secrets, random_stretches, redact_secrets, redacted, secret_spans

from .texts import ODD, frame, prose

# All credentials here are made up for the tests.
HEX = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
KEY = "AKIA" + "QWERTYUIOP123456"
MIXED = "kR7xQ2mZ9pLw4TvB8nYc3HsD6gJf"


def test_known_formats_and_random_strings():
    text = f'é password = "hunter22", {KEY} then {HEX} and {MIXED}. token: abc'
    found = [(kind, text[start:end]) for kind, start, end in secret_spans(text)]
    assert found == [("assign", 'password = "hunter22'), ("access", KEY), ("hex", HEX), ("entropy", MIXED)]


def test_a_short_value_ends_the_match_without_a_second_try():
    assert secret_spans("token = token:abcdefgh") == []


def test_random_keys_of_every_alphabet_are_found_whole():
    rng = random.Random(4)
    for alphabet in (ascii_lowercase + digits, ascii_uppercase + "234567", ascii_letters + digits):
        for length, least in ((20, 0.93), (32, 0.98)):
            keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(1000)]
            whole = sum(redacted(f"use {key} here") == "use [SECRET] here" for key in keys)
            assert whole >= least * len(keys)


def test_words_and_numbers_in_addresses_are_no_secrets():
    for text in ("/news/2024/01/election-results-by-district/", "covid19-vaccine-information-sheet", "21st-century-skills-for-students",
                 "internationalization2024"):
        assert secret_spans(text) == []


def test_allowed_strings_are_left_alone():
    for text in ("123e4567-e89b-12d3-a456-426614174000", "sha256-" + MIXED, "Donaudampfschifffahrtsgesellschaft",
                 "path/to/a/very/long/folder/2024/name", "12345678901234567890123", "EXAMPLEkR7xQ2mZ9pLw4TvB8nYc3", prose(5, 40)):
        assert secret_spans(text) == []


def test_entropy_kept_by_counts_equals_a_fresh_count():
    text, limit = "aaaaaaaaaaaaaaaaaaaaaaab" + MIXED + "cccccccccccccccccccccccc", 3.7
    wanted = set()
    for i in range(len(text) - 19):
        shares = [n / 20 for n in Counter(text[i:i + 20]).values()]
        if -sum(p * log2(p) for p in shares) >= limit:
            wanted |= set(range(i, i + 20))
    assert {i for a, b in random_stretches(text, limit) for i in range(a, b)} == wanted


def test_columns_over_odd_texts(spark):
    texts = [*ODD, f"secret={HEX}{HEX} end"]
    rows = frame(spark, texts).select("doc_id", find_secrets(F.col("text")).alias("s"), redact_secrets(F.col("text")).alias("t")).collect()
    for row in rows[:-1]:
        assert not [s for s in row.s if s.kind != "hex"]
    assert rows[0].t is None and rows[1].t == ""
    assert rows[-1].t == "[SECRET] end" and [s.kind for s in rows[-1].s] == ["assign", "hex"]
    assert frame(spark, []).select(find_secrets(F.col("text"))).collect() == []
