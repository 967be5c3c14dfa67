"""Find personal data: e-mail addresses, IP addresses, card and phone numbers.

Strings in a well-known format are taken as they are. Generators with high
recall then propose other places: spelled-out addresses, and every part of a
run of digits that begins and ends at a separator, as a phone number and, if
its checksum holds, as a card number. Boosted trees score a proposal by its format and what comes before it,
and a threshold, calibrated to a wanted precision on rows kept out of the fit,
decides. Of numbers that overlap, the one with the higher score stays.

All is done by column expressions within a row; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .boosting import fit_trees
from .common import let
from .spans import matches, running_totals

KINDS = ("email", "ip", "card", "phone")

# Formats that need no judgement. The leading conditions only keep the search from trying every place within a run.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
OCTETS = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$"

# Proposals: an address with its signs spelled out, and digits with what may separate them, other than those of an address.
AT, DOT = r"\x20?(?:@|[\[(]\x20?at\x20?[\])]|\x20at\x20)\x20?", r"\x20?(?:\.|[\[(]\x20?(?:dot|\.)\x20?[\])]|\x20dot\x20)\x20?"
SPELLED_EMAIL = rf"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{{1,64}}+{AT}[a-z0-9-]{{1,63}}+(?:{DOT}[a-z0-9-]{{2,63}}+){{1,4}}"
SPELLED_IP = rf"(?i)(?<![0-9.])[0-9]{{1,3}}+(?:{DOT}[0-9]{{1,3}}+){{3}}(?![0-9])"
QUAD = r"(?![0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]))"
DIGIT_RUN = (rf"(?<![A-Za-z0-9_@(+]){QUAD}[+(]?[0-9]++(?:[\x20().-]{{1,3}}{QUAD}[0-9]++)*+"
             r"(?![A-Za-z0-9._%+-]{0,64}@)")
DIGITS, MOST_GROUPS = {"card": (13, 19), "phone": (7, 15)}, 8
CONTEXT = 24

WORDS_BEFORE = {
    "mail_word": r"(?i)\b(?:e-?mail|mail|contact|write|reach)\b",
    "phone_word": r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax|whatsapp|sms)\b",
    "card_word": r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|payment)\b",
    "address_word": r"(?i)\b(?:ip|address|host|server|login|client)\b",
    "other_word": r"(?i)\b(?:order|invoice|isbn|version|part|item|page|total|ref|no|id|serial|sku|since|in|from)\b",
}


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn_holds(number: Column) -> Column:
    return F.coalesce(F.call_function("luhn_check", number), F.lit(False))


def features(kind: Column, found: Column, before: Column) -> dict[str, Column]:
    """What the trees see of a proposal: its format, and which words come shortly before it."""
    number = digits(found)
    columns = {
        "is_email": kind == "email", "is_ip": kind == "ip", "is_card": kind == "card",
        "spelled_sign": found.rlike(r"(?i)[\[(]\x20?(?:at|dot|\.)\x20?[\])]|\x20(?:at|dot)\x20"),
        "known_ending": found.rlike(r"(?i)(?:\.|dot[\])]?)\x20?(?:com|org|net|edu|gov|io|de|fr|es|uk|info)$"),
        "bracket": found.rlike(r"^\+?[0-9]*\x20?\([0-9]{2,5}\)"),
        "luhn": luhn_holds(number),
        "octets": F.regexp_replace(found, r"(?i)[^0-9]+", ".").rlike(OCTETS),
        "money": before.rlike(r"[$€£#]\x20?$"),
        "cut": before.rlike(r"[0-9][().-]$"), "next_number": before.rlike(r"[0-9]\x20{1,3}$"),
        "three_three_four": found.rlike(r"^\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}$"), "plus": found.startswith("+"),
        "blank_and_hyphen": found.rlike(r"[0-9]-[0-9]") & found.rlike(r"[0-9]\x20+[0-9]"),
    } | {name: before.rlike(words) for name, words in WORDS_BEFORE.items()}
    counted = {"digits": F.length(number), "groups": F.size(F.split(found, "[^0-9]+")), "characters": F.length(found)}
    return {name: c.cast("double") for name, c in (columns | counted).items()}


def training_rows(spark: SparkSession, rows: int) -> DataFrame:
    """Invented proposals with their label, equally many of each template.

    D stands for a random digit, V and X for a last digit that makes the card checksum hold or fail.
    """
    templates = [  # (kind, label, what comes before, the string)
        *[("email", 1, b, s) for b in ("write to", "my e-mail is", "contact", "and then")
          for s in ("annaDD at mail dot com", "joe.DD [at] post [dot] org", "mariaDD(at)web.de", "k.D @ office.net")],
        *[("email", 0, b, s) for b in ("we met", "look", "he stood", "prices")
          for s in ("us at noon dot matrix", "stay at home . then", "open at eight . closed", "sold at D.DD", "she at home. It", "th at work. Es")],
        *[("ip", 1, b, s) for b in ("login from host", "server", "his address was", "seen")
          for s in ("1DD[.]1DD[.]D[.]DD", "DD dot DD dot D dot 1DD", "10 . D . D . 1DD")],
        *[("ip", 0, b, s) for b in ("version", "part no", "sections", "total")
          for s in ("D . D . D . 9DD", "D dot 8DD dot 7DD dot D", "9DD . D . DD . D")],
        *[("phone", 1, b, s) for b in ("call me, phone", "tel", "mobile:", "fax")
          for s in ("(DDD) DDD-DDDD", "0DDD DDDDDDD", "DDD-DDD-DDDD", "00DD DDD DDDDDD", "DDD.DDD.DDDD")],
        *[("phone", 1, b, s) for b in ("", "or", "DDD-DDD-DDDD", "+1 (DDD) DDD-DDDD")
          for s in ("DDD-DDD-DDDD", "(DDD) DDD-DDDD", "+1 (DDD) DDD-DDDD", "+DD DDD DDDDDDD")],
        *[("phone", 0, b, s) for b in ("", "tel") for s in ("+1 (DDD) DDD", "+DD DDD DDD", "+1 DDD DDD-DDDD DDD")],
        *[("phone", 0, b, s) for b in ("order no", "from", "total", "isbn", "version", "of", "in", "")
          for s in ("DDDD-DDDD", "DDDDDDDDDD", "DDD-D-DD-DDDDDD-D", "20DD-0D-DD", "DDDDDDDD", "DD.DD.20DD", "D DDD DDD", "DDD DD DDDD DD")],
        *[("phone", 0, b, s) for b in ("tel DDD-", "isbn DDD-D-", "visa DDDD", "call DDD DDDD", "phone (DDD)")
          for s in ("DDD-DDDD", "DDD-DDDD DDD", "DDD DDDD", "DDDD DDD-DDD", "DDDD DDDD DDDD", "DD-DDDDDD-D")],
        *[("phone", 0, b, s) for b in ("phone", "tel", "visa", "card") for s in ("DDD-DDD-DDDD DDD", "DDDD  DDDD  DDDD", "DDDD DDDD DDDD")],
        *[("card", 1, b, s) for b in ("credit card", "visa", "payment by card:")
          for s in ("DDDD.DDDD.DDDD.DDDV", "DDDD  DDDD  DDDD  DDDV", "DDDDDDDDDDDDV", "DDDD  DDDDDD  DDDDV")],
        *[("card", 0, b, s) for b in ("credit card", "visa", "order no", "serial", "ref", "of", "item", "")
          for s in ("DDDD.DDDD.DDDD.DDDX", "DDDD  DDDD  DDDD  DDDX", "DDDDDDDDDDDDX", "DDDD-DDDD-DDDD-DDDX", "DDD-D-DD-DDDDDD-X", "DDDDDDDDDDDDDDDDDDX")],
        *[("card", 0, b, s) for b in ("isbn", "order no", "serial", "tel DDD-", "visa DDDD")
          for s in ("DDD-D-DD-DDDDDD-V", "DDDDDDDDDDDDV", "DDDD DDDD DDD-DDV")],
    ]
    of = F.array(*(F.struct(F.lit(k).alias("kind"), F.lit(float(y)).alias("label"), F.lit(b if b.endswith("-") else b + " ").alias("before"),
                            F.lit(s).alias("template")) for k, y, b, s in templates))
    digit = lambda c, i: F.when(c == "D", F.pmod(F.xxhash64("id", i), F.lit(10)).cast("string")).otherwise(c)
    filled = lambda template: F.array_join(F.transform(F.split(template, ""), digit), "")
    last = F.array(*map(F.lit, "0123456789"))
    ends = lambda found, mark, holds: F.when(found.contains(mark), F.replace(found, F.lit(mark), F.get(
        F.filter(last, lambda d: luhn_holds(digits(F.replace(found, F.lit(mark), d))) == holds), F.lit(0)))).otherwise(found)
    return (spark.range(0, rows, 1, 4).select("id", F.get(of, (F.col("id") % len(templates)).cast("int")).alias("t"))
            .select("id", "t.kind", "t.label", filled(F.col("t.before")).alias("before"), filled(F.col("t.template")).alias("found"))
            .withColumn("found", ends(ends(F.col("found"), "V", True), "X", False)))


@dataclass(frozen=True)
class Judge:
    """Scores proposals and holds the least score to accept, by kind."""

    probability: Callable[[list[Column]], Column]
    limits: dict[str, float]

    def score(self, kind: Column, found: Column, before: Column) -> Column:
        """The probability of a proposal, or 0 if it is below its kind's limit."""
        limit = F.element_at(F.create_map(*[F.lit(v) for pair in self.limits.items() for v in pair]), kind)

        def judged(s: Column) -> Column:
            columns = list(features(kind, s["found"], s["before"]).values())
            return let(F.array(*columns), lambda f: self.probability([F.get(f, F.lit(i)) for i in range(len(columns))]))

        return let(let(F.struct(found.alias("found"), before.alias("before")), judged), lambda p: F.when(p >= limit, p).otherwise(0.0))

    def accepts(self, kind: str, found: Column, before: Column) -> Column:
        return self.score(F.lit(kind), found, before) > 0


def train_judge(spark: SparkSession, rows: int = 6000, precision: float = 0.98) -> Judge:
    """Fit the trees on three quarters of ``rows`` invented proposals and calibrate the limits on the rest.

    A kind's limit is the lowest score above which the share of personal data
    is at least ``precision``; a kind that never gets there accepts nothing.
    """
    data = training_rows(spark, rows)
    named = features(F.col("kind"), F.col("found"), F.col("before"))
    data = data.select("id", "kind", "label", *(c.alias(name) for name, c in named.items()))
    kept_out = F.pmod(F.xxhash64("id"), F.lit(4)) == 0
    probability = fit_trees(data.where(~kept_out), list(named), "label")
    scored = data.where(kept_out).select("kind", "label", (F.floor(1000 * probability([F.col(n) for n in named])) / 1000).alias("score"))
    limits = dict.fromkeys(KINDS, 2.0)
    right, seen = dict.fromkeys(KINDS, 0.0), dict.fromkeys(KINDS, 0)
    steps = scored.groupBy("kind", "score").agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("n"))
    for step in steps.orderBy(F.desc("score")).collect():  # at most 1001 scores a kind
        right[step.kind] += step.right
        seen[step.kind] += step.n
        if right[step.kind] >= precision * seen[step.kind]:
            limits[step.kind] = step.score
    return Judge(probability, limits)


def known_formats(text: Column) -> list[Column]:
    """The spans in a well-known format, an array for each kind."""
    count = lambda found: F.length(digits(found))
    return [
        matches(text, EMAIL, "email"),
        matches(text, IP, "ip", lambda found: found.rlike(OCTETS)),
        matches(text, CARD, "card", lambda found: count(found).between(14, 19) & luhn_holds(digits(found))),
        matches(text, PHONE, "phone", lambda found: count(found).between(10, 15)),
    ]


def numbers_within(text: Column, run: Column, judge: Judge) -> Column:
    """The card and phone numbers that the judge accepts within a run of digits, but for those in a known format."""
    def chosen(own: Column) -> Column:
        # Known numbers take part with the highest score, so that nothing that overlaps them stays.
        known = F.transform(F.concat(*known_formats(own)[2:]), lambda s: F.struct(
            s["start"].alias("start"), F.lit(-2.0).alias("against"), s["end"].alias("end"), F.lit("").alias("kind")))
        return let(matches(own, "[0-9]+", ""), lambda groups: let(running_totals(
            F.transform(groups, lambda g: g["end"] - g["start"])), lambda totals: apart(F.concat(known, judged(own, groups, totals)))))

    def judged(own: Column, groups: Column, totals: Column) -> Column:
        parts = F.flatten(F.transform(groups, lambda g, i: F.transform(F.slice(groups, i + 1, MOST_GROUPS), lambda h, k: F.struct(
            F.when((g["start"] > 0) & F.substring(own, g["start"], F.lit(1)).isin("(", "+"), g["start"] - 1).otherwise(g["start"]).alias("start"),
            h["end"].alias("end"), (F.get(totals, i + k) - F.get(totals, i) + g["end"] - g["start"]).alias("digits")))))
        return F.filter(F.concat(*(scored(own, parts, kind, *limits) for kind, limits in DIGITS.items())), lambda p: p["against"] < 0)

    def scored(own: Column, parts: Column, kind: str, low: int, high: int) -> Column:
        found = lambda p: F.substring(own, p["start"] + 1, p["end"] - p["start"])
        score = lambda p: judge.score(F.lit(kind), found(p), before(p["start"]))
        able = lambda p: p["digits"].between(low, high) & (luhn_holds(digits(found(p))) if kind == "card" else F.lit(True))
        return F.transform(F.filter(parts, able), lambda p: F.struct(
            p["start"].alias("start"), (-score(p)).alias("against"), p["end"].alias("end"), F.lit(kind).alias("kind")))

    def before(start: Column) -> Column:
        at = run["start"] + start
        return F.substring(text, F.greatest(at - CONTEXT, F.lit(0)) + 1, F.least(at, F.lit(CONTEXT)))

    def apart(found: Column) -> Column:
        """By start, each is compared with the last one that stays; if they overlap, the lower score goes."""
        def step(kept: Column, p: Column) -> Column:
            last = F.get(kept, F.size(kept) - 1)
            free = (F.size(kept) == 0) | (p["start"] >= last["end"])
            return (F.when(free, F.array_append(kept, p))
                    .when(p["against"] < last["against"], F.array_append(F.slice(kept, 1, F.size(kept) - 1), p)).otherwise(kept))

        none = F.array().cast("array<struct<start:int,against:double,end:int,kind:string>>")
        return F.aggregate(F.sort_array(found), none, step)

    spans = let(F.substring(text, run["start"] + 1, run["end"] - run["start"]), chosen)
    return F.transform(F.filter(spans, lambda s: s["kind"] != ""), lambda s: F.struct(
        s["kind"].alias("kind"), (run["start"] + s["start"]).alias("start"), (run["start"] + s["end"]).alias("end")))


def proposals(text: Column, judge: Judge) -> list[Column]:
    """The proposed spans that the judge accepts, an array for each generator."""
    known = rf"@[A-Za-z0-9-]+\.[A-Za-z0-9]|{IP}"
    spelled = [matches(text, pattern, kind, lambda found: ~found.rlike(known),
                       lambda found, before, kind=kind: judge.accepts(kind, found, before), CONTEXT)
               for kind, pattern in (("email", SPELLED_EMAIL), ("ip", SPELLED_IP))]
    least = min(low for low, _ in DIGITS.values())
    runs = matches(text, DIGIT_RUN, "", lambda found: F.length(digits(found)) >= least)
    return [*spelled, F.flatten(F.transform(runs, lambda run: numbers_within(text, run, judge)))]


def find_personal_data(text: Column, judge: Judge) -> tuple[Column, Column]:
    """(spans in a well-known format, all spans) of a text column, by start, then in the order of KINDS.

    Spans are (kind, start, end) in code points; those of different generators
    may overlap. Null has none. A text is searched whole, however long it is,
    and each row on its own: repeated rows have the same spans, and an empty
    table gives none.
    """
    rank = lambda s: F.struct(s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"),
                              s["kind"].alias("kind"), s["end"].alias("end"))
    in_order = lambda spans: F.transform(F.sort_array(F.transform(spans, rank)), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    known = F.concat(*known_formats(text))
    return in_order(known), in_order(F.concat(known, *proposals(text, judge)))
