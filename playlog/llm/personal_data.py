"""Personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Strict patterns with checks (parts up to 255, Luhn digit, number of digits) find the certain
spans. Further generators propose whatever looks remotely alike, such as phone numbers without a
country code or addresses written with "(at)". A run of numbers is proposed whole and in all its
parts, as a card, an IP address and a phone number; a check that fails refuses only that kind of
that part. A check that holds does not prove a part, since one number in ten has a right Luhn digit
by chance. Boosted trees rate the proposals by their format and by the words before them. They learn
from the proposals of all documents whose nature the checks settle, and from made-up examples of
other formats and of plain numbers. A proposal is added if its score lies
above its kind's limit. The limits are set for high precision on examples that the checks do not
settle, each scored by trees that never saw it, so that they do not move with the number of documents.

Everything is built-in SQL functions, and a document's spans come from its own row: no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm import boosting
from playlog.llm.common import let, table

KINDS = ("email", "ip", "card", "phone")
# Each match starts where its run of characters does, so long runs are read once.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE_PARTS = r"^(?:0*(?:[0-9]|[1-9][0-9]|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"
# Wider proposals: addresses in words, and numbers of seven digits or more in any grouping.
WIDE_EMAIL = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++"
              r"(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]++)++")
NUMBER = r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+"
CUES = {0: "mail|contact|write|schreib|escrib|écri", 1: r"\bip\b|host|server|addr", 2: "card|visa|credit|karte|carte|tarjeta",
        3: "phone|call|tel|fax|mobil|dial|ruf|llam|appel"}
COUNTER_CUES = r"\bpart\b|model|code|order|invoice|isbn|version|date|serial|ticket|article|number(?! is)|\bno\.|\bid\b|\$|€|#"
OPEN, CLOSE = "\u0001", "\u0002"
PRECISION = 0.95
FOLDS = 5
# What an example weighs in the fit, and all documents together.
EXAMPLE_WEIGHT, DOCUMENTS_WEIGHT = 20.0, 600.0
FEATURES = ("kind", "digits", "groups", "mark", "plus", "cue", "counter", "yearly", "plain", "left", "right", "last", "mixed")

# Card numbers in one piece or in the groups that are printed on cards.
CARD_LAYOUT = r"^(?:[0-9]{13,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3}(?:[\x20-][0-9]{1,3})?|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{4,5})$"

# Made-up examples of formats that the checks cannot settle. Braces hold personal data; nothing else is any.
EXAMPLES = [
    "call {614 555 8001} now", "tel. {614-555-8001}", "phone {(614) 555-8001}", "fax: {020 7946 0958}", "mobile {07700 900123}",
    "my phone: {555-867-5309}", "dial {030 12345678}", "{(614) 555-8001} any time", "appel {01 23 45 67 89}", "call {212-555-0147}",
    "call {614-555-8001} {614-555-8002}", "phone {212-555-0101} {212-555-0102} {212-555-0103}", "tel {303-555-0199} {614-555-0123}",
    "fax {212-555-0170} {212-555-0171}", "phone {1.614.555.8001}", "call {1.212.555.0148} now", "tel {1.303.555.0110}",
    "mobile {1.415.555.0132}", "call {614.555.8001}", "phone {0049 30 12345678}", "tel {0033 1 23 45 67 89}", "call {0044 20 7946 0958}",
    "dial {0049 89 1234567}", "fax {0044 20 7946 0111}", "phone {0049 40 87654321}", "call {1-614-555-8001}", "tel {1-212-555-0190}",
    "write to {jo (at) example.com}", "mail {jo [at] example [dot] com}", "contact {jo@ example.com}", "{jo.do (at) example (dot) org}",
    "dinner @ eight. come along", "party @ home. bring cake", "pens @ 0.75 each", "cups @ 3.20 a pair", "tea @ four. be there",
    "apples @ 1.99 each", "lunch @ noon. bring food", "pears @ 2.50 a kilo",
    "on 2016-07-08 10", "from 2016-07-08 to", "date 08.07.2016 10.30", "since 1999 2000 2001", "order 20160708",
    "isbn 978-3-16-148410-0", "version 10.4.2016.1.2", "article 1234567", "ticket 12345678901", "sum 1000000",
    "of 12 345 678 people", "id 9876543210", "serial 123-456-789", "invoice 614 555 8001", "1 2 3 4 5 6 7 8",
    "in 1914-1918 and 1939-1945", "pi is 3.1415926535", "number 4155550100", "card 4111 1111 1111 1112", "visa 5500 0000 0000 0005",
    "pay with 4012 8888 8888 1882 now", "4111-1111-1111-1113", "host 10.0.300.255", "server 192.168.1.256", "ip 172.16.500.1",
    "at 10.20.30.400 there", "values 100 200 300 400 500 600", "2016-07-08 2016-07-09", "12.50 13.75 14.25 15.00",
    "ask {ann (at) example.org}", "{max [at] example.de} knows", "by {info(at)example.com}", "{eva (at) example (dot) net}",
    "see {ben [at] example [dot] org}", "mail {tom @ example.com}", "write to {kim @ example.org}", "contact {lee@ example.net}",
    "to {sam (at) example.com}", "{pat[at]example.org}", "e-mail {joe @ example.com}", "from {amy (at) example.net}",
]

# More of them, made by rule. Cards and phone numbers may stand in a row. The numbers of lists and tables are
# neither, though many of their parts have a right Luhn digit.
_CARDS = ("4111 1111 1111 1111", "5500 0000 0000 0004", "4012 8888 8888 1881", "4242 4242 4242 4242", "5105 1051 0510 5100")
EXAMPLES += [f"{cue} {{{a}}} {{{b}}}" for cue in ("cards", "visa", "credit cards:") for a in _CARDS for b in _CARDS if a != b]
_PHONES = ("614-555-8009", "212-555-0147", "303-555-0198")
EXAMPLES += [f"{cue} {{{a}}} today" for cue in ("call", "my number is", "the number is", "phone", "ring me on") for a in _PHONES]
EXAMPLES += [f"{cue} {{{a}}} {{{b}}}" for cue in ("call", "tel", "phones") for a in _PHONES for b in _PHONES if a != b]
EXAMPLES += [f"{cue} " + " ".join(str(first + step * i) for i in range(12)) for cue in ("in", "years", "the values")
             for first, step in ((1950, 1), (1988, 3), (2001, 2), (1234, 111), (4000, 37), (5021, 13), (3999, 71))]
EXAMPLES += [f"{cue} " + " ".join(str(1000 + seed * 7919 * i * i % 8999) for i in range(1, 13))
             for cue in ("", "rows", "measured") for seed in range(1, 12)]
EXAMPLES += ["my number is {614-555-8001}", "her number is {212-555-0139}", "ring me: {303-555-0177}", "reach me at {415-555-0120}",
             "part 1234-5678-9012", "model 4455-6677-88", "code 123-456-7890", "part 614-555-8001", "parts 1200-3400-5600 here",
             "host {10.0.0.1}", "version 1.2.3.4", "server at {192.168.0.12}", "version 10.4.20.1", "ip {172.16.5.1}", "release 2.10.4.1"]


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of (start, stop, value, before), in code points;
    ``before`` holds up to 24 characters in front of the match."""
    clean = F.when(F.contains(text, F.lit(OPEN)) | F.contains(text, F.lit(CLOSE)),
                   F.translate(text, OPEN + CLOSE, "\u0003\u0003")).otherwise(text)
    parts = F.split(F.regexp_replace(clean, pattern, f"{OPEN}$0{CLOSE}"), OPEN)
    none = F.expr("CAST(array() AS array<struct<start:int,stop:int,value:string,before:string>>)")

    def step(acc, part):
        cut = F.instr(part, CLOSE)
        rest = F.substring(part, cut + 1, F.length(part))
        stop = acc["at"] + F.greatest(cut - 1, F.lit(0))
        one = F.struct(acc["at"].alias("start"), stop.alias("stop"),
                       F.substring(part, F.lit(1), cut - 1).alias("value"), acc["before"].alias("before"))
        return F.struct((stop + F.length(rest)).alias("at"), F.right(rest, F.lit(24)).alias("before"),
                        F.when(cut > 0, F.concat(acc["out"], F.array(one))).otherwise(acc["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), none.alias("out"))
    return F.aggregate(parts, start, step, lambda acc: acc["out"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]++", "")


def _spans(found: Column, kind: int) -> Column:
    return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"], m["stop"]))


def certain_spans(text: Column) -> Column:
    """Array of (kind, start, stop) of what the strict patterns and checks find, by kind and start."""
    none = F.expr("CAST(array() AS array<struct<kind:int,start:int,stop:int>>)")
    email = F.when(F.contains(text, F.lit("@")), _spans(matches(text, EMAIL), 0)).otherwise(none)
    ip = F.filter(matches(text, IP), lambda m: F.rlike(m["value"], F.lit(BYTE_PARTS)))
    long_enough = lambda m: F.length(_digits(m["value"])).between(13, 19)
    card = F.filter(F.filter(matches(text, CARD), long_enough), lambda m: F.call_function("luhn_check", _digits(m["value"])))
    phone = F.filter(matches(text, PHONE), lambda m: F.length(_digits(m["value"])).between(9, 15))
    return F.concat(
        email, F.when(F.rlike(text, F.lit(r"[0-9]\.[0-9]")), _spans(ip, 1)).otherwise(none),
        F.when(F.rlike(text, F.lit(r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]")), _spans(card, 2)).otherwise(none),
        F.when(F.contains(text, F.lit("+")), _spans(phone, 3)).otherwise(none))


def _parts(run: Column) -> Column:
    """Every part of a run of numbers that begins and ends with a whole number and has 7 to 19 digits,
    and what parts it from more numbers to its left and right: 0 if there are none, 1 a blank, 2 a mark."""
    def of(chars):
        digit = lambda i: F.coalesce(F.get(chars, i).between("0", "9"), F.lit(False))
        places = F.sequence(F.lit(0), F.size(chars) - 1)
        starts = F.filter(places, lambda i: digit(i) & ~digit(i - 1))
        stops = F.filter(places, lambda i: digit(i) & ~digit(i + 1))

        def between(i, j):
            first = F.get(starts, i)
            first = F.when(F.get(chars, first - 1).isin("+", "("), first - 1).otherwise(first)
            value = F.array_join(F.slice(chars, first + 1, F.get(stops, j) + 1 - first), "")
            return F.struct((run["start"] + first).alias("start"), (run["start"] + F.get(stops, j) + 1).alias("stop"),
                            value.alias("value"), run["before"].alias("before"),
                            F.when(i == 0, 0).when(F.get(chars, first - 1) == " ", 1).otherwise(2).alias("left"),
                            F.when(j == F.size(stops) - 1, 0).when(F.get(chars, F.get(stops, j) + 1) == " ", 1)
                            .otherwise(2).alias("right"))

        # A part of at most 19 digits has at most 19 numbers.
        upto = lambda i: F.sequence(i, F.least(i + 18, F.size(stops) - 1))
        every = F.flatten(F.transform(F.sequence(F.lit(0), F.size(starts) - 1),
                                      lambda i: F.transform(upto(i), lambda j: between(i, j))))
        return F.filter(every, lambda p: F.length(_digits(p["value"])).between(7, 19))

    return let(F.split(run["value"], ""), of)


def proposals(text: Column) -> Column:
    """Array of everything that looks like personal data: (start, stop), the features, and ``known``:
    whether the checks find it right or wrong, null if they do not settle it."""
    def describe(m, number=None):
        mail = number is None
        value, digits = m["value"], _digits(m["value"])
        n = F.length(digits)
        plus = F.startswith(value, F.lit("+"))
        kind = F.lit(0 if mail else number)
        whole = F.lit(True) if mail else (m["left"] == 0) & (m["right"] == 0)
        groups = F.size(F.split(value, "[^0-9]+"))
        mark = (F.when(F.contains(value, F.lit("(")), 4).when(F.contains(value, F.lit("-")), 3)
                .when(F.contains(value, F.lit(".")), 2).when(F.contains(value, F.lit(" ")), 1).otherwise(0))
        before = F.lower(m["before"])
        cue = F.lit(False)
        for k, words in CUES.items():
            cue = F.when(kind == k, F.rlike(before, F.lit(words))).otherwise(cue)
        yearly = F.rlike(value, F.lit(r"(?:^|[^0-9])(?:19|20)[0-9]{2}(?:[^0-9]|$)"))
        known = {None: lambda: F.when(F.rlike(value, F.lit("^" + EMAIL + "$")), True), 1: lambda: F.when(~F.rlike(value, F.lit(BYTE_PARTS)), False),
                 2: lambda: F.when(~(F.rlike(value, F.lit(CARD_LAYOUT)) & F.call_function("luhn_check", digits)), False)
                 .when(whole, True),
                 3: lambda: F.when(plus & whole & n.between(9, 15), True)}[number]()
        marks = F.array_distinct(F.filter(F.split(value, "[0-9()+]+"), lambda x: x != ""))
        # An address has no neighbours that count; its one oddity is a blank after a dot.
        side = lambda name: F.contains(value, F.lit(". ")).cast("int") if mail else m[name]
        as_int = lambda c: c.cast("int")
        return F.struct(m["start"], m["stop"], kind.alias("kind"), F.least(n, F.lit(20)).alias("digits"),
                        F.least(groups, F.lit(7)).alias("groups"), mark.alias("mark"),
                        F.when(plus, 1).when(F.startswith(value, F.lit("00")), 2).otherwise(0).alias("plus"),
                        as_int(cue).alias("cue"), as_int(F.rlike(before, F.lit(COUNTER_CUES))).alias("counter"),
                        as_int(yearly).alias("yearly"), as_int(F.contains(value, F.lit("@"))).alias("plain"),
                        side("left").alias("left"), side("right").alias("right"),
                        F.least(F.length(F.regexp_extract(value, "[0-9]*$", 0)), F.lit(9)).alias("last"),
                        as_int(F.size(marks) > 1).alias("mixed"), known.alias("known"))

    fields = ",".join(f"{c}:int" for c in ("start", "stop", *FEATURES))
    none = F.expr(f"CAST(array() AS array<struct<{fields},known:boolean>>)")
    mails = F.transform(matches(text, WIDE_EMAIL), lambda m: describe(m))
    # As an IP address only four numbers with dots, as a card 13 digits or more, as a phone number all but the longest.
    fits = {1: lambda p: F.rlike(p["value"], F.lit(r"^[0-9]++(?:\.[0-9]++){3}$")) & (p["left"] + p["right"] == 0),
            2: lambda p: (F.length(_digits(p["value"])) >= 13) & ~F.startswith(p["value"], F.lit("+")),
            3: lambda p: F.length(_digits(p["value"])) <= F.when(F.startswith(p["value"], F.lit("00")), 17).otherwise(15)}
    described = lambda found, k: F.transform(found, lambda p: describe(p, k))
    parts = F.flatten(F.transform(matches(text, NUMBER), _parts))
    numbers = let(parts, lambda all: F.concat(*(described(F.filter(all, fit), k) for k, fit in fits.items())))
    return F.concat(F.when(F.rlike(text, F.lit(r"@|[(\[]at[)\]]")), mails).otherwise(none),
                    F.when(F.rlike(text, F.lit(r"[0-9](?:[\x20().-]{0,2}[0-9]){6}")), numbers).otherwise(none))


class SpanModel:
    """Boosted trees over proposals and the score from which on each kind is accepted.

    ``settled`` counts the documents' proposals (features, examples, positives); only their proportions
    matter. ``examples`` are (features, fold, truth, whether the checks leave it open, weight).
    """

    def __init__(self, settled: boosting.Counts, examples: list[tuple[tuple[int, ...], int, bool, bool, float]],
                 precision: float = PRECISION):
        share = DOCUMENTS_WEIGHT / max(1.0, sum(n for _, n, _ in settled))
        known = sorted((x, n * share, pos * share) for x, n, pos in settled)

        def fit(left_out):
            made = defaultdict(lambda: [0.0, 0.0])
            for x, fold, truth, _, w in examples:
                if fold != left_out:
                    made[x][0] += EXAMPLE_WEIGHT * w
                    made[x][1] += EXAMPLE_WEIGHT * w * truth
            return boosting.fit(known + [(x, n, pos) for x, (n, pos) in sorted(made.items())])

        self.trees = fit(None)
        scored = []
        for k in range(FOLDS):
            trees = fit(k)
            scored += [(x[0], boosting.log_odds(trees, x), w, w * truth) for x, fold, truth, is_open, w in examples
                       if fold == k and is_open]
        # A proposal must be more likely right than wrong, however precise the lower ones seem as a whole.
        self.limits = [max(0.0, boosting.precise_limit([s[1:] for s in scored if s[0] == k], precision, least=3))
                       for k in range(len(KINDS))]

    def rating(self, proposal: Column) -> Column:
        """The score of an accepted proposal, above all others if the checks confirm it; null if it is refused."""
        score = boosting.log_odds_column(self.trees, lambda i: proposal[FEATURES[i]])
        limit = F.element_at(F.array(*map(F.lit, self.limits)), proposal["kind"] + 1)
        return F.when(proposal["known"], 1e3).when(proposal["known"].isNull(), let(score, lambda s: F.when(s >= limit - 1e-9, s)))


def fit_span_model(docs: DataFrame, text: str = "text", precision: float = PRECISION) -> SpanModel:
    """Learn from all proposals of all documents that the checks settle, and from the examples.

    What reaches the driver is one count for each combination of the features, which are bounded.
    """
    features = [F.col(f"p.{f}").alias(f) for f in FEATURES]
    made = docs.sparkSession.createDataFrame(
        [(i, re.sub("[{}]", "", e), [[m.start() - 2 * k, m.end() - 2 * k - 2] for k, m in enumerate(re.finditer("{[^}]*}", e))])
         for i, e in enumerate(EXAMPLES)], "i int, text string, marked array<array<int>>")
    right = F.array_contains("marked", F.array("p.start", "p.stop"))
    examples = made.select("i", "marked", F.explode(proposals(F.col("text"))).alias("p")).select(
        *features, "i", F.coalesce("p.known", right).alias("truth"), F.col("p.known").isNull().alias("open"))
    settled = docs.select(F.explode(proposals(F.col(text))).alias("p")).where("p.known IS NOT NULL")
    counts = settled.groupBy(*features).agg(F.count("*").alias("n"), F.count_if("p.known").alias("pos"))
    x = lambda r: tuple(r[:len(FEATURES)])
    examples = examples.sort("i").collect()
    # A line with many proposals, such as a list of numbers, weighs as much as one with four.
    weight = {i: min(1.0, 4 / n) for i, n in Counter(r["i"] for r in examples).items()}
    return SpanModel([(x(r), float(r["n"]), float(r["pos"])) for r in counts.collect()],
                     [(x(r), r["i"] % FOLDS, r["truth"], r["open"], weight[r["i"]]) for r in examples], precision)


def find_personal_data(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """``docs`` with ``certain_spans`` and ``spans``: arrays of (kind, start, stop), sorted.

    ``kind`` is a position in KINDS; positions count code points from 0 and ``stop`` is exclusive.
    ``spans`` holds the certain ones and the accepted proposals that touch none of them. Null and
    empty texts have no spans. Columns of ``docs`` with these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    docs = docs.drop("certain_spans", "spans").withColumn("certain_spans", certain_spans(whole))
    apart = lambda p: ~F.exists("certain_spans", lambda c: (c["start"] < p["stop"]) & (p["start"] < c["stop"]))
    rated = F.transform(F.filter(proposals(whole), apart), lambda p: F.struct(
        p["start"].alias("start"), (-model.rating(p)).alias("rank"), p["stop"].alias("stop"), p["kind"].alias("kind")))
    none = F.expr("CAST(array() AS array<struct<kind:int,start:int,stop:int>>)")
    # From left to right, the best of those that begin at a place and touch none before it.
    take = lambda acc, p: F.when(p["start"] < acc["at"], acc).otherwise(F.struct(p["stop"].alias("at"), F.concat(
        acc["out"], F.array(F.struct(p["kind"].alias("kind"), p["start"].alias("start"), p["stop"].alias("stop")))).alias("out")))
    added = F.aggregate(F.array_sort(F.filter(rated, lambda p: p["rank"].isNotNull())),
                        F.struct(F.lit(0).alias("at"), none.alias("out")), take, lambda acc: acc["out"])
    return docs.withColumn("spans", F.sort_array(F.concat("certain_spans", added)))


def redact(text: Column, spans: Column) -> Column:
    """The text with its spans replaced by the name of their kind in brackets; spans that overlap an
    earlier one are merged into it."""
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    by_start = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["stop"], s["kind"])))

    def step(acc, s):
        fresh = F.array(F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.element_at(names, s["kind"] + 1))
        return F.struct(F.greatest(acc["at"], s["stop"]).alias("at"),
                        F.when(s["start"] >= acc["at"], F.concat(acc["out"], fresh)).otherwise(acc["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<string>)").alias("out"))
    join = lambda acc: F.concat(F.array_join(acc["out"], ""), F.substring(text, acc["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(by_start, start, step, join)).otherwise(text)


def written_spans(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, joined with commas."""
    names = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["stop"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: doc_id, the number of certain spans of each kind, the SHA-256
    of their list, and the list of all spans."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_span_model(docs))
    n = lambda kind: F.size(F.filter("certain_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(n(i).alias(f"n_{k}") for i, k in enumerate(KINDS)),
                        F.sha2(written_spans(F.col("certain_spans")), 256).alias("base_sha256"),
                        written_spans(F.col("spans")).alias("spans"))
