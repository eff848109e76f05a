"""Personal data in text: e-mail and IP addresses, payment cards and phone numbers.

Strict formats are found by patterns and checks, such as the check digit of cards. Those spans always
stand. Beyond them, wide patterns propose further, overlapping spans: what a check has turned down,
numbers in groups without a country code, addresses written with "at" and "dot". Boosted trees judge
them by their format and the text around them, never by the checks themselves. They learn from two
sources: all numbers of the corpus that passed or failed a check, and made-up phrases that hold such
addresses and numbers or only look like it. Spans with equal features are one training row with their
number as its weight, so no span has to be left out. The probability from which a proposal counts is set so
that few of the harmless ones in held-out rows would pass.

Positions are in code points, ends exclusive. Null and empty texts have no spans. Rows that repeat a
doc_id give one result row with the spans of all of them.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from random import Random

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm.rows import free_name, with_row_keys

KINDS = ["email", "ip", "card", "phone"]
#: Of held-out proposals that failed a check, at most this share may pass the threshold.
MOST_FALSE = 0.01

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WIDE = [
    ("email", re.compile(r"\b[A-Za-z0-9._%+-]{1,64}(?: at | ?[\[(]at[\])] ?)[A-Za-z0-9-]{1,63}(?: dot | ?[\[(]dot[\])] ?|\.)[A-Za-z]{2,10}\b")),
    ("phone", re.compile(r"(?<![0-9+])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ /-])[0-9]{3,4}[ -][0-9]{3,5}(?![0-9])")),
]
_CLUES = {
    "email": re.compile(r"mail|contact|write|from|to:", re.I), "ip": re.compile(r"\bip\b|host|server|address", re.I),
    "card": re.compile(r"card|visa|master|payment|credit", re.I), "phone": re.compile(r"phone|\btel|call|mobile|fax|ring|dial|reach", re.I)}
#: What numbers that are no phone numbers follow.
_COUNTED = re.compile(r"\b(?:pages?|pp?|isbn|issn|orders?|no|nr|vol|sections?|items?|lines?|rooms?|parts?|between|from|about|scored|id|invoice|chapter|table|model|serial)\b[.:# ]*$", re.I)

#: Phrases for training: {} stands for a made-up address or number, of which the second group only has the look.
_PERSONAL = {
    "email": ["{0} at {1} dot {2}", "write to {0} at {1} dot {2} for more", "{0} [at] {1} [dot] {2}", "{0}(at){1}(dot){2}", "contact {0} (at) {1}.{2}", "e-mail: {0} at {1}.{2}",
              "mail {0} at {1}.{2} today", "my address is {0} at {1} dot {2}", "ask {0} at {1} dot {2}, please"],
    "phone": ["call {0} {1} {2}", "tel. ({0}) {1} {2}", "phone: {0}/{1} {2}", "fax {0}-{1}-{2}", "mobile {0} {1} {2}, evenings", "my number is ({0}) {1} {2}", "reach us under {0} {1} {2}", "ring {0}-{1} {2}"]}
_HARMLESS = {
    "email": ["we {3} at {4}.{5} it was", "{3} at {1}.{2} today", "{3} at {4}.{6}", "it was {3} at {4}.{5} came", "read {3} at {1}.{2}", "all {3} at {1}.{2} since", "{3} at {4}.{6} and more", "They {3} at {4}.{5}"],
    "phone": ["see pages {0}-{1} {2}", "pp. {0}-{1} {2}", "ISBN {0}-{1}-{2}", "order {0} {1} {2} has left", "between {0} {1} {2} and more", "items {0}-{1} {2}", "{0} {1} {2} people came", "the years {0}-{1} {2}", "scored {0}-{1} {2}"]}
_FILLERS = [
    ["jane", "john.smith", "info", "m_keller", "sales7", "tom", "office", "a.b.lee"], ["example", "mail", "acme-corp", "uni", "amazon", "post", "web2"],
    ["com", "org", "net", "de", "io"], ["met", "sold", "look", "available", "arrived", "aimed", "stayed", "more", "hosted", "shown", "laughed", "works", "back"],
    ["noon", "home", "six", "users", "work", "once", "school", "night", "least"], ["Then", "We", "After", "She", "The"], ["page", "they", "it", "so", "and"]]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """As one pattern would find them, but in time proportional to the text."""
    done = at = 0
    while (at := text.find("@", at)) >= 0:
        first = at
        while first > done and _LOCAL.match(text[first - 1]):
            first -= 1
        domain = _DOMAIN.match(text, at) if first < at else None
        if domain:
            yield first, domain.end()
            done = domain.end()
        at = domain.end() if domain else at + 1


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = "0246813579"
    return sum(int(doubled[int(d)] if i % 2 else d) for i, d in enumerate(reversed(digits))) % 10 == 0


def strict_spans(text: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """Spans (start, end, kind) that pass their kind's check, and those that fail it."""
    good = [(a, b, "email") for a, b in _emails(text)]
    failed = []
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        for found in pattern.finditer(text):
            digits = re.sub(r"[^0-9]", "", found[0])
            if kind == "ip":
                passed = all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split("."))
            else:
                passed = 12 <= len(digits) <= 19 and passes_luhn(digits) if kind == "card" else 9 <= len(digits) <= 15
            (good if passed else failed).append((*found.span(), kind))
    return good, failed


def _features(text: str, start: int, end: int, kind: str) -> list[float]:
    value, before, after = text[start:end], text[max(0, start - 30) : start], text[end : end + 10]
    groups = re.findall(r"[0-9]+", value)
    return [
        *(float(kind == k) for k in KINDS), float(end - start), float(sum(map(len, groups))), float(len(groups)),
        float(max(map(len, groups), default=0)), float(min(map(len, groups), default=0)), float(value.count(" ")), float(value.count("-")), float(value.count(".")),
        float("(" in value), float(bool(_CLUES[kind].search(before))), float(before[-1:].isalnum()), float(after[:1].isalnum()), float(bool(re.search(r"[0-9]", before[-3:] + after[:3]))),
        float(bool(re.search(r" dot |[\[(](?:at|dot)[\])]", value))), float(bool(_COUNTED.search(before))), float(value[value.rfind(".") + 1 :][:1].isupper())]


def training_phrases(each: int = 60) -> list[tuple[list[float], float]]:
    """Features and labels of the spans in made-up phrases: 1 for personal data, 0 for what only looks like it."""
    random, found = Random(1), []
    for label, phrases in ((1.0, _PERSONAL), (0.0, _HARMLESS)):
        for kind, pattern in _WIDE:
            for phrase in phrases[kind] * each:
                fillers = [random.choice(f) for f in _FILLERS] if kind == "email" else [str(random.randrange(10 ** (n - 1), 10**n)) for n in (random.choice((2, 3, 4, 5)), random.choice((3, 4)), random.choice((3, 4, 5)))]
                text = random.choice(["", "Yes, ", "and so ", "on that day "]) + phrase.format(*fillers)
                found += [(_features(text, *m.span(), kind), label) for m in pattern.finditer(text)]
    return found


def _outside(spans: set[tuple[int, int, str]], base: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The spans that do not lie within a strict one."""
    base = sorted(base)
    reach = list(accumulate((end for _, end, _ in base), max))
    return [s for s in sorted(spans) if not (i := bisect_right(base, s[0], key=lambda b: b[0])) or reach[i - 1] < s[1]]


_SPAN = "struct<start:int,end:int,kind:string,base:boolean,failed:boolean,features:array<double>>"


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All spans of each text, strict ones marked as base."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("base", pa.bool_()), ("failed", pa.bool_()), ("features", pa.list_(pa.float64()))]))
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part, rows = batch.slice(at, 1000), []
            for text in part.column("text"):
                text = text.as_py() or ""
                base, failed = strict_spans(text)
                wide = {(*m.span(), kind) for kind, pattern in _WIDE for m in pattern.finditer(text)} - {*failed}
                wide = _outside(wide, base)
                rows.append([
                    dict(start=a, end=b, kind=k, base=group is base, failed=group is failed, features=_features(text, a, b, k))
                    for group in (base, failed, wide) for a, b, k in group])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, kind)], names=["doc_id", "spans"])


def training_rows(spans: DataFrame) -> DataFrame:
    """What the trees learn from: each distinct (features, label), and how many ``spans`` and phrases have it (times).

    Strict e-mail addresses and international phone numbers tell nothing about those written otherwise.
    """
    known = spans.where("failed OR base AND kind IN ('ip', 'card')").select("features", F.col("base").cast("double").alias("label"))
    phrases = spans.sparkSession.createDataFrame(training_phrases(), "features array<double>, label double")
    return known.union(phrases).groupBy("features", "label").agg(F.count(F.lit(1)).alias("times"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The spans of each document (doc_id, text).

    Returns doc_id and ``spans``, an array of (start, end, kind, base) in the order of their start;
    ``base`` tells strict finds from those that the trees added.
    """
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_propose, f"doc_id long, spans array<{_SPAN}>").checkpoint()
    each = found.select("doc_id", F.explode("spans").alias("s")).select("doc_id", "s.*")
    held = F.pmod(F.xxhash64("features"), F.lit(4)) == 0
    rows = training_rows(each).select(array_to_vector("features").alias("features"), "label", "times", held.alias("held")).checkpoint()
    model = GBTClassifier(maxIter=20, maxDepth=4, seed=1, weightCol="times").fit(rows.where("NOT held"))
    harmless = model.transform(rows.where("held AND label = 0")).select(vector_to_array("probability")[1].alias("p"), "times")
    threshold = max(0.5, harmless.agg(F.percentile("p", 1 - MOST_FALSE, F.col("times"))).first()[0])
    judged = model.transform(each.where("NOT base").withColumn("features", array_to_vector("features")))
    added = judged.where(vector_to_array("probability")[1] > threshold).select("doc_id", "start", "end", "kind")
    place = {kind: i for i, kind in enumerate(KINDS)}
    rank = F.create_map(*[F.lit(x) for pair in place.items() for x in pair])
    rows = each.where("base").select("doc_id", "start", "end", "kind", F.lit(True).alias("base")).union(added.withColumn("base", F.lit(False)))
    rows = rows.union(found.select("doc_id", F.lit(None), F.lit(None), F.lit(None), F.lit(None)))
    span = F.when(F.col("start").isNotNull(), F.struct("start", rank[F.col("kind")].alias("rank"), "end", "kind", "base"))
    spans = rows.groupBy("doc_id").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    return spans.select("doc_id", F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["base"].alias("base"))).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """The documents (text, ...) with all personal data replaced by its kind in brackets; all rows and columns stay.

    Ids can be missing or repeat, so rows get a key of their own, by which each gets its spans back.
    """
    rows, key = with_row_keys(docs)
    spans = free_name(rows, "found_spans")
    found = find_personal_data(rows.select(F.col(key).alias("doc_id"), "text"))
    joined = rows.join(found.select(F.col("doc_id").alias(key), F.col("spans").alias(spans)), key, "left")
    step = lambda done, s: F.when(s["start"] < done["at"], done).otherwise(F.struct(
        F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("text"), s["end"].alias("at")))
    begin = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    clean = F.aggregate(spans, begin, step, lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    return joined.select(*[F.coalesce(clean, F.col("text")).alias(n) if n == "text" else F.col(f"`{n}`") for n in docs.columns])
