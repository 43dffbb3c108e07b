"""Licence scan: ordered signature rules over whole texts.

A cheap pattern gates texts, and each rule's keyword gates its regular
expression. Of overlapping detections, one that lies inside another is dropped;
of those over the same words, the rule that stands first stays.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import SYMBOL_GAP, let
from fleetlens.llm.license_rules import ALIASES, FORMS, GATE, GATE_PAIRS, ID_FORMS, IDS, NAMES, PHRASES, TEXTS

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DETECTION = "array<struct<start:int,length:int,rule:int,label:string,weight:double>>"


def rules() -> list[tuple[float, str, str, str]]:
    """Weight, label, keyword and pattern of every rule, in order of priority."""
    word_form = lambda name: re.sub(r"[^a-z0-9]+", " ", name.lower())
    ids = [(name.lower(), word_form(name), word_form(name)) for name in IDS]
    short = [(label, f" {key}", name) for label, key, name in (*ids, *ALIASES)]
    named = [(weight, label, key, form.format(name=name)) for weight, form in FORMS for label, key, name in NAMES]
    granted = [(weight, label, key, form.format(name=name)) for weight, form in ID_FORMS for label, key, name in short]
    return [*TEXTS, *named, *granted]


def _rules() -> Column:
    """All rules by keyword as one constant array."""
    by_key = defaultdict(list)
    for i, (weight, label, key, pattern) in enumerate(rules()):
        by_key[key].append({"rule": i, "label": label, "pattern": f" {pattern}(?= )", "weight": weight})
    given = json.dumps([{"key": key, "rules": found} for key, found in by_key.items()])
    return F.from_json(F.lit(given), "array<struct<key:string,rules:array<struct<rule:int,label:string,pattern:string,weight:double>>>>")


def _may_match(lower: Column) -> Column:
    """Whether a text can hold any keyword; plain searches keep this cheap for the many that don't."""
    single = [lower.contains(word) for word in GATE]
    return reduce(Column.__or__, single + [lower.contains(word) & lower.rlike(pattern) for word, pattern in GATE_PAIRS])


def _places(text: Column, pattern: Column) -> Column:
    """Matches of ``pattern`` (it begins with the space before its first word) as (start, length) in words."""
    spaces = lambda x: F.char_length(x) - F.char_length(F.replace(x, F.lit(" "), F.lit("")))
    gaps = F.transform(F.split(text, pattern, -1), spaces)
    lengths = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), spaces)
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("found"))

    def step(acc: Column, pair: Column) -> Column:
        start = acc["at"] + pair["0"]
        place = F.struct(start.alias("start"), pair["1"].alias("length"))
        return F.struct((start + F.coalesce(pair["1"], F.lit(0))).alias("at"), F.when(pair["1"].isNull(), acc["found"]).otherwise(F.array_append(acc["found"], place)).alias("found"))

    return F.aggregate(F.arrays_zip(gaps.alias("0"), lengths.alias("1")), none, step, lambda acc: acc["found"])


def _outermost(found: Column) -> Column:
    """Detections that don't lie inside another; of equal ones the first rule's."""
    ordered = F.sort_array(F.transform(found, lambda d: F.struct(d["start"].alias("start"), (-d["length"]).alias("less"), d["rule"].alias("rule"), d.alias("d"))))
    none = F.struct(F.lit(-1).alias("end"), F.array().cast(DETECTION).alias("kept"))

    def step(acc: Column, x: Column) -> Column:
        end = x["start"] - x["less"]
        inside = end <= acc["end"]
        return F.struct(F.greatest(end, acc["end"]).alias("end"), F.when(inside, acc["kept"]).otherwise(F.array_append(acc["kept"], x["d"])).alias("kept"))

    return F.aggregate(ordered, none, step, lambda acc: acc["kept"])


def detect(text: Column) -> Column:
    """Struct of ``phrases`` (start in words and label of every base phrase) and
    ``licenses`` (the detections that stay: start, length, rule, label, weight).
    Both are empty for texts without a match, empty texts and null."""
    words = lambda t: F.concat(F.lit(" "), F.array_join(F.array_remove(F.split(F.translate(t, UPPER, LOWER), SYMBOL_GAP), ""), " "), F.lit(" "))

    def phrases(t: Column) -> Column:
        def places(phrase: str, label: str) -> Column:
            return F.transform(_places(t, F.lit(f" {phrase}(?= )")), lambda p: F.struct(p["start"].alias("start"), F.lit(label).alias("label")))

        return F.concat(*(places(phrase, label) for phrase, label in PHRASES))

    def licenses(t: Column) -> Column:
        asked = F.flatten(F.transform(F.filter(_rules(), lambda r: F.contains(t, r["key"])), lambda r: r["rules"]))
        found = F.transform(
            asked,
            lambda r: F.transform(
                _places(t, r["pattern"]),
                lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length"), r["rule"].alias("rule"), r["label"].alias("label"), r["weight"].alias("weight")),
            ),
        )
        return let(F.flatten(found), _outermost)

    found = let(words(text), lambda t: F.struct(phrases(t).alias("phrases"), licenses(t).alias("licenses")))
    nothing = F.struct(F.array().cast("array<struct<start:int,label:string>>").alias("phrases"), F.array().cast(DETECTION).alias("licenses"))
    return F.when(let(F.lower(text), _may_match), found).otherwise(nothing)


def license_verdicts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_words, n_base (places of base
    phrases), first_word and last_word (their smallest and largest start, or
    null), base_labels, labels (with the rules' own), score (the surest
    detection's weight, 0 without one) and the detections. Null texts count as
    empty, repeated rows are scanned one by one, other columns are ignored."""
    text = F.coalesce("text", F.lit(""))
    scanned = docs.select(
        "doc_id",
        F.size(F.array_remove(F.split(text, SYMBOL_GAP), "")).cast("long").alias("n_words"),
        F.inline(F.array(detect(text))),
    )
    labels = lambda column: F.transform(column, lambda x: x["label"])
    starts = F.transform("phrases", lambda x: x["start"].cast("long"))
    joined = lambda column: F.array_join(F.sort_array(F.array_distinct(column)), ",")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(labels("phrases")).alias("base_labels"),
        joined(F.concat(labels("phrases"), labels("licenses"))).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda x: x["weight"])), F.lit(0.0)).alias("score"),
        F.col("licenses").alias("detections"),
    )
