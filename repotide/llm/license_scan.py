"""Scan documents for licence notices with ordered signature rules.

A cheap gate finds texts that may hold a notice at all. For those, every rule whose keyword occurs runs its pattern over the
text's words. Detections may overlap: one that lies within a detection of an equal or better tier is dropped, so that
"licensed under the Apache License, Version 2.0" does not count again as a bare mention of the licence.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.llm.license_rules import RULES

_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Every notice has one of these in its words: licence, cc by, cc0, cddl, spdx, gpl, sspl, public, commons, or a short name
#: that other words contain too (as "example" does "mpl") and that is therefore looked for at the start of a word only. So are
#: the words with which notices without these begin.
GATE = (r"(?i)[lcsgp](?:icen[cs]|c by|c0|ddl|pdx|pl|ublic |ommons )"
        r"|\b(?:eupl|mpl|odbl|wtfpl|permission |redistribution |(?:released|distributed) under |used to endorse )")
_MARK = "\x01"
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HIT = "struct<start:int,back:int,tier:int,label:string,score:double>"
_TIERS = 4


def _rules() -> Column:
    rules = [rule | {"keywords": rule["keyword"].split("|")} for rule in RULES]
    return F.from_json(F.lit(json.dumps(rules)),
                       "array<struct<tier:int,label:string,keywords:array<string>,pattern:string,score:double>>")


def _places(words: Column, rule: Column) -> Column:
    """Where a rule's pattern stands: start, minus the end, tier, label and score of each place."""
    before = F.concat(F.lit("(?<= )(?=("), rule["pattern"], F.lit(") )"))
    found = F.regexp_extract_all(words, before, F.lit(1))
    marked = F.transform(F.split(F.regexp_replace(words, before, F.lit(_MARK)), " "),
                         lambda word, i: F.when(word.startswith(_MARK), i - 1))
    hits = F.transform(F.arrays_zip(F.filter(marked, lambda i: i.isNotNull()).alias("at"), found.alias("found")),
                       lambda h: F.struct(h["at"].alias("start"), (-h["at"] - F.size(F.split(h["found"], " "))).alias("back"),
                                          rule["tier"].alias("tier"), rule["label"].alias("label"),
                                          rule["score"].alias("score")))
    return F.when(F.regexp_like(words, before), hits).otherwise(F.array().cast(f"array<{_HIT}>"))


def _detections(words: Column) -> Column:
    """All places of all rules of which a keyword occurs, in a text of lower-case words with one space around each."""
    keywords = F.array(*[F.lit(k) for k in sorted({k for rule in RULES for k in rule["keyword"].split("|")})])
    text = F.struct(words.alias("words"), F.array_intersect(F.split(words, " "), keywords).alias("met"))
    # The array of one text lets each rule refer to its words without working them out again.
    return F.array_sort(F.flatten(F.flatten(F.transform(F.array(text), lambda t: F.transform(
        F.filter(_rules(), lambda rule: F.arrays_overlap(rule["keywords"], t["met"])),
        lambda rule: _places(t["words"], rule))))))


def _standing(hits: Column) -> Column:
    """Labels and best score of the detections that no equal or better one contains.

    Hits come in the order of their start, longest first, so a hit is contained if an earlier one reaches as far.
    """
    empty = F.struct(F.array(*[F.lit(-1)] * _TIERS).alias("reach"), F.array().cast("array<string>").alias("labels"),
                     F.lit(0.0).alias("score"))

    def step(state: Column, hit: Column) -> Column:
        contained = F.exists(F.slice(state["reach"], 1, hit["tier"] + 1), lambda end: end >= -hit["back"])
        stands = ~contained | (hit["tier"] == 0)
        return F.struct(
            F.transform(state["reach"], lambda end, tier: F.when(tier == hit["tier"], F.greatest(end, -hit["back"]))
                        .otherwise(end)).alias("reach"),
            F.when(stands, F.array_union(state["labels"], F.array(hit["label"]))).otherwise(state["labels"]).alias("labels"),
            F.when(stands, F.greatest(state["score"], hit["score"])).otherwise(state["score"]).alias("score"))

    return F.aggregate(hits, empty, step)


def license_notices(docs: DataFrame) -> DataFrame:
    """The licences that each document names.

    Takes `doc_id` and `text`; other columns are ignored. Words are runs of ASCII letters and digits and of non-ASCII
    characters, lower-cased in A-Z. Returns per input row: doc_id, n_words, n_base (places of the fixed phrases), first_word
    and last_word (smallest and largest start of such a place, counted from 0; else null), base_labels and labels (of the
    fixed phrases, and of all rules; distinct, sorted, comma-joined, empty if none) and score (how sure the surest notice
    is, 0 if none). A null text counts as empty.
    """
    spaced = docs.select("doc_id", F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), _BETWEEN, " ")).alias("words"))
    lowered = F.concat(F.lit(" "), F.translate("words", _LETTERS, _LETTERS.lower()), F.lit(" "))
    spaces = F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit("")))
    counted = spaced.select(
        "doc_id", F.when(F.col("words") == "", 0).otherwise(spaces + 1).cast("long").alias("n_words"),
        F.when(F.col("words").rlike(GATE), _detections(lowered)).otherwise(F.array().cast(f"array<{_HIT}>")).alias("hits"))
    fixed = F.filter("hits", lambda h: h["tier"] == 0)
    starts = F.transform("fixed", lambda h: h["start"].cast("long"))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return (counted.withColumn("fixed", fixed).withColumn("standing", _standing(F.col("hits"))).select(
        "doc_id", "n_words", F.size("fixed").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(F.transform("fixed", lambda h: h["label"])).alias("base_labels"),
        joined(F.col("standing.labels")).alias("labels"), F.col("standing.score").alias("score")))
