"""Finds licence statements in texts with ordered signature rules.

A text is read as words. The first word of a rule is its keyword, and a rule's expression only runs on the few words that
follow one of its keywords, so a text without keywords costs no expression at all. A match inside the interval of a match of
an earlier rule is suppressed. Everything runs on built-in Spark SQL functions, one text at a time.
"""

from __future__ import annotations

import json
import re
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What counts as a word: ASCII letters and digits, and all other characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The most words that a match can have.
SPAN = 32
#: Licence families. They are named for every mention, also where a more exact rule covers it.
FAMILIES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
FAMILY_CERTAINTY = 0.8
RULE = "struct<priority: int, label: string, certainty: double, pattern: string, family: string>"


def signature_rules() -> list[tuple[float, str, str]]:
    """(certainty, label, pattern) of every rule, the highest priority first; the families come last."""
    lines = resources.files("adpulse.llm").joinpath("data/license_rules.txt").read_text().splitlines()
    rules = [line.split("\t") for line in lines if line and not line.startswith("#")]
    return [(float(c), label, pattern) for c, label, pattern in rules] + [(FAMILY_CERTAINTY, label, phrase) for phrase, label in FAMILIES.items()]


def _rules_by_keyword(rules: list[tuple[float, str, str]]) -> tuple[list[str], Column]:
    """The keywords, and a constant map from each to its rules."""
    by: dict[str, list[dict]] = {}
    for priority, (certainty, label, pattern) in enumerate(rules):
        family = label if pattern in FAMILIES else None
        rule = {"priority": priority, "label": label, "certainty": certainty, "pattern": f"^(?:{pattern})(?![^ ])", "family": family}
        by.setdefault(re.match("[a-z0-9]+", pattern)[0], []).append(rule)
    return sorted(by), F.from_json(F.lit(json.dumps(by)), f"map<string, array<{RULE}>>")


def detect_licenses(docs: DataFrame, rules: list[tuple[float, str, str]] | None = None) -> DataFrame:
    """doc_id, n_words and matches of every row of docs.

    matches is an array of (start, end, priority, label, certainty, family, kept) in order of start; words start to end - 1
    match, and kept is false for a match that an earlier rule's match covers. family is null but for the rules in FAMILIES. A
    null or empty text has no words and no matches. Rows are judged one by one, so repeated rows give repeated results.
    """
    keywords, by_keyword = _rules_by_keyword(signature_rules() if rules is None else rules)
    lowered = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select("doc_id", F.regexp_extract_all(lowered, F.lit(WORD), 0).alias("words"))
    places = F.filter(F.transform("words", lambda word, i: F.when(word.isin(keywords), i)), lambda i: i.isNotNull())
    placed = words.select("doc_id", "words", F.size("words").cast("long").alias("n_words"), places.alias("places"))

    def matches_at(place: Column) -> Column:
        ahead = F.array_join(F.slice("words", place + 1, F.lit(SPAN)), " ")
        tried = F.transform(F.array(ahead), lambda text: F.transform(by_keyword[F.get("words", place)], lambda rule: F.struct(rule.alias("rule"), F.call_function("regexp_extract", text, rule["pattern"], F.lit(0)).alias("found"))))[0]
        return F.transform(
            F.filter(tried, lambda t: t["found"] != ""),
            lambda t: F.struct(
                place.alias("start"),
                (place + F.size(F.split(t["found"], " "))).alias("end"),
                *(t["rule"][c].alias(c) for c in ("priority", "label", "certainty", "family")),
            ),
        )

    found = placed.select("doc_id", "n_words", F.filter(F.transform("places", matches_at), lambda m: F.size(m) > 0).alias("found"))

    # Only the SPAN places up to a match can hold one that covers it.
    def covered(match: Column, k: Column) -> Column:
        near = F.slice("found", F.greatest(k + 2 - SPAN, F.lit(1)), F.least(k + 1, F.lit(SPAN)))
        return F.exists(near, lambda at: F.exists(at, lambda other: (other["priority"] < match["priority"]) & (other["end"] >= match["end"])))

    fields = ("start", "end", "priority", "label", "certainty", "family")
    judged = F.transform("found", lambda at, k: F.transform(at, lambda m: F.struct(*(m[c].alias(c) for c in fields), (~covered(m, k)).alias("kept"))))
    return found.select("doc_id", "n_words", F.flatten(judged).alias("matches"))


def license_report(docs: DataFrame) -> DataFrame:
    """Per row of docs: how often licence families are named and where, all labels, and the certainty of the surest match."""
    named = F.filter("matches", lambda m: m["family"].isNotNull())
    listed = lambda matches, field: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m[field]))), ",")
    told = F.filter("matches", lambda m: m["kept"] | m["family"].isNotNull())
    found = detect_licenses(docs).select("doc_id", "n_words", named.alias("named"), told.alias("told"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.get("named", F.lit(0))["start"].cast("long").alias("first_word"),
        F.try_element_at("named", F.lit(-1))["start"].cast("long").alias("last_word"),
        listed("named", "family").alias("base_labels"),
        listed("told", "label").alias("labels"),
        F.coalesce(F.array_max(F.transform("told", lambda m: m["certainty"])), F.lit(0.0)).alias("score"),
    )
