"""Licence detection by ordered signature rules, in built-in Spark expressions only.

A document that mentions none of a few gate words is done after one look. The words of the
others are set apart by single blanks and cut into overlapping windows, so that the work
stays in proportion to the text. In each window the rules whose keyword occurs are matched.
A detection is dropped if it lies inside one of higher priority, or inside a longer one of
the same priority: "general public license" inside "gnu lesser general public license
version 3" says nothing of its own.

Fixed phrases can be counted beside the rules; their places and labels are always reported.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.license_rules import CONFIDENCE, GATE_WORDS, Rule, signature_rules

# Label by phrase: words that must follow each other.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
# All that isn't a word; words are runs of ASCII letters, digits and characters beyond ASCII.
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Detections begin in the first CORE characters after a margin, and end within a margin after it.
CORE, MARGIN = 4000, 400


def _words(text: Column) -> Column:
    """The number of words in a text whose words stand between single blanks."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) - 1


def phrase_places(spaced: Column, n_words: Column, phrase: str) -> Column:
    """How often the words of ``phrase`` follow each other, and the first and last place, in words from 0."""
    first, *rest = phrase.split()
    # Only the first word is consumed, so that places may overlap.
    parts = F.split(spaced, rf"(?i)(?<= ){first}(?= {' '.join([*rest, ''])})", -1)
    found = F.size(parts) - 1
    return F.struct(
        found.cast("long").alias("n"),
        F.when(found > 0, _words(parts[0])).cast("long").alias("first"),
        F.when(found > 0, n_words - _words(F.element_at(parts, -1)) - 1).cast("long").alias("last"),
    )


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _detections(window: Column, rules: Column) -> Column:
    """Label, priority, first and end offset of every match of every rule whose keyword the window has."""

    def matches(rule: Column) -> Column:
        found = F.regexp_extract_all(window, rule["pattern"], F.lit(0))
        gaps = F.split(window, rule["pattern"], -1)
        total = lambda texts, n: F.aggregate(F.slice(texts, F.lit(1), n), F.lit(0), lambda sum_, x: sum_ + F.length(x))

        def places(texts: Column) -> Column:
            def place(match: Column, number: Column) -> Column:
                start = total(texts["gaps"], number + 1) + total(texts["found"], number)
                return F.struct(
                    *(rule[c].alias(c) for c in ("label", "priority", "confidence")), start.alias("first"), (start + F.length(match)).alias("end")
                )

            return F.transform(texts["found"], place)

        return _bound(F.struct(found.alias("found"), gaps.alias("gaps")), places)

    return F.flatten(F.transform(F.filter(rules, lambda r: F.contains(window, r["keyword"])), matches))


def _surviving(hits: Column) -> Column:
    """Detections that begin in the window's core and lie in no stronger one."""

    def stronger(hit: Column):
        def covers(other: Column) -> Column:
            inside = (other["first"] <= hit["first"]) & (other["end"] >= hit["end"])
            longer = other["end"] - other["first"] > hit["end"] - hit["first"]
            return inside & ((other["priority"] < hit["priority"]) | ((other["priority"] == hit["priority"]) & longer))

        return covers

    core = lambda hit: (hit["first"] >= MARGIN) & (hit["first"] < MARGIN + CORE)
    return F.filter(hits, lambda hit: core(hit) & ~F.exists(hits, stronger(hit)))


def _rule_array(rules: list[Rule]) -> Column:
    pattern = lambda r: rf"(?<= ){r.pattern}(?= )"
    return F.array(*[
        F.struct(
            F.lit(r.priority).alias("priority"),
            F.lit(r.label).alias("label"),
            F.lit(CONFIDENCE[r.priority]).alias("confidence"),
            F.lit(r.keyword).alias("keyword"),
            F.lit(pattern(r)).alias("pattern"),
        )
        for r in rules
    ])


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, rules: list[Rule] | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the licences that its text states.

    n_words counts all words; n_base the places of all ``phrases``, whose smallest and largest
    start are first_word and last_word (null without any) and whose labels are base_labels.
    ``labels`` adds those of the rules' surviving detections. Both are distinct, sorted and
    joined by commas, and empty without any. ``score`` is the confidence of the best detection,
    0 without any. Null and empty texts have no words. Other columns are ignored.
    """
    phrases = PHRASES if phrases is None else phrases
    text = F.concat(F.lit(" "), F.coalesce("text", F.lit("")), F.lit(" "))
    spaced = docs.select("doc_id", F.regexp_replace(text, BREAK, " ").alias("spaced"))
    # Lower case may join letters beyond ASCII to a phrase, but never takes one from it.
    spaced = spaced.withColumn("lowered", F.lower("spaced"))
    wanted = [*GATE_WORDS, *(f" {phrase} " for phrase in phrases)]
    mentions = reduce(or_, (F.contains("lowered", F.lit(words)) for words in wanted))
    counted = spaced.select(
        "doc_id", _words(F.col("spaced")).cast("long").alias("n_words"), F.when(mentions, F.col("spaced")).alias("spaced")
    )

    places = F.array(*[phrase_places(F.col("spaced"), F.col("n_words"), p) for p in phrases])
    padded = F.concat(F.repeat(F.lit(" "), F.lit(MARGIN)), F.lower("spaced"))
    windows = F.regexp_extract_all(padded, F.lit(rf"(?s)(?=(.{{1,{CORE + 2 * MARGIN}}})).{{1,{CORE}}}"), F.lit(1))
    table = _rule_array(signature_rules() if rules is None else rules)
    hits = F.flatten(F.transform(windows, lambda w: _bound(_detections(w, table), _surviving)))
    found = counted.select(
        "doc_id", "n_words", F.when(F.col("spaced").isNotNull(), places).alias("places"), F.when(F.col("spaced").isNotNull(), hits).alias("hits")
    )
    base = F.filter(
        F.transform(F.arrays_zip(F.col("places.n").alias("n"), F.array(*map(F.lit, phrases.values())).alias("label")), lambda x: F.when(x["n"] > 0, x["label"])),
        lambda x: x.isNotNull(),
    )
    base = F.coalesce(base, F.array().cast("array<string>"))
    own = F.coalesce(F.col("hits.label"), F.array().cast("array<string>"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    sure = F.array_max("hits.confidence")
    return found.select(
        "doc_id",
        "n_words",
        F.coalesce(F.aggregate("places.n", F.lit(0).cast("long"), lambda sum_, n: sum_ + n), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("places.first").alias("first_word"),
        F.array_max("places.last").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, own)).alias("labels"),
        F.greatest(F.coalesce(sure, F.lit(0.0)), F.when(F.size(base) > 0, F.lit(CONFIDENCE[2])).otherwise(0.0)).alias("score"),
    )
