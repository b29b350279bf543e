"""Language identification in two levels: family first, then the language within it.

Texts are bags of hashed letter trigrams. Linear support vector machines separate each pair
of language families; within a family, one machine per pair of languages tells the close
relatives apart. At either level the class that wins the most pairs is chosen, so related
languages never compete with distant ones for the same weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.plans.materialize import stored

# ISO 639-1 codes by language family.
FAMILIES = {
    "germanic": "en de nl af sv da no nb nn is fy lb yi",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk bg sr hr sl mk bs",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz ky tk",
    "indic": "hi bn mr gu pa ur ne si",
}
UNDETERMINED = "und"


def family_of(language: str) -> str:
    """The family of a language code; a code that the table lacks is a family of its own."""
    return next((name for name, codes in FAMILIES.items() if language in codes.split()), language)


@dataclass(frozen=True)
class TrainingConfig:
    """``texts_per_language`` bounds the labelled sample that the machines are fitted on."""

    buckets: int = 1 << 13
    texts_per_language: int = 1500
    iterations: int = 10
    regularisation: float = 1.0


@dataclass
class LanguageModel:
    """One weight column per machine; ``members`` and ``duels`` describe both levels.

    duels[group] lists (machine, class it votes for above zero, class below), where group is
    "" for the families and otherwise a family's name.
    """

    weights: np.ndarray
    intercepts: np.ndarray
    members: dict[str, list[str]] = field(default_factory=dict)
    duels: dict[str, list[tuple[int, str, str]]] = field(default_factory=dict)

    def predict(self, text: str | None) -> tuple[str, float]:
        grams = trigram_buckets(text, len(self.weights))
        if not len(grams) or not self.members:
            return UNDETERMINED, 0.0
        total = np.zeros(self.weights.shape[1])
        for part in range(0, len(grams), 1 << 18):
            total += self.weights[grams[part : part + (1 << 18)]].sum(axis=0, dtype=np.float64)
        margins = total / len(grams) + self.intercepts
        family, sure = self._winner("", sorted(self.members), margins)
        language, surer = self._winner(family, self.members[family], margins)
        return language, sure * surer

    def _winner(self, group: str, classes: list[str], margins: np.ndarray) -> tuple[str, float]:
        """The class with most duels won, then the largest sum of odds, and its mean odds."""
        if len(classes) == 1:
            return classes[0], 1.0
        wins, odds = dict.fromkeys(classes, 0), dict.fromkeys(classes, 0.0)
        for machine, above, below in self.duels[group]:
            chance = 1 / (1 + np.exp(-np.clip(4 * margins[machine], -30, 30)))
            wins[above if chance > 0.5 else below] += 1
            odds[above] += chance
            odds[below] += 1 - chance
        best = max(classes, key=lambda c: (wins[c], odds[c]))
        return best, float(odds[best] / (len(classes) - 1))


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def trigram_buckets(text: str | None, buckets: int) -> np.ndarray:
    """The bucket of each letter with its two neighbours; all that isn't a letter is a blank."""
    codes = np.frombuffer((" " + (text or "").lower() + " ").encode("utf-32-le"), dtype=np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, np.uint32(32))
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)
    mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x27D4EB2F)
    return (mixed[letter[1:-1]] >> np.uint32(7)) % np.uint32(buckets)


def fit(labelled: DataFrame, config: TrainingConfig | None = None) -> LanguageModel:
    """Fit the machines on ``labelled`` (text, lang); rows without letters or lang are ignored.

    Copies of a text count once, in the first of their languages by code. A language that has no
    text of its own is not learned. The sample per language is drawn by the hash of the text.
    """
    config = config or TrainingConfig()
    labelled = labelled.select("text", "lang").where("lang IS NOT NULL").where(F.col("text").rlike(r"\p{L}"))
    # One row per language code.
    counts = dict(labelled.groupBy("lang").count().collect())
    if not counts:
        return LanguageModel(np.zeros((config.buckets, 1), np.float32), np.zeros(1))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, config.texts_per_language / n))])
    drawn = F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    sample = labelled.where(drawn).groupBy("text").agg(F.min("lang").alias("lang"))

    @F.udf(VectorUDT())
    def features(text):
        found, count = np.unique(trigram_buckets(text, config.buckets), return_counts=True)
        return Vectors.sparse(config.buckets, found.tolist(), (count / max(1, count.sum())).tolist())

    rows = stored(sample.select("lang", features("text").alias("features")), "language-sample")
    rows = rows.coalesce(1)  # the sample is small, and each pass over it is a job
    members: dict[str, list[str]] = {}
    for (lang,) in sorted(rows.select("lang").distinct().collect()):
        members.setdefault(family_of(lang), []).append(lang)
    model = LanguageModel(np.zeros((config.buckets, 1), np.float32), np.zeros(1), members)
    columns, intercepts = [], []
    levels = {"": {name: langs for name, langs in members.items()}}
    levels |= {name: {lang: [lang] for lang in langs} for name, langs in members.items()}
    for group, classes in levels.items():
        for above, below in combinations(sorted(classes), 2):
            pair = rows.where(F.col("lang").isin(classes[above] + classes[below]))
            pair = pair.select("features", F.col("lang").isin(classes[above]).cast("double").alias("label"))
            machine = LinearSVC(maxIter=config.iterations, regParam=config.regularisation).fit(pair)
            model.duels.setdefault(group, []).append((len(columns), above, below))
            columns.append(machine.coefficients.toArray().astype(np.float32))
            intercepts.append(machine.intercept)
    if columns:
        model.weights, model.intercepts = np.ascontiguousarray(np.stack(columns, axis=1)), np.array(intercepts)
    return model


def language_column(text: Column, model: LanguageModel) -> Column:
    """A struct of the predicted language and a score from 0 to 1 for each whole text."""

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predicted(text)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score for each row of ``docs`` (doc_id, text).

    A null text, or one without letters, is ``und`` with score 0, and so is every text if the
    model has learned no language. Repeated rows are predicted alike; other columns are ignored.
    """
    return docs.select("doc_id", language_column(F.col("text"), model).alias("p")).select("doc_id", "p.*")
