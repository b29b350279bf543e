"""Toxic spans by a linear-chain conditional random field, and document scores from them.

Each word carries one of two tags, clean or toxic. How well a tag suits a word depends on the
word, its beginnings and its end, and on its neighbours; how well it suits the tag before it is
learned as well. Forward and backward passes give each word's probability of the toxic tag.
Their sum over a document, against its length, gives the document's score, and the words above
one half are the offending spans.

Labels mark whole documents, not words. The words to learn from are therefore labelled first: in
a toxic document, those whose form is clearly more frequent in toxic documents than in clean ones.

The passes run over whole texts of any length at once: the chain is cut into equal lanes that
step side by side, after the effect of each lane as a whole has been worked out.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
NO_LETTERS = re.compile(r"[\W_]+")
FORMS = 8  # features of a word's own form; shorter words repeat bucket 0, whose weight stays 0
LIMIT = 25.0  # largest log odds that one word can give
# Words scored together in a task, and word forms remembered between batches.
SLICE_WORDS, KNOWN_FORMS = 1 << 19, 1 << 19
RESULT = "score double, spans array<struct<start:int, length:int, probability:double>>"


@dataclass(frozen=True)
class SpanConfig:
    """The model is learned from at most ``sample_docs`` labelled documents, chosen by hash among
    those of at most ``longest_text`` characters. A word form counts as toxic where it is at
    least ``excess`` times as frequent in toxic documents, beyond ``certainty`` standard errors."""

    sample_docs: int = 4_000
    longest_text: int = 20_000
    excess: float = 4.0
    certainty: float = 2.0
    steps: int = 60
    penalty: float = 0.02


def form_features(word: bytes) -> list[int]:
    """Hashes of the whole word, its last 3 bytes and its beginnings of 3 to 8, in lower case.

    Only letters and digits count; 0 stands for beginnings that the word is too short for.
    """
    text = word.decode("utf-8", "replace").lower()
    letters = (text if text.isalnum() else NO_LETTERS.sub("", text)).encode()
    if not letters:
        return [0] * FORMS
    size = len(letters)
    found = [crc32(letters, 1), crc32(letters[-3:], 2)]
    return found + [crc32(letters[:n], 3) if n <= size else 0 for n in range(3, 9)]


class WordForms(dict):
    """Numbers the word forms it is asked for and keeps their features, row by row."""

    def __init__(self):
        super().__init__()
        self.hashes = array("I")

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.hashes.extend(form_features(word))
        return number

    def number(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the words of all texts in turn, and each text's number of words."""
        parts = [np.array([self[word] for word in text.split()], dtype=np.int32) for text in texts]
        sizes = np.array([len(part) for part in parts], dtype=np.int64)
        return np.concatenate([np.empty(0, np.int32), *parts]), sizes

    def features(self, since: int = 0) -> np.ndarray:
        """The buckets of all forms from number ``since`` on, a row each."""
        hashes = np.array(self.hashes[since * FORMS :], dtype=np.uint32).reshape(-1, FORMS)
        return np.where(hashes == 0, 0, hashes % (BUCKETS - 1) + 1).astype(np.int32)


@dataclass
class SpanModel:
    """``own``, ``before`` and ``after`` weigh a word's features for its own tag and those of the
    next and the previous word. ``moves`` holds the log weights of a tag after another."""

    own: np.ndarray
    before: np.ndarray
    after: np.ndarray
    moves: np.ndarray
    bias: float
    document: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Per word form, what it adds to the log odds of itself, the next and the previous word."""
        return np.stack([self.own[features].sum(axis=1), self.before[features[:, 0]], self.after[features[:, 0]]], axis=1)


def _odds(chances: np.ndarray, first: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Odds of tag 1 over tag 0 along chains, given each place's own odds and where chains start.

    odds[i] = chances[i] (m01 + odds[i-1] m11) / (m00 + odds[i-1] m10), and chances[i] at a start.
    """
    size = len(chances)
    lanes = max(1, int(np.sqrt(size)))
    steps = -(-size // lanes)
    pad = lanes * steps - size
    u = np.pad(chances, (0, pad), constant_values=1.0).reshape(lanes, steps).T.copy()
    at_start = np.pad(first, (0, pad), constant_values=True).reshape(lanes, steps).T.copy()
    (m00, m01), (m10, m11) = moves
    # A step maps odds r to (c + d r) / (a + b r); a start forgets r.
    a, b = np.where(at_start, 1.0, m00), np.where(at_start, 0.0, m10)
    c, d = np.where(at_start, u, u * m01), np.where(at_start, 0.0, u * m11)
    A, B, C, D = np.ones(lanes), np.zeros(lanes), np.zeros(lanes), np.ones(lanes)
    for i in range(steps):
        A, B, C, D = a[i] * A + b[i] * C, a[i] * B + b[i] * D, c[i] * A + d[i] * C, c[i] * B + d[i] * D
        whole = A + B + C + D
        A, B, C, D = A / whole, B / whole, C / whole, D / whole
    enter, odds = np.ones(lanes), 1.0
    for lane in range(lanes):
        enter[lane] = odds
        odds = (C[lane] + D[lane] * odds) / (A[lane] + B[lane] * odds)
    out = np.empty_like(u)
    for i in range(steps):
        enter = (c[i] + d[i] * enter) / (a[i] + b[i] * enter)
        out[i] = enter
    return out.T.reshape(-1)[:size]


def _passes(own: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The odds of each word given the words up to it, those from it on, and all of them."""
    chances = np.exp(np.clip(own, -LIMIT, LIMIT))
    last = np.append(first[1:], True)[: len(first)]
    forward = _odds(chances, first, moves)
    backward = _odds(chances[::-1], last[::-1], moves.T)[::-1]
    return forward, backward, forward * backward / chances


def _log_odds(scores: np.ndarray, words: np.ndarray, first: np.ndarray, bias: float) -> np.ndarray:
    """Each word's own log odds: from its form and, within the document, its neighbours' forms."""
    total = scores[words, 0] + bias
    inner = ~first[1:]
    total[1:] += scores[words[:-1], 1] * inner
    total[:-1] += scores[words[1:], 2] * inner
    return total


def _starts(sizes: np.ndarray) -> np.ndarray:
    first = np.zeros(int(sizes.sum()), dtype=bool)
    first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    return first


def _toxic_words(words: np.ndarray, docs: np.ndarray, toxic: np.ndarray, features: np.ndarray, config: SpanConfig) -> np.ndarray:
    """Which words of toxic documents have a form that is clearly more frequent in such documents."""
    pairs = np.unique(docs * np.int64(len(features)) + words)  # a form counts once per document
    doc, form = pairs // len(features), pairs % len(features)
    counts = [np.bincount(features[form[toxic[doc] == t]].ravel(), minlength=BUCKETS) for t in (False, True)]
    clean, marked = counts[0] + 0.5, counts[1] + 0.5
    ratio = np.log(marked / max((toxic[doc]).sum(), 1)) - np.log(clean / max((~toxic[doc]).sum(), 1))
    sure = ratio - config.certainty * np.sqrt(1 / clean + 1 / marked) >= np.log(config.excess)
    sure[0] = False
    return sure[features].any(axis=1)[words] & toxic[docs]


def _learn_chain(words: np.ndarray, first: np.ndarray, tags: np.ndarray, features: np.ndarray, config: SpanConfig) -> SpanModel:
    """Maximise the likelihood of ``tags`` by gradient steps scaled to each weight's past gradients."""
    model = SpanModel(np.zeros(BUCKETS), np.zeros(BUCKETS), np.zeros(BUCKETS), np.zeros((2, 2)), -3.0, np.zeros(3))
    inner, forms = ~first[1:], len(features)
    share = 1.0 / max(tags.sum(), 1)
    past = [np.full(BUCKETS, 1e-8) for _ in range(3)] + [np.full(5, 1e-8)]
    pairs = np.stack([(tags[:-1] == a) & (tags[1:] == b) & inner for a in (0, 1) for b in (0, 1)]).sum(axis=1)
    for _ in range(config.steps):
        moves = np.exp(model.moves)
        own = _log_odds(model.scores(features), words, first, model.bias)
        forward, backward, odds = _passes(own, first, moves)
        missing = tags - odds / (1 + odds)
        r, v = forward[:-1][inner], backward[1:][inner]
        joint = np.stack([np.full(len(r), moves[0, 0]), moves[0, 1] * v, moves[1, 0] * r, moves[1, 1] * r * v])
        expected = (joint / joint.sum(axis=0)).sum(axis=1)
        by_form = np.bincount(words, missing, forms)
        by_next = np.bincount(words[:-1], missing[1:] * inner, forms)
        by_previous = np.bincount(words[1:], missing[:-1] * inner, forms)
        slopes = [
            np.bincount(features.ravel(), np.repeat(by_form, FORMS), BUCKETS),
            np.bincount(features[:, 0], by_next, BUCKETS),
            np.bincount(features[:, 0], by_previous, BUCKETS),
            np.append(pairs - expected, missing.sum()),
        ]
        weights = [model.own, model.before, model.after]
        for weight, slope, seen in zip(weights, slopes, past):
            slope = slope * share - config.penalty * share * weight
            seen += slope**2
            weight += 0.5 * slope / np.sqrt(seen)
            weight[0] = 0.0
        slope = slopes[3] * share
        past[3] += slope**2
        step = 0.2 * slope / np.sqrt(past[3])
        model.moves += step[:4].reshape(2, 2)
        model.bias += step[4]
    return model


def _evidence(expected: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """What a document's score rests on: its expected number of toxic words and its length."""
    return np.stack([np.ones(len(sizes)), np.log(expected + 0.05), np.log(sizes + 10.0)], axis=1)


def _learn_document_score(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, lightly drawn to zero."""
    weights = np.zeros(evidence.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(evidence @ weights, -30, 30)))
        slope = evidence.T @ (toxic - chance) - 0.1 * weights
        curve = (evidence * (chance * (1 - chance))[:, None]).T @ evidence + 0.1 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def learn(texts: list[str | None], toxic: np.ndarray, config: SpanConfig) -> SpanModel:
    """A model from labelled texts. The chain is learned on one half, the document score on the other."""
    forms = WordForms()
    words, sizes = forms.number([(t or "").encode() for t in texts])
    docs, features = np.repeat(np.arange(len(texts)), sizes), forms.features()
    tags = _toxic_words(words, docs, toxic, features, config).astype(float)
    half = np.arange(len(texts)) % 2 == 0
    # Clean words abound: three clean documents for each toxic one are enough.
    chosen = half & (toxic | (np.cumsum(half & ~toxic) <= 3 * toxic[half].sum()))
    known = chosen[docs]
    used, renumbered = np.unique(words[known], return_inverse=True)
    model = _learn_chain(renumbered, _starts(sizes[chosen]), tags[known], features[used], config)
    first = _starts(sizes)
    odds = _passes(_log_odds(model.scores(features), words, first, model.bias), first, np.exp(model.moves))[2]
    expected = np.bincount(docs, odds / (1 + odds), len(texts))
    rest = ~half if toxic[~half].any() else np.ones(len(texts), dtype=bool)
    model.document = _learn_document_score(_evidence(expected, sizes)[rest], toxic[rest].astype(float))
    return model


def fit(docs: DataFrame, labels: DataFrame, config: SpanConfig | None = None) -> SpanModel | None:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) calls 0 or 1.

    The sample is bounded by ``config``; null texts and labels are left out. A document with
    differing labels counts as toxic. None if no toxic or no clean text is left.
    """
    config = config or SpanConfig()
    judged = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    usable = docs.where(F.length("text") <= config.longest_text)
    known = usable.select("doc_id").distinct().join(judged, "doc_id")
    # At most sample_docs rows, so that the texts need no shuffle.
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(config.sample_docs)
    texts = usable.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = texts.orderBy(F.xxhash64("doc_id", "text"), "doc_id").limit(config.sample_docs).select("text", "toxic").toPandas()
    toxic = sample["toxic"].to_numpy() == 1
    return learn(sample["text"].tolist(), toxic, config) if 0 < toxic.sum() < len(toxic) else None


class Scorer:
    """Scores texts by a model and remembers the word forms it has met."""

    def __init__(self, model: SpanModel):
        self.model, self.forms, self.known = model, WordForms(), np.zeros((0, 3))

    def score(self, texts: list[bytes]) -> pd.DataFrame:
        if len(self.forms) > KNOWN_FORMS:
            self.forms, self.known = WordForms(), np.zeros((0, 3))
        words, sizes = self.forms.number(texts)
        first = _starts(sizes)
        self.known = np.concatenate([self.known, self.model.scores(self.forms.features(len(self.known)))])
        own = _log_odds(self.known, words, first, self.model.bias)
        odds = _passes(own, first, np.exp(self.model.moves))[2] if len(own) else own
        chance = odds / (1 + odds)
        docs = np.repeat(np.arange(len(texts)), sizes)
        evidence = _evidence(np.bincount(docs, chance, len(texts)), sizes)
        score = 1 / (1 + np.exp(-np.clip(evidence @ self.model.document, -30, 30)))
        spans: list[list[dict]] = [[] for _ in texts]
        toxic = np.flatnonzero(chance > 0.5)
        starts = np.cumsum(sizes) - sizes
        for doc in np.unique(docs[toxic]).tolist():
            within = toxic[docs[toxic] == doc]
            spans[doc] = _places(texts[doc], (within - starts[doc]).tolist(), chance[within].tolist())
        return pd.DataFrame({"score": score, "spans": spans})


def _places(text: bytes, numbers: list[int], chances: list[float]) -> list[dict]:
    """Start and length in code points of the words with the given ``numbers``."""
    found, wanted, at, points, done = [], dict(zip(numbers, chances)), 0, 0, 0
    for number, word in enumerate(text.split()[: numbers[-1] + 1]):
        at = text.index(word, at)
        if number in wanted:
            points += len(text[done:at].decode())
            length = len(word.decode())
            found.append({"start": points, "length": length, "probability": wanted[number]})
            points, done = points + length, at + len(word)
        at += len(word)
    return found


def toxicity(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """doc_id, score, spans for every row of ``docs`` (doc_id, text).

    ``score`` is the probability that the document is toxic. ``spans`` lists the offending words:
    their start and length in code points and their probability. Null and empty texts count as
    texts of no words. Without a model all scores are 0. Repeated rows score alike, and other
    columns are ignored.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.from_json(F.lit("[]"), RESULT.split("spans ")[1]).alias("spans"))

    @F.pandas_udf(RESULT)
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(model)
        for texts in batches:
            encoded = [(t or "").encode() for t in texts]
            part = np.cumsum([len(t) // 4 for t in encoded]) // SLICE_WORDS
            ends = [*np.flatnonzero(np.diff(part)) + 1, len(encoded)] if len(encoded) else [0]
            results = [scorer.score(encoded[a:b]) for a, b in zip([0, *ends], ends)]
            yield pd.concat(results, ignore_index=True)

    return docs.select("doc_id", scored("text").alias("found")).select("doc_id", "found.*")
