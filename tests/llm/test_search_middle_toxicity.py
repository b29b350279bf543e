"""Word search, fill-in-the-middle and toxicity against plain versions on small made-up rows."""

import hashlib
import math
import re

import numpy as np
import pytest

from orderlake.llm import fill_in_middle, lexical_search, toxic_spans

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

ODD_TEXTS = [
    None, "", " ", "\n\t ", "a", " a", "a ", "Ärger über Öl", "naïve café ☕ fin x", "x <P> y", "one two  three\n",
    "<S>", "日本 語 テキスト", "a\x1cb c\x85d", "word " * 5000, "é" * 300,
]


def plain_ranking(docs, items, k):
    """Every item against every document, by the formula."""
    bags = [(d, TERM.findall((t or "").translate(LOWER))) for d, t in docs]
    total = sum(1 for _, b in bags if b)
    length = sum(len(b) for _, b in bags)
    found = set()
    for item, text in items:
        scores = []
        for doc, bag in bags:
            score = 0
            m = 10 + (90 * len(bag) * total) // length
            for term in set(TERM.findall((text or "").translate(LOWER))):
                tf, df = bag.count(term), sum(1 for _, b in bags if term in b)
                if tf:
                    weight = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))
                    score += weight * ((10**9 * tf) // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        found |= {(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:k])}
    return found


@pytest.mark.parametrize("block", [256, 3])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", block)
    rng = np.random.default_rng(5)
    vocabulary = ["the", "Of", "ähre", "tree", "x1", "Zug", "sea", "réeu", "top", "low"]
    text = lambda n: " ".join(rng.choice(vocabulary, n)) + "."
    docs = [(i, text(rng.integers(1, 12))) for i in range(60)]
    docs += [(100 + i, "the tree, the sea") for i in range(40)] + [(200 + i, t) for i, t in enumerate(ODD_TEXTS)]
    items = [(i, text(4)) for i in range(8)] + [(20, None), (21, "unheard"), (22, "THE-tree")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score", "'x' AS item_id").repartition(7)
    queries = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 AS doc_id")
    found = lexical_search.rank_documents(frame, queries, k=5)
    assert {tuple(r) for r in found.collect()} == plain_ranking(docs, items, 5)


def test_ranking_of_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(7, "red fox")] * 3 + [(None, "red fox"), (8, "blue")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "fox")], "item_id long, text string")
    found = lexical_search.rank_documents(docs, items, k=10).orderBy("rank").collect()
    assert [(r["rank"], r["doc_id"]) for r in found] == [(1, 7), (2, 7), (3, 7), (4, None)]
    assert len({r["score"] for r in found}) == 1
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0


def plain_middle(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middle_cuts_equal_a_scan_of_units(spark, monkeypatch):
    monkeypatch.setattr(fill_in_middle, "SLICE_BYTES", 3000)
    rows = [(i * len(ODD_TEXTS) + j, t) for i in range(12) for j, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n", "'x' AS output")
    cut = fill_in_middle.fill_in_middle(docs)
    found = cut.withColumn("restored", fill_in_middle.restored(cut["output"], cut["form"])).collect()
    texts = dict(rows)
    assert len(found) == len(rows) and {r["form"] for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert tuple(r)[1:6] == plain_middle(r["doc_id"], texts[r["doc_id"]]), r["doc_id"]
        assert r["restored"] == (texts[r["doc_id"]] or "")
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0
    nameless = fill_in_middle.fill_in_middle(spark.createDataFrame([(None, "a b c")], "doc_id long, text string")).first()
    assert nameless["n"] == 3


def test_wavelet_ranks_count_symbols():
    symbols = np.random.default_rng(1).integers(0, 8, 1000).astype(np.uint8)
    matrix, places = fill_in_middle.WaveletMatrix(symbols, 3), np.array([0, 1, 63, 64, 65, 999, 1000])
    for symbol in range(8):
        assert matrix.rank(symbol, places).tolist() == [(symbols[:p] == symbol).sum() for p in places]


def plain_marginals(own, moves):
    """Tag probabilities of one chain by adding up all ways to tag it."""
    size, total, toxic = len(own), 0.0, np.zeros(len(own))
    for way in np.ndindex(*[2] * size):
        weight = math.exp(sum(o for o, tag in zip(own, way) if tag)) * math.prod(moves[a, b] for a, b in zip(way, way[1:]))
        total += weight
        toxic += weight * np.array(way)
    return toxic / total


def test_forward_and_backward_passes_equal_all_taggings():
    rng = np.random.default_rng(3)
    moves = np.array([[1.0, 0.4], [0.7, 2.5]])
    sizes = np.array([1, 5, 0, 9, 2, 7])
    own = rng.normal(0, 2, sizes.sum())
    odds = toxic_spans._passes(own, toxic_spans._starts(sizes), moves)[2]
    ends = np.cumsum(sizes)
    expected = np.concatenate([plain_marginals(own[e - s : e], moves) for s, e in zip(sizes, ends) if s])
    assert np.allclose(odds / (1 + odds), expected)


def labelled_texts(rng, size):
    """Made-up texts; an invented insult, with many endings, marks the toxic ones."""
    common = ["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(200)]
    rows = []
    for i in range(size):
        words = list(rng.choice(common, rng.integers(20, 60)))
        toxic = i % 5 == 0
        for _ in range(3 if toxic else 0):
            words.insert(rng.integers(0, len(words)), "zorgle" + "".join(rng.choice(list("abcdefghij"), 2)))
        rows.append((i, " ".join(words) + ".", int(toxic)))
    return rows


def test_toxicity_of_unseen_documents(spark):
    rows = labelled_texts(np.random.default_rng(9), 600)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").withColumnRenamed("toxic", "score")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 2] + [(0, None)] + [(r[0], r[2]) for r in rows[::10]], "doc_id long, toxic int")
    model = toxic_spans.fit(docs, labels)
    found = {r["doc_id"]: r for r in toxic_spans.toxicity(docs, model).collect()}
    unseen = [r for r in rows if r[0] % 2 == 0 and r[0] % 10]
    unseen += [r for r in rows if r[0] % 10 == 5]
    right = [(found[i]["score"] >= 0.5) == bool(toxic) for i, _, toxic in unseen]
    assert sum(right) >= 0.97 * len(right)
    for i, text, toxic in rows[:50]:
        spans = [text[s["start"] : s["start"] + s["length"]] for s in found[i]["spans"]]
        assert all(s.startswith("zorgle") for s in spans) and (len(spans) == 3) == bool(toxic)


def test_toxicity_of_odd_texts_and_without_labels(spark):
    rows = labelled_texts(np.random.default_rng(2), 200)
    model = toxic_spans.learn([r[1] for r in rows], np.array([r[2] == 1 for r in rows]), toxic_spans.SpanConfig())
    odd = ODD_TEXTS + ["  é zorgleab,\n\n zorglecd ZORGLEEF "]
    docs = spark.createDataFrame(list(enumerate(odd)) * 2, "doc_id long, text string")
    found = toxic_spans.toxicity(docs, model).collect()
    assert len(found) == 2 * len(odd) and all(0 <= r["score"] <= 1 for r in found)
    last = next(r for r in found if r["doc_id"] == len(odd) - 1)
    assert [odd[-1][s["start"] : s["start"] + s["length"]] for s in last["spans"]] == ["zorgleab,", "zorglecd", "ZORGLEEF"]
    assert toxic_spans.toxicity(docs.limit(0), model).count() == 0
    assert toxic_spans.fit(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int")) is None
    assert {r["score"] for r in toxic_spans.toxicity(docs, None).collect()} == {0.0}
