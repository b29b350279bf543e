"""Operators on documents against plain Python versions. All texts are made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken

from orderlake.llm import byte_bpe, compression_rules, importance_sampling, language_id, license_scan, line_dedup
from orderlake.llm import packing, simhash_dedup
from orderlake.llm.license_rules import GATE_WORDS, GRANT, Rule, signature_rules

WORDS = "river stone cloud maple harbor lantern window garden silver thunder meadow copper".split()


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(words))


def docs_of(spark, texts, extra=False):
    """Rows (doc_id, text); with ``extra`` also columns whose names operators use themselves."""
    rows = [(i, t, "x", 1) if extra else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + (", kept string, cut int" if extra else ""))


ODD = [None, "", " \n\t ", "one", "two words", "\n\n", "=" * 3000, "é" * 50, "a\x00b", "x y z " * 300]


def test_empty_tables(spark):
    empty = docs_of(spark, []).selectExpr("doc_id", "text", "'s' source")
    assert compression_rules.quality_report(empty).count() == 0
    assert simhash_dedup.near_duplicate_groups(empty).count() == 0
    assert line_dedup.drop_repeated_lines(empty).count() == 0
    assert license_scan.scan_licenses(empty).count() == 0
    assert packing.best_fit_pack(packing.text_items(empty), 100).count() == 0
    assert importance_sampling.resample(empty, empty.select("doc_id"), 0.5).count() == 0
    assert language_id.identify(empty, language_id.fit(empty.withColumn("lang", empty.text))).count() == 0


def test_bpe_equals_the_tokenizer_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pattern = byte_bpe.SPLIT_PATTERN.replace(r"\p{IsWhite_Space}", r"\s").replace(r"\P{IsWhite_Space}", r"\S")
    library = tiktoken.Encoding("t", pat_str=pattern, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    pick = random.Random(3)
    texts = ODD + ["".join(pick.choice("aabné \n'st-=1😀") for _ in range(pick.randrange(300))) for _ in range(80)]
    texts += ["<|endoftext|> it's", prose(1, 300), "ab" * 2000]
    for row in byte_bpe.encode_texts(docs_of(spark, texts), path).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_simhash_groups_are_those_of_all_pairs(spark):
    texts = ODD + [prose(i, 200) for i in range(8)]
    texts += [prose(i, 200) + " end" for i in range(4)] + [prose(0, 200).upper()]
    rows = simhash_dedup.near_duplicate_groups(docs_of(spark, texts)).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in rows} == group
    kept = simhash_dedup.keep_one_per_group(docs_of(spark, texts, extra=True))
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_a_repeated_id_loses_only_its_copies(spark):
    rows = [(1, prose(1, 90)), (2, prose(1, 90)), (2, prose(2, 90)), (3, prose(2, 90)), (None, prose(1, 90))]
    kept = simhash_dedup.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {rows[0], rows[2], rows[4]}


def test_links_find_every_fingerprint_within_three_bits(spark):
    pick = random.Random(5)
    base = [pick.getrandbits(63) for _ in range(30)]
    near = [b ^ sum(1 << k for k in pick.sample(range(63), n)) for b in base for n in (1, 2, 3, 4)]
    values = sorted({*base, *near})
    found = simhash_dedup.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    want = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}
    assert {(r.a, r.b) for r in found.collect()} == want


def test_repeated_line_runs_keep_their_first_copy_only(spark):
    run = [prose(i, 20) for i in range(4)]
    texts = [
        "\n".join(["intro", *run, "more"]),
        "\n".join([*run[:3], "own line"]),  # 60 shared words: goes
        "\n".join([*run[1:3], "short share"]),  # 40 shared words: stay
        "\n".join(run),
        None,
        "",
        "\n".join([prose(9, 60), "between", prose(9, 60)]),
    ]
    docs = docs_of(spark, texts, extra=True)
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs, min_words=50).collect()}
    assert got == {0: texts[0], 1: "own line", 2: texts[2], 3: "", 4: None, 5: "", 6: prose(9, 60) + "\nbetween"}
    endless = docs_of(spark, ["tick tock clock rock knock\n" * 40, "one two three four five\nsix seven eight nine ten\n" * 20])
    left = {r.doc_id: r.text.split("\n") for r in line_dedup.drop_repeated_lines(endless, min_words=50).collect()}
    assert {i: len([line for line in lines if line]) for i, lines in left.items()} == {0: 10, 1: 10}
    twice = line_dedup.drop_repeated_lines(docs.union(docs))
    assert sorted(r.text or "" for r in twice.collect()) == sorted([t or "" for t in got.values()] * 2)


def test_passages_to_cut_are_single_numbers():
    cuts = pd.Series([np.array([(1 << 32) + 2, (2 << 32) + 2]), None])
    assert line_dedup._cut(pd.Series(["a b c d e", None]), cuts).tolist() == ["a e", None]


def test_word_hashes_name_the_words_of_every_text():
    texts = ["skipped", *ODD, "ends", "here", *(" ".join("ab"[i % 2] * n for i in range(3)) for n in range(1, 90)), "c" * 80 + "d", "c" * 80 + "e"]
    sizes, hashes = line_dedup._word_hashes(pa.array(texts).slice(1))
    split = [(text or "").encode().split() for text in texts[1:]]
    assert sizes.tolist() == [len(words) for words in split]
    words = [word for words in split for word in words]
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))


def test_long_common_passages_take_few_suffixes(spark):
    passage = prose(1, 1000)
    docs = docs_of(spark, [f"{prose(2, 30)} {passage}", f"{passage} {prose(3, 30)}", f"{prose(4, 70)} {passage} {prose(5, 9)}"])
    runs = line_dedup.repeated_runs(docs, docs.selectExpr("doc_id", "0L text_hash").where("false")).collect()
    cut = {i: {word for r in runs if r.doc_id == i for word in range(r.first, r.first + r.words)} for i in range(3)}
    assert cut == {0: set(), 1: set(range(1000)), 2: set(range(70, 1070))}
    assert len(runs) < 600


@pytest.mark.parametrize("least", [3, 9, 12])
def test_repeated_passages_equal_those_of_a_plain_search(spark, least):
    pick = random.Random(least)
    parts = [" ".join(pick.choices("abcdef", k=pick.randrange(1, 30))) for _ in range(12)] + ["a b " * 9, "c " * 20]
    texts = [" ".join(pick.choices(parts, k=pick.randrange(1, 5))) for _ in range(60)]
    seen, whole, want = {}, set(), {}
    for doc, text in enumerate(texts):
        words = text.split()
        if text in whole:
            want[doc] = [] if len(words) >= least else words
            continue
        whole.add(text)
        cut = set()
        for first in range(len(words) - least + 1):
            origin, start = seen.setdefault(tuple(words[first : first + least]), (doc, first))
            if (origin, start) != (doc, first):
                cut.update(range(max(first, start + least) if origin == doc else first, first + least))
        want[doc] = [word for i, word in enumerate(words) if i not in cut]
    got = line_dedup.drop_repeated_lines(docs_of(spark, texts), min_words=least).collect()
    assert {r.doc_id: r.text.split() for r in got} == want


def test_what_is_left_of_a_near_copy_goes(spark):
    words = prose(1, 120).split()
    changed = " ".join([*words[:60], "changed", *words[61:]])
    docs = docs_of(spark, [" ".join(words), changed, " ".join(words), prose(2, 10), prose(2, 10)]).selectExpr("*", "1 AS _id", "2 AS cut", "3 AS row")
    left = lambda least: {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs, least_left=least).collect()}
    assert left(0) == {0: " ".join(words), 1: "changed", 2: "", 3: prose(2, 10), 4: prose(2, 10)}
    assert left(50) == left(0) | {1: ""}
    assert simhash_dedup.keep_one_per_group(docs).columns == docs.columns


def test_repeated_passages_go_from_inside_longer_lines(spark):
    passage = prose(1, 52)
    texts = [f"before this {passage} after it", f"x | {passage} own end\nlast", f"own start  {passage}\n{prose(8, 9)}", f"no {passage[:300]}"]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs_of(spark, texts), min_words=50).collect()}
    assert got == {0: texts[0], 1: "x | own end\nlast", 2: "own start\n" + prose(8, 9), 3: texts[3]}


@pytest.mark.parametrize("text, words, chars, symbols, lines, repeated", [
    (None, 0, 0, 0, 0, 0),
    ("a b c a b c", 6, 6, 0, 0, 6),
    ("é# é#\né# é#\n\n\n", 4, 8, 4, 1, 4),
    ("a b c d", 4, 4, 0, 0, 0),
])
def test_word_statistics(spark, text, words, chars, symbols, lines, repeated):
    row = compression_rules.quality_report(docs_of(spark, [text])).first()
    assert row[1:6] == (words, chars, symbols, lines, repeated)
    assert row.base_failed and not row.kept


def test_compression_bands_reject_repetition_and_noise(spark):
    noise = hashlib.sha512(b"0").hexdigest()
    for i in range(60):
        noise += " " + "".join(chr(33 + b % 90) for b in hashlib.sha512(str(i).encode()).digest())
    pick = random.Random(8)
    syllables = "an be con di er fo ga hi in ju ka lo mi no or pa qui re so ta un ve wi ya zo".split()
    plain = " ".join("".join(pick.choices(syllables, k=pick.randrange(1, 5))) for _ in range(900))
    good = compression_rules.keep_good(docs_of(spark, [plain, "tick tock clock rock " * 2 + "knock " * 400, noise], extra=True))
    assert [r.doc_id for r in good.collect()] == [0]


HINDI = """सुबह की पहली बस गाँव के चौराहे पर रुकती है तो चाय की दुकान से धुआँ उठ रहा होता है। बूढ़े किसान अपनी सब्ज़ियाँ टोकरी में
सजाकर शहर जाने की तैयारी करते हैं, जबकि बच्चे भारी बस्ते लिए पाठशाला की ओर दौड़ते दिखाई देते हैं। पिछले साल बारिश देर से आई थी, इसलिए
नहर का पानी बहुत कम रह गया और कई खेत सूखे पड़े रहे। इस बार पंचायत ने तालाब गहरा करवाया है और किनारे नीम तथा आम के पौधे लगाए हैं।
मेरी दादी कहती हैं कि पेड़ छाया ही नहीं, धैर्य भी सिखाते हैं। शाम को जब बिजली चली जाती है, लोग आँगन में बैठकर पुराने किस्से सुनाते हैं;
कोई बाँसुरी बजाता है, कोई ढोलक थामता है। डाकिया हफ़्ते में दो बार आता है और सबके नाम याद रखता है। उसकी साइकिल की घंटी सुनते ही
गली के कुत्ते भौंकने लगते हैं।"""
TAMIL = """காலை வெயில் கூரைகளைத் தொடும் முன்பே மீனவர்கள் படகுகளை மணலில் இழுத்து வைக்கிறார்கள். சந்தையில் பெண்கள் மல்லிகைப் பூ தொடுத்து விற்கிறார்கள்;
அருகில் ஒரு முதியவர் பழைய புத்தகங்களை அடுக்கி வைத்திருக்கிறார். என் அண்ணன் பள்ளியில் கணிதம் கற்பிக்கிறான், ஆனால் மாலையில் வயலுக்குச் சென்று
தண்ணீர் பாய்ச்சுவான். சென்ற ஆண்டு புயல் வந்தபோது தென்னை மரங்கள் பல சாய்ந்தன, வீடுகளின் ஓடுகள் பறந்தன. ஊர் மக்கள் ஒன்றாகச் சேர்ந்து
பாலத்தைச் சரிசெய்தார்கள். இப்போது குழந்தைகள் அதே பாலத்தில் நின்று ஆற்றில் கல் எறிந்து விளையாடுகிறார்கள். பாட்டி சமைக்கும் குழம்பின் வாசம் தெரு
முழுவதும் பரவும். இரவில் நிலா எழும்போது கோயில் மணி ஒலிக்க, நாங்கள் திண்ணையில் அமர்ந்து நாளைய வேலைகளைப் பற்றிப் பேசுவோம்."""


def test_compression_bands_hold_for_wide_letters(spark):
    pick = random.Random(8)
    syllables = "an be con di er fo ga hi in ju ka lo mi no or pa qui re so ta un ve wi ya zo".split()
    plain = " ".join("".join(pick.choices(syllables, k=pick.randrange(1, 5))) for _ in range(3000))
    # The same made-up words in Cyrillic (two bytes a letter) and Devanagari (three).
    scripts = [plain.translate({97 + i: first + i for i in range(26)}) for first in (0x430, 0x915)]
    good = [HINDI, TAMIL, *(text[:n] for text in [plain, *scripts] for n in (700, 2500, 15000))]
    repetitive = [text[:300] * 20 for text in [plain, HINDI, TAMIL, *scripts]]
    rules = compression_rules.WordRules(repeat_percent=100)
    kept = compression_rules.keep_good(docs_of(spark, good + repetitive), rules=rules)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(len(good)))


def test_resampling_prefers_texts_like_the_good_ones(spark):
    texts = [prose(i, 80) for i in range(60)] + ["*** ".join(prose(i, 80).split()) for i in range(40)]
    docs = docs_of(spark, texts, extra=True).selectExpr("*", "'own' AS key", "'own' AS log_weight", "'own' AS row")
    good = docs.where("doc_id < 30").select("doc_id")
    kept = importance_sampling.resample(docs, good, 0.6)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.key, r.log_weight, r.row) for r in kept.collect()} == {(i, "own", "own", "own") for i in range(60)}
    assert {r.doc_id for r in importance_sampling.resample_weights(docs, good, 0.6).collect()} == set(range(60))


def test_texts_without_words_are_never_drawn(spark):
    docs = docs_of(spark, [prose(i, 30) for i in range(10)] + [None, "", " \n"])
    good = docs.where("doc_id < 5").select("doc_id")
    for share, most in ((0.5, 5), (1.0, 10)):
        drawn = [r.doc_id for r in importance_sampling.resample(docs, good, share).collect()]
        assert len(drawn) == most and max(drawn) < 10


def test_kth_largest(spark):
    pick = random.Random(2)
    values = [pick.randrange(-10**12, 10**12) for _ in range(300)] + [7] * 50
    table = spark.createDataFrame([(v,) for v in values], "key long")
    for k in (1, 40, 170, 350):
        assert importance_sampling.kth_largest(table, "key", k) == sorted(values, reverse=True)[k - 1]
    assert importance_sampling.kth_largest(table, "key", 351) is None


def test_languages_of_held_out_texts(spark):
    # Made-up words with the endings of each language.
    parts = {"en": "th ing er wh ly", "de": "sch ung ein icht er", "fr": "eau eux que ou oi", "es": "ción os ado lla ar"}
    pick = random.Random(4)
    text = lambda lang: " ".join("".join(pick.choices(parts[lang].split(), k=2)) for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(list(parts) * 40)]
    model = language_id.fit(spark.createDataFrame(rows[:120] + [(0, None, "en"), (1, "x", None)], "doc_id long, text string, lang string"))
    got = {r.doc_id: r for r in language_id.identify(docs_of(spark, [r[1] for r in rows] + [None, "12 !!"]), model).collect()}
    assert all(got[i].lang_pred == lang and 0 <= got[i].score <= 1 for i, _, lang in rows[120:])
    assert got[160].lang_pred == got[161].lang_pred == "und"


def test_languages_without_texts_of_their_own(spark):
    texts = ["the cat and the dog", "there is the other one", "der hund und die katze", "das ist der andere", None, "123"]
    rows = [(t, lang) for t in texts[:2] for lang in ("en", "nl")] + [(t, "de") for t in texts[2:4]] + [(None, "fr"), ("123", "es")]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    found = [r.lang_pred for r in language_id.identify(docs_of(spark, texts), model).orderBy("doc_id").collect()]
    assert found == ["en", "en", "de", "de", "und", "und"]


def test_license_phrases_and_rules(spark):
    texts = [
        "Under the MIT license, under the mit License.", None, "xcc by nc", "CC\x00BY\x7fNC",
        "Licensed under the GNU Lesser General Public License, version 3.", "x " * 9000 + "Apache License, Version 2.0",
        "SPDX-License-Identifier: MIT",
    ]
    got = {r.doc_id: r[1:-1] for r in license_scan.scan_licenses(docs_of(spark, texts)).collect()}
    assert got == {
        0: (8, 2, 0, 4, "mit", "mit"), 1: (0, 0, None, None, "", ""), 2: (3, 0, None, None, "", ""),
        3: (3, 1, 0, 0, "cc-by-nc", "cc-by-nc"), 4: (10, 0, None, None, "", "lgpl-3"),
        5: (9005, 1, 9000, 9000, "apache-2", "apache-2"), 6: (4, 0, None, None, "", "mit"),
    }


def test_every_license_rule_passes_the_gate():
    for rule in signature_rules():
        fixed = rule.keyword + " " + rule.pattern.replace("[cs]", "c").replace("(?: licence)?", "")
        assert any(word in fixed for word in GATE_WORDS), rule


def readings(pattern):
    """Texts that a rule's pattern matches: one for every choice between its groups' alternatives."""
    group = re.search(r"\(\?:([^()]*)\)(\??)", pattern)
    if group:
        choices = group[1].split("|") + [""] * bool(group[2])
        return [r for c in choices for r in readings(pattern[: group.start()] + c + pattern[group.end() :])]
    return [re.sub(r"\[(.).*?\]", r"\1", pattern.replace(r"\d", "4")).replace("?", "").replace(".{1,120}", "x").replace(".{0,80}", "")]


def test_license_rules_find_their_keyword_and_gate_in_every_match():
    texts = [(rule, text) for rule in signature_rules() for text in readings(rule.pattern.replace(GRANT, "released under "))]
    texts += [(Rule(2, "gpl", "gpl", GRANT + "gpl"), text + "gpl") for text in readings(GRANT)]
    for rule, text in texts:
        assert re.fullmatch(rule.pattern, text), (rule, text)
        assert rule.keyword in text and any(word in text for word in GATE_WORDS), (rule, text)


def test_publishers_and_institutes_grant_nothing(spark):
    texts = ["published by MIT Press", "the data was provided by ISC", "provided by PostgreSQL", "it runs on FreeBSD", "distributed by the MIT license"]
    assert [r.labels for r in license_scan.scan_licenses(docs_of(spark, texts)).orderBy("doc_id").collect()] == ["", "", "", "", "mit"]


def test_grants_by_identifier_need_no_other_mention(spark):
    texts = {
        "Released under GPL-3.0": "gpl-3", "It is distributed under the GPL.": "gpl", "Available under the MPL 2.0": "mpl-2",
        "Published under Python-2.0": "psf-2", "Published by the river": "", "Public Domain Dedication and License": "pddl",
    }
    assert {r.doc_id: r.labels for r in license_scan.scan_licenses(docs_of(spark, texts)).collect()} == dict(enumerate(texts.values()))


def test_packing_fills_bins_without_conflicts(spark):
    pick = random.Random(6)
    rows = [(i, pick.choice([None, 0, 5, 30, 60, 250]), pick.choice(["a", "b", "c", None]), pick.randrange(40)) for i in range(400)]
    items = spark.createDataFrame(rows, "doc_id long, length int, source string, cluster long")
    packed = packing.best_fit_pack(items, 100, block_rows=150).collect()
    size, bins = {}, {}
    for p in packed:
        size[p.doc_id] = size.get(p.doc_id, 0) + p.length
        bins.setdefault(p.bin, []).append(p)
    assert size == {i: n or 0 for i, n, _, _ in rows}
    for held in bins.values():
        assert sum(p.length for p in held) <= 100
        for column in (2, 3):
            values = [rows[p.doc_id][column] for p in held if rows[p.doc_id][column] is not None]
            assert len(values) == len(set(values))
