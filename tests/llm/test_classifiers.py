"""Held-out accuracy of the text classifiers on small made-up corpora, and their odd rows."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import language, quality, toxicity
from reelrank.llm.textblocks import text_blocks

rng = random.Random(6)
SYLLABLES = {"aa": ["the", "ing", "wh", "th"], "bb": ["é", "eau", "que", "ou"], "cc": ["漢", "字", "かな"]}
ODD = [(9001, None), (9002, ""), (9003, " 12 !? "), (9004, "x"), (None, "thewh ing"), (9005, "thewhing " * 20000), (5, "thewh ing"), (5, "thewh ing")]


def sentence(lang, n=30):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def held(doc_id):
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % 5 == 0


def test_languages(spark):
    schema = "doc_id long, text string, lang string, score string"
    rows = [(i, sentence(lang), lang, "own") for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    table = spark.createDataFrame(rows + [(i, t, None, "own") for i, t in ODD], schema)
    found = language.identify_languages(table, language.fit_language_model(table)).collect()
    assert len(found) == len(table.collect()) and all(r.held_out == held(r.doc_id) and 0 <= r.score <= 1 for r in found)
    got = {r.doc_id: r.lang_pred for r in found}
    assert all(got[i] == lang for i, _, lang, _ in rows if i != 5)  # 5 has other texts too
    assert [got[i] for i in (9001, 9002, 9003, 9005)] == ["und", "und", "und", "aa"]
    assert language.fit_language_model(table.limit(0)) is None
    assert [r.lang_pred for r in language.identify_languages(table.limit(1), None).collect()] == ["und"]


def test_quality_keeps_sound_text(spark, documents):
    rows = [(i, sentence("aa") if i % 3 else " ".join(w.upper() + "!!" for w in sentence("aa").split())) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 3 == 1)) for i in range(240)], "doc_id long, quality int, toxic int")
    table = documents(rows + ODD)
    found = quality.grade_documents(table, quality.fit_quality_model(table, quality.grades(labels))).collect()
    kept = {r.doc_id: r.keep for r in found}
    assert all(kept[i] == (i % 3 > 0) for i in range(240))
    assert not kept[9001] and not kept[9002] and kept[9005] and len(found) == len(rows) + len(ODD)
    assert quality.fit_quality_model(documents([]), quality.grades(labels)) is None
    assert quality.grade_documents(documents([]), None).count() == 0


def test_ordinal_thresholds_are_in_order():
    draws = np.random.default_rng(1)
    grades = draws.integers(0, 4, 600)
    rows = [(np.array([0, 1]), quality.unit(np.array([g + draws.normal(0, 0.3), 2.0]))) for g in grades]
    model = quality.fit_ordinal(rows, grades, 4)
    assert (np.diff(model.thresholds) > 0).all()
    assert np.mean([round(model.tails(*row).sum()) == g for row, g in zip(rows, grades)]) > 0.8


def test_toxicity_is_found_anywhere_in_a_text(spark, documents):
    insults = ["stupid", "clown", "trash"]
    rows = []
    for i in range(600):
        words = sentence("aa", rng.randint(5, 90)).split()
        if i % 3 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((i, " ".join(words)))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows], "doc_id long, toxic int")
    long = [(9100, "thewh ing " * 20000 + "STUPID, " + "ingth " * 9)]
    net = toxicity.fit_toxicity(documents(rows), labels)
    found = {r.doc_id: r for r in toxicity.score_toxicity(documents(rows + ODD + long), net).collect()}
    apart = [i for i, _ in rows if held(i)]
    assert np.mean([found[i].predicted == (i % 3 == 0) for i in apart]) > 0.95
    assert found[9100].predicted == 1 and found[9005].predicted == 0 and found[9001].score == found[9002].score == 0
    assert toxicity.score_toxicity(documents([]), None).count() == 0


@pytest.mark.parametrize("name", ["word", "gram", "inf", "recf", "biasb", "recb", "look", "out"])
def test_gradient(name):
    net = toxicity.ToxicityNet()
    net.p = {k: v.astype(float) for k, v in net.p.items()}
    v, w = toxicity.read_block(next(text_blocks(pa.array(["you stupid clown " * 12, "short one"]))))

    def inputs():
        grams = np.add.reduceat(net.p["gram"][v.grams], v.gram_starts, axis=0) / v.gram_counts[:, None]
        return np.concatenate([net.p["word"][v.words], grams], axis=1)

    keep = {}
    net.forward(inputs(), w.at, keep)
    slopes = net.gradient(v, w.at, np.ones(len(w.at)), keep, inputs())[name]
    at = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
    sums = []
    for step in (1e-5, -2e-5):
        net.p[name][at] += step
        sums.append(net.forward(inputs(), w.at).sum())
    assert slopes[at] == pytest.approx((sums[0] - sums[1]) / 2e-5, rel=1e-4)
