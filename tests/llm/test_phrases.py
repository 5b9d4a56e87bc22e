import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from reelrank.llm import phrases
from reelrank.llm.phrases import collocations, phrase_counts

SCHEMA = "lang string, text string"


def counted(rows):
    """Occurrences of all runs of up to four words, and all words, per language."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 5):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    return counts, words


def plain(rows, least, top):
    counts, words = counted(rows)
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(q) for q, b in candidates.items()):
                continue
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def made_texts(seed):
    """Random word runs, made up for the test, with signs, capitals, control characters and odd spacing."""
    rng = np.random.default_rng(seed)
    words = ["New", "york", "city", "é", "the", "of", "a", "a\x01", "a-b", " ", "x\x00", "Ünder", "in", "spite", "b"]
    gaps = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "\x0b"]
    rows = []
    for i in range(400):
        text = "".join(words[int(rng.zipf(1.4)) % len(words)] + gaps[rng.integers(len(gaps))] for _ in range(rng.integers(0, 60)))
        rows.append((("en", "de", None)[i % 3], text + " in spite of" * int(rng.integers(0, 3))))
    return rows + [(None, None), ("en", ""), ("xx", " \t."), ("fr", "un seul mot"), ("und", "in spite of it")] + rows[:9]


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 3000)
    rows = made_texts(1)
    table = spark.createDataFrame(rows, SCHEMA).repartition(6).withColumn("phrase", F.lit("own")).withColumn("n", F.lit(1))
    for least, top in ((5, 2000), (12, 7)):
        assert sorted(map(tuple, collocations(table, least, top).collect())) == plain(rows, least, top)


def test_counts_hold_over_all_borders_of_the_sorted_stream(spark):
    rows = made_texts(2)
    counts, words = counted(rows)
    want = {(lang, " ".join(p), len(p), n) for lang, f in counts.items() for p, n in f.items() if n >= 4} | {(lang, "", 0, n) for lang, n in words.items() if n}
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert set(map(tuple, phrase_counts(spark.createDataFrame(rows, SCHEMA), 4).collect())) == want
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([("en", None), (None, "one two")], SCHEMA)).count() == 0
