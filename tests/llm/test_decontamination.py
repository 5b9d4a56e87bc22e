import hashlib
import re

import pytest

from reelrank.llm.decontamination import contamination, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def brute(docs, items):
    windows = {}
    for item_id, text in items:
        w = WORD.findall(lower(text))
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i : i + 13]), set()).add(str(item_id))
    out = []
    for doc_id, text in docs:
        w, hit, found = WORD.findall(lower(text)), set(), set()
        for window, ids in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= ids
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


P = [f"w{i}" for i in range(40)]
ITEMS = [
    (1, " ".join(P[:30])), (12, " ".join(P[10:25])), (2, "Short, ITEM here!"), (3, ""), (4, None), (5, "É word"), (6, "the the the the the"),
    (12, " ".join(P[10:25])), (7, " ".join(["a", "b"] * 10)), (8, "never seen anywhere else"),
]
DOCS = [
    (0, None), (1, ""), (2, "clean words only"), (3, " ".join(P[:13])), (4, " ".join(P[:12])), (5, ", ".join(P).upper()),
    (6, "x " * 600 + " ".join(P[5:18])), (7, "a short item HERE and short-item;here"), (8, "é word É  word"), (9, "the " * 9 + "end"),
    (10, "a b " * 30), (11, " ".join(P[3:16]) + " gap " + " ".join(P[3:20])), (3, " ".join(P[:13])), (3, "same id, other text"),
    (13, "!?"), (14, "yes " * 258 + " ".join(P[:13])), (15, "yes " * 247 + " ".join(P[:13])),
]


def test_matches_brute_force(spark, documents):
    got = contamination(documents(DOCS), spark.createDataFrame(ITEMS, "item_id long, text string")).drop("text_key")
    assert sorted(map(tuple, got.collect()), key=str) == brute(DOCS, ITEMS)


def test_drop_keeps_clean_rows_and_columns(spark, documents):
    table = documents(DOCS)
    kept = drop_contaminated(table, spark.createDataFrame(ITEMS, "item_id long, text string"))
    assert kept.columns == table.columns
    bad = {r[0] for r in brute(DOCS, ITEMS) if r[5]}
    assert sorted(r.doc_id for r in kept.collect()) == sorted([i for i, _ in DOCS if i not in bad] + [3])


@pytest.mark.parametrize("items", [[], [(1, None)]])
def test_no_benchmark_means_no_hits(spark, documents, items):
    got = contamination(documents([(1, "a b c")]), spark.createDataFrame(items, "item_id long, text string"))
    assert [(r.n_words, r.n_hit, r.contaminated) for r in got.collect()] == [(3, 0, False)]
