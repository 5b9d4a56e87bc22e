import hashlib
import random
import re
from collections import Counter

from reelrank.llm.substring_dedup import remove_repeated_passages


def brute(docs):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    first = {}
    for i, w in words:
        for s in range(len(w) - 12):
            if i is not None:
                key = tuple(w[s : s + 13])
                first[key] = min(i, first.get(key, i))
    out = []
    for i, w in words:
        gone = {p for s in range(len(w) - 12) if i is not None and first[tuple(w[s : s + 13])] < i for p in range(s, s + 13)}
        kept = " ".join(x for p, x in enumerate(w) if p not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    return Counter(out)


def test_matches_brute_force(spark, documents):
    rng = random.Random(4)
    word = lambda: rng.choice("aé漢") + str(rng.randrange(60))
    passages = [" ".join(word() for _ in range(n)) for n in (12, 13, 14, 40, 200)]
    docs = [(0, None), (1, ""), (2, " \t\n"), (3, "x " * 40), (4, "x " * 20), (None, passages[3]), (7, passages[4] + "\n\t end"), (7, passages[4])]
    for i in range(10, 90):
        parts = [" ".join(word() for _ in range(rng.randrange(30))) for _ in range(3)]
        docs.append((i, rng.choice([" ", "\n", "  \x0b"]).join([parts[0], rng.choice(passages), parts[1], rng.choice(passages), parts[2]])))
    docs += [(i, docs[20][1]) for i in range(200, 230)]
    got = remove_repeated_passages(documents(docs), with_text=True, least_buckets=3)
    assert Counter(map(tuple, got.collect())) == brute(docs)


def test_empty_table(documents):
    assert remove_repeated_passages(documents([]), least_buckets=2).count() == 0
