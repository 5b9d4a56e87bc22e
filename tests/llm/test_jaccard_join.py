import random
import re

import numpy as np

from reelrank.llm.components import connected_components
from reelrank.llm.jaccard_join import TARGET_RECALL, _paths, keep_one_per_class, near_duplicates, runs_needed


def shingles(text):
    w = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def brute(docs):
    sets = [shingles(t) for _, t in docs]
    links = {i: [j for j in range(len(docs)) if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(len(docs))}
    root = list(range(len(docs)))
    changed = True
    while changed:
        new = [min([root[i], *(root[j] for j in links[i])], key=lambda r: docs[r][0]) for i in range(len(docs))]
        changed, root = new != root, new
    return sorted((docs[i][0], docs[root[i]][0], len(links[i])) for i in range(len(docs)))


def test_matches_brute_force(spark, documents):
    rng = random.Random(8)
    text = lambda n: [f"{rng.choice('abcé')}{rng.randrange(500)}" for _ in range(n)]
    docs, common = [(0, None), (1, ""), (2, "!?"), (3, "one two"), (4, "One, two"), (5, "one"), (6, "a b c d e f"), (7, "a b c d e f g")], text(40)
    for group in range(12):
        base = text(rng.choice([30, 80, 200, 400]))
        for _ in range(rng.choice([1, 2, 5, 40])):
            new = list(base)
            for _ in range(rng.choice([0, 1, 2, 4])):
                new[rng.randrange(len(new))] = "edit" + str(rng.randrange(9999))
            docs.append((len(docs), " ".join(new)))
    base = text(150)
    for i in range(400):  # one large group of different near copies, more than a block holds
        docs.append((len(docs), " ".join(base[:i % 150] + [f"new{i}"] + base[i % 150 + 1:])))
    docs += [(len(docs) + i, " ".join(common + text(60))) for i in range(60)]
    docs += [(9000 + i, docs[60][1]) for i in range(30)]
    assert sorted(map(tuple, near_duplicates(documents(docs)).drop("text_key").collect())) == brute(docs)


def test_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(500, 550)]
    found = connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()
    assert {(r.node, r.root) for r in found} == {(i, 100) for i in range(100, 161)} | {(i, 7) for i in [7, *range(500, 550)]}


def test_sets_of_the_least_similarity_meet():
    rng = np.random.default_rng(2)
    missed = 0
    for n in (5, 9, 20, 100, 1000) * 60:
        tokens = rng.integers(0, 1 << 63, n + n // 4, dtype=np.uint64) * np.uint64(2)
        shared = n - n // 9  # a similarity of at least 0.8
        one, two = tokens[:n], np.concatenate([tokens[:shared], tokens[n : n + n // 9]])
        missed += not len(np.intersect1d(_paths(one, 0.8, runs_needed()), _paths(two, 0.8, runs_needed())))
    assert missed <= 3


def test_runs_follow_the_recall():
    assert runs_needed(0.5) < runs_needed(0.9995) < runs_needed(0.9999999)
    assert runs_needed(similarity=0.8) < runs_needed(similarity=0.5)


def test_hardest_pairs_meet_with_the_target_recall():
    rng, pairs, missed = np.random.default_rng(4), 4000, 0
    for _ in range(pairs):
        whole = rng.integers(0, 1 << 63, 500, dtype=np.uint64) * np.uint64(2)
        part = whole[:400]  # inside the other set, at a similarity of 0.8
        missed += not len(np.intersect1d(_paths(np.sort(whole), 0.8, runs_needed()), _paths(np.sort(part), 0.8, runs_needed())))
    assert missed <= (1 - TARGET_RECALL) * pairs


def test_one_document_of_each_class_stays(documents):
    long = " ".join(map(str, range(60)))
    docs = [(5, long), (3, long + " end"), (8, "alone here"), (8, "alone here"), (9, None), (10, ""), (None, long), (3, "same id, other text")]
    table = documents(docs)
    kept = keep_one_per_class(table)
    assert kept.columns == table.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect() if r.text) == [(3, long + " end"), (3, "same id, other text"), (8, "alone here"), (10, "")][:3]
    assert {r.doc_id for r in kept.collect()} == {3, 8, 9, 10}
