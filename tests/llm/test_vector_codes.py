import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import vector_codes
from reelrank.llm.vector_codes import assign, build_tree, encode_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def nearest(points, entries):
    return ((points[:, None, :] - entries[None]) ** 2).sum(axis=2)


def plain(rows, parts=8, entries=16, rounds=6):
    """The same codes from whole distance tables, one part at a time."""
    rows = sorted(rows, key=lambda r: (r[0], r[1]))
    whole = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 4096).astype(np.int64)
    codes, errors, books = [], np.zeros(len(rows), np.int64), []
    for points in np.split(whole, parts, axis=1):
        book = points[:entries].copy()
        for _ in range(rounds):
            found = nearest(points, book).argmin(axis=1)
            for e in range(len(book)):
                if (found == e).any():
                    book[e] = points[found == e].sum(axis=0) // (found == e).sum()
        table = nearest(points, book)
        codes.append(table.argmin(axis=1))
        errors += table.min(axis=1)
        books.append(book)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    by_label = {}
    for r, e in zip(rows, errors, strict=True):
        by_label[r[2]] = by_label.get(r[2], 0) + int(e)
    text = ["".join(f"{c:02x}" for c in row) for row in np.stack(codes, axis=1)]
    return sorted((r[0], t, int(e), by_label[r[2]], digest) for r, t, e in zip(rows, text, errors, strict=True))


def clustered(n, seed):
    rng = np.random.default_rng(seed)
    middles = rng.normal(0, 1, (12, 32))
    return [(i, [float(x) for x in middles[i % 12] + rng.normal(0, 0.05, 32)], None if i % 5 == 0 else i % 3) for i in range(n)]


def test_codes_equal_those_of_whole_distance_tables(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_VALUES", 32 * 300)
    rows = clustered(1500, 1) + [(2000 + i, [0.25] * 32, 7) for i in range(400)]
    rows += rows[:5]
    odd = [(-1, None, 1), (-2, [1.0, None] * 16, 1), (-3, [float("nan")] * 32, 1), (-4, [float("-inf")] * 32, 1), (-5, [], 1), (-6, [1.0], 1)]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(5).withColumn("code", F.lit("own")).withColumn("places", F.lit(1))
    want = plain(rows)
    assert sorted(map(tuple, encode_vectors(table).collect())) == want
    monkeypatch.setattr(vector_codes, "FEW_LABELS", 0)
    assert sorted(map(tuple, encode_vectors(table).collect())) == want


def test_few_vectors_and_none(spark):
    rows = [(i, [float(i), 0.5, -0.1], None) for i in range(3)]
    got = encode_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id, r.code, r.error) for r in got) == [(i, f"0{i}" + "00" * 7, 0) for i in range(3)]
    empty = encode_vectors(spark.createDataFrame([(1, None, 1)], SCHEMA))
    assert empty.columns == got[0].__fields__ and empty.count() == 0


@pytest.mark.parametrize("m", [1, 2, 5, 16])
def test_trees_settle_whole_nodes_and_keep_ties(m):
    rng = np.random.default_rng(m)
    middles = rng.integers(-4000, 4000, (m, 4))
    points = middles[rng.integers(0, m, 3000)] + rng.integers(-9, 10, (3000, 4))
    entries = middles.copy()
    entries[-1] = entries[0]
    order, tree = build_tree(points)
    found = assign(tree, entries)
    want = nearest(points, entries).argmin(axis=1)
    assert (found.codes == want[order]).all()
    assert (found.counts == np.bincount(want, minlength=m)).all()
    assert all((found.sums[e] == points[want == e].sum(axis=0)).all() for e in range(m))
    if m == 16:
        assert found.compared < len(points) / 2


def test_distances_beyond_a_long_are_refused(spark):
    with pytest.raises(Exception, match="does not fit a long"):
        encode_vectors(spark.createDataFrame([(1, [1e30] * 8, 1)], SCHEMA)).collect()
