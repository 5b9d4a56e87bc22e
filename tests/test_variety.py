import numpy as np
from reelrank.plans import common, model_jobs
from reelrank.sources.catalog import catalog_genres


def plain_list(scores, genres, k):
    """The rule in plain Python: predicted rating less half the likeness to the closest listed movie."""
    like = lambda a, b: len(genres[a] & genres[b]) / len(genres[a] | genres[b]) if genres[a] | genres[b] else 0.0
    out = []
    while len(out) < min(k, len(scores)):
        closest = {m: max((like(m, o) for o, _ in out), default=0.0) for m in scores if m not in dict(out)}
        best = min(closest, key=lambda m: (-(scores[m] - 0.5 * closest[m]), m))
        out.append((best, closest[best]))
    return out


def test_varied_lists_of_all_graders(spark, sf_dir):
    lists, plain = {}, {}
    for r in model_jobs.recommend_varied_lists(spark, sf_dir).collect():
        lists.setdefault(r.user_id, []).append(r)
    for r in model_jobs.recommend_for_new_users(spark, sf_dir).collect():
        plain.setdefault(r.user_id, []).append(r)
    assert lists.keys() == plain.keys() != set()
    genres = {r.movie_id: set(r.genres) for r in catalog_genres(common.extracted_catalog(spark, sf_dir, keep_line=True)).collect()}
    kinds = lambda rows: len(set().union(*(genres.get(r.movie_id, set()) for r in rows[:5])))
    for user, rows in lists.items():
        rows.sort(key=lambda r: r.position)
        plain[user].sort(key=lambda r: r.position)
        assert [r.position for r in rows] == list(range(1, len(rows) + 1)) and len({r.movie_id for r in rows}) == len(rows) == len(plain[user])
        worth = [r.prediction - 0.5 * r.likeness for r in rows]
        assert all(a >= b - 1e-9 for a, b in zip(worth, worth[1:]))
        missed = [r.prediction for r in plain[user] if r.movie_id not in {x.movie_id for x in rows}]
        assert all(min(r.prediction for r in rows) >= p - 0.5 - 1e-4 for p in missed)
    assert sum(map(kinds, lists.values())) >= sum(map(kinds, plain.values()))
