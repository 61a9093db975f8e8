"""Ranked search against scores computed one by one."""

import math
import random
import re

import numpy as np
import pytest

from tripflow.llm import ball_tree

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def found_terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs, items, k):
    held = {i: found_terms(t) for i, t in docs}
    held = {i: t for i, t in held.items() if t}
    total, words = len(held), sum(map(len, held.values()))
    ranking = {}
    for item, text in items:
        scores = []
        for i, mine in held.items():
            m = 100 - 50 + (50 * len(mine) * total) // words
            score = 0
            for term in set(found_terms(text)):
                df, tf = sum(term in t for t in held.values()), mine.count(term)
                score += math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) * ((1000000000 * tf) // (1000 * tf + 20 * m))
            if score > 0:
                scores.append((-score, i))
        ranking |= {(item, place): (i, -score) for place, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return ranking


@pytest.mark.parametrize("tree, leaf, queries", [(1024, 64, 1000), (40, 3, 5)])
def test_ranking_equals_brute_force(spark, monkeypatch, tree, leaf, queries):
    for name, value in {"TREE": tree, "LEAF": leaf, "QUERIES": queries, "FIRST": 60}.items():
        monkeypatch.setattr(ball_tree, name, value)
    pick = random.Random(3)
    pools = [[f"{c}{i}" for i in range(60)] for c in "abÉ"]  # three vocabularies, like languages
    docs = [(i, " ".join(pick.choices(pools[i % 3], weights=range(1, 61), k=pick.randrange(1, 80)))) for i in range(240)]
    docs += [(300 + i, docs[5][1]) for i in range(12)]  # copies tie
    docs += [(400, None), (401, ""), (402, " .,\n"), (403, "A7\x00a7_A7 é"), (404, "É3 " * 5000)]
    items = [(i, " ".join(pick.sample(pools[i % 3], 8)).upper()) for i in range(12)] + [(20, None), (21, "?!"), (22, "nowhere"), (23, docs[5][1]), (24, "a7")]
    df = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, query_id string, rank int")
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = {(r.query_id, r["rank"]): (r.id, r.score) for r in ball_tree.rank(df, asked, k=9).collect()}
    assert got == brute_force(docs, [(i, t and "".join(c.lower() if c.isascii() else c for c in t)) for i, t in items], 9)
    assert ball_tree.rank(df.limit(0), asked).count() == 0 == ball_tree.rank(df, asked.limit(0)).count()


def test_balls_of_other_vocabularies_stay_closed():
    pick = np.random.default_rng(1)
    scores = np.zeros((600, 40), np.int64)
    scores[:300, :20] = pick.integers(0, 9, (300, 20))
    scores[300:, 20:] = pick.integers(0, 9, (300, 20))
    sets = [np.arange(20), np.arange(20, 40)]
    queries = ball_tree.Queries({bytes([i]): i for i in range(40)}, sets, np.ones(40, np.int64), 600, 600)
    subspaces = np.zeros((2, 40))
    for group, wanted in zip(queries.groups, sets):
        subspaces[group, wanted] = 1
    tree = ball_tree.grow(scores.astype(float), subspaces)
    leaves = sum(isinstance(inside, np.ndarray) for inside in tree.inside)
    best = [ball_tree.Best(5, 0) for _ in sets]
    opened = ball_tree.search(tree, scores, np.arange(600), queries, best)
    assert opened <= leaves + 2  # of twice as many
    for wanted, top in zip(sets, best):
        true = scores[:, wanted].sum(axis=1)
        assert top.ids.tolist() == np.lexsort((np.arange(600), -true))[:5].tolist()
