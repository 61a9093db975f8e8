"""Exact ranked lexical search in sparse ball trees.

A document is a sparse vector with the weight of each query term that it holds,
and its score for a query is the inner product with the query's terms. Each
task puts its documents into balls, halved from one that holds them all. Within
a ball no inner product exceeds that of its centre by more than its radius
allows, so a query opens balls best first and stops at the first that can't
hold a better document. Scores are computed at the leaves, in integers.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.frames import cut, map_rows, quoted

#: For each byte of UTF-8, its part in a term: a blank if it has none, lower case for A-Z.
LETTERS = bytes(c if c > 127 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))
#: Documents of one tree, and of a leaf at most.
TREE, LEAF = 1024, 64
#: Groups of queries with terms in common, each with its own radii.
GROUPS = 8
#: Queries answered in one pass over the documents.
QUERIES = 1000
#: Documents ranked first, so that later ones have a score to beat.
FIRST = 20_000


def terms(text: str | None) -> list[bytes]:
    """Terms of a text in order: runs of letters, digits and characters beyond ASCII, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(LETTERS).split()


@dataclass(frozen=True)
class Queries:
    """Query texts as sets of term numbers, with what the corpus says about terms and lengths."""

    vocabulary: dict[bytes, int]
    sets: list[np.ndarray]
    weights: np.ndarray
    documents: int
    words: int

    @cached_property
    def groups(self) -> np.ndarray:
        """Group of each query: that of the most alike of up to GROUPS queries that differ much from each other."""
        held = np.zeros((len(self.sets), len(self.vocabulary)), np.float32)
        for row, s in zip(held, self.sets):
            row[s] = 1 / max(1, len(s)) ** 0.5
        heads = [0]
        while len(heads) < min(GROUPS, len(held)):
            heads.append(int((held @ held[heads].T).max(axis=1).argmin()))
        return (held @ held[heads].T).argmax(axis=1)

    def vectors(self, lengths: np.ndarray, rows: np.ndarray, columns: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What each term adds to the score of each document that holds it."""
        m = 50 + 50 * lengths * self.documents // max(1, self.words)
        out = np.zeros((len(lengths), len(self.vocabulary)), np.int64)
        out[rows, columns] = self.weights[columns] * (1_000_000_000 * counts // (1000 * counts + 20 * m[rows]))
        return out


@dataclass(frozen=True)
class Tree:
    """Balls of a tree, the first being the root: centre, a radius for each group of queries, and what lies inside."""

    centres: np.ndarray
    radii: np.ndarray
    inside: list[tuple[int, int] | np.ndarray]


def grow(x: np.ndarray, subspaces: np.ndarray) -> Tree:
    """Tree over the rows of x; subspaces has a row of zeros and ones for each group, marking its columns.

    A ball is halved between two rows that lie far apart. A radius is the
    largest distance of a row from the centre in the group's columns, rounded up.
    """
    centres, radii, inside, open_ = [], [], [], [(np.arange(len(x)), -1, 0)]
    while open_:
        rows, parent, side = open_.pop()
        number, part = len(centres), x[rows]
        centre = part.mean(axis=0)
        apart = (part - centre) ** 2
        centres.append(centre)
        radii.append(np.sqrt((apart @ subspaces.T).max(axis=0)) * (1 + 1e-6))
        if parent >= 0:
            inside[parent] = (number, inside[parent][1]) if side == 0 else (inside[parent][0], number)
        if len(rows) <= LEAF:
            inside.append(rows)
            continue
        a = part[apart.sum(axis=1).argmax()]
        b = part[((part - a) ** 2).sum(axis=1).argmax()]
        order = np.argsort(part @ (b - a), kind="stable")
        half = len(rows) // 2
        inside.append((-1, -1))
        open_ += [(rows[order[:half]], number, 0), (rows[order[half:]], number, 1)]
    return Tree(np.array(centres), np.array(radii), inside)


class Best:
    """The k best (score, document) of one query, equal scores by smaller document; only those above `floor` enter."""

    def __init__(self, k: int, floor: int):
        self.k, self.floor = k, floor
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take the documents that belong to the best."""
        good = scores > self.floor
        if good.any():
            scores, ids = np.concatenate((self.scores, scores[good])), np.concatenate((self.ids, ids[good]))
            order = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[order], ids[order]
            if len(order) == self.k:
                # a later document with this very score may still have a smaller id
                self.floor = max(self.floor, int(self.scores[-1]) - 1)


def search(tree: Tree, scores: np.ndarray, ids: np.ndarray, queries: Queries, best: list[Best]) -> int:
    """Bring the best of every query up to date with the documents of a tree; returns the leaves opened."""
    opened = 0
    for number, (wanted, group, top) in enumerate(zip(queries.sets, queries.groups, best)):
        if not len(wanted):
            continue
        # Cauchy-Schwarz, with room for what the sums in floating point may lack
        bounds = (tree.centres[:, wanted].sum(axis=1) + len(wanted) ** 0.5 * tree.radii[:, group]) * (1 + 1e-6) + 1
        ahead = [(-bounds[0], 0)]
        while ahead and -ahead[0][0] > top.floor:
            _, ball = heapq.heappop(ahead)
            inner = tree.inside[ball]
            if isinstance(inner, tuple):
                for child in inner:
                    heapq.heappush(ahead, (-bounds[child], child))
            else:
                opened += 1
                top.add(scores[np.ix_(inner, wanted)].sum(axis=1), ids[inner])
    return opened


def rank(
    docs: DataFrame, queries: DataFrame, k: int = 50, id_column: str = "doc_id", text_column: str = "text",
    query_id_column: str = "item_id", query_text_column: str = "text",
) -> DataFrame:
    """(query_id, rank, id, score) of the k documents with the highest scores above 0 for each query.

    A term's weight falls with the documents that hold it, and its part in a
    score grows with its occurrences in a document, less so in long documents.
    Equal scores go to the smaller id. Repeated documents rank each; a query row
    that repeats id and text counts once, and of rows with one id and different
    texts each is ranked by itself. Null texts have no terms, so they find
    nothing and aren't found. Document ids are integers; null ids take no part.
    """
    asked = queries.select(quoted(query_id_column).alias("query_id"), quoted(query_text_column).alias("text")).where("text is not null").distinct()
    kind = dict(asked.dtypes)["query_id"]
    total = asked.count()
    rows = docs.select(quoted(id_column).cast("bigint").alias("id"), quoted(text_column).alias("text")).where("id is not null")
    result = docs.sparkSession.createDataFrame([], f"query_id {kind}, rank int, id bigint, score bigint")
    # a query set of any size is answered in blocks that each fit into a task
    blocks = -(-total // QUERIES)
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == block).collect()
        if part:
            result = result.union(rank_block(rows, sorted(part, key=lambda q: (str(q.query_id), q.text)), k, kind))
    return result


def rank_block(rows: DataFrame, asked: list, k: int, kind: str) -> DataFrame:
    """The ranking for a few queries that a task can hold."""
    spark = rows.sparkSession
    sets = [sorted(set(terms(q.text))) for q in asked]
    vocabulary = {t: i for i, t in enumerate(sorted({t for s in sets for t in s}))}
    sent = spark.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[dict]) -> Iterable[dict]:
        for batch in batches:
            held = [terms(t) for t in batch["text"]]
            found = [Counter(filter(sent.value.__contains__, words)) for words in held]
            yield {
                "id": batch["id"], "n": [len(words) for words in held],
                "term": [[sent.value[t] for t in f] for f in found], "tf": [list(f.values()) for f in found],
            }

    counted = cut(map_rows(rows, count, "id bigint, n bigint, term array<int>, tf array<bigint>", rows_per_batch=500).where("n > 0"))
    documents, words = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(vocabulary))
    for term, n in counted.select(F.explode("term").alias("term")).groupBy("term").agg(F.count("*")).collect():
        frequency[term] = n
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * frequency + 1))).astype(np.int64)
    numbered = Queries(vocabulary, [np.array([vocabulary[t] for t in s], np.int64) for s in sets], weights, documents, words)

    # the k-th best score among some documents is one that the others must reach
    draw = F.xxhash64(F.lit("first"), "id") / 2.0**64 + 0.5
    early = search_all(counted.where(draw * documents < FIRST), numbered, [0] * len(asked), k).where(F.col("rank") == k)
    floors = {r.query: r.score - 1 for r in early.collect()}
    found = search_all(counted, numbered, [max(0, floors.get(i, 0)) for i in range(len(asked))], k)
    names = spark.createDataFrame([(i, q.query_id) for i, q in enumerate(asked)], f"query int, query_id {kind}")
    return found.join(F.broadcast(names), "query").select("query_id", "rank", "id", "score")


def search_all(counted: DataFrame, queries: Queries, floors: list[int], k: int) -> DataFrame:
    """(query, rank, id, score) of the k best documents of each query with scores above its floor."""
    shared = counted.sparkSession.sparkContext.broadcast((queries, floors))

    def task(batches: Iterator[dict]) -> Iterable[dict]:
        queries, floors = shared.value
        best = [Best(k, floor) for floor in floors]
        subspaces = np.zeros((int(queries.groups.max()) + 1, len(queries.vocabulary)))
        for wanted, group in zip(queries.sets, queries.groups):
            subspaces[group, wanted] = 1
        for batch in batches:
            sizes = np.array([len(t) for t in batch["term"]])
            flat = [np.fromiter((x for r in batch[name] for x in r), np.int64, sizes.sum()) for name in ("term", "tf")]
            scores = queries.vectors(np.array(batch["n"], np.int64), np.repeat(np.arange(len(sizes)), sizes), *flat)
            search(grow(scores.astype(float), subspaces), scores, np.array(batch["id"], np.int64), queries, best)
        for number, top in enumerate(best):
            if len(top.ids):
                yield {"query": [number] * len(top.ids), "id": top.ids, "score": top.scores}

    found = map_rows(counted, task, "query int, id bigint, score bigint", rows_per_batch=TREE)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query", "rank", "id", "score")
