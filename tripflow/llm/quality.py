"""Text quality from weak labels: heuristic labellers, expectation-maximisation, a linear scorer.

Labellers each look for one sign of good or bad text and else abstain. How far
each can be trusted isn't given: expectation-maximisation finds it from how
their votes agree over the whole corpus. The resulting probabilities train a
logistic scorer on hashed features of the text, which then judges every text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import importable, map_rows, quoted

#: Cells of the hashed features.
CELLS = 1 << 11
#: N-grams that a text would need to weigh as much as no evidence at all: short texts get mild scores.
EVIDENCE = 200
GOOD, BAD, ABSTAIN = "+", "-", "0"


@lru_cache(maxsize=1)
def shapes() -> np.ndarray:
    """Class of each code point: capital, small letter, digit, white space, or the ASCII symbol itself."""
    kinds = np.full(0x110000, ord("?"), np.uint8)
    kinds[:128] = range(128)
    for c in range(0x110000):
        s = chr(c)
        if s.isalpha():
            kinds[c] = ord("A") if s.isupper() else ord("a")
        elif s.isdigit():
            kinds[c] = ord("9")
        elif s.isspace():
            kinds[c] = 10 if s == "\n" else 32
    return kinds


#: Whether a class of characters is letters or digits.
NAMED = np.array([chr(c) in "Aa9" for c in range(128)], np.int32)


@dataclass(frozen=True)
class Traits:
    """Measures of one text that the labellers judge."""

    words: int
    capitals: float  # share of letters
    symbols: float  # symbols per word, apart from those that end sentences or phrases
    repeats: float  # share of words that equal the one before
    bare: float  # share of words without a letter or digit
    short: float  # share of words with up to three characters


def traits(words: list[str], shape: np.ndarray) -> Traits:
    """Traits of a text given as its words and the class of each of its characters."""
    n = max(1, len(words))
    count = np.bincount(shape, minlength=128)
    letters = int(count[ord("A")] + count[ord("a")])
    plain = letters + int(count[[ord("9"), 10, 32, *map(ord, ".,;:'-?\"()")]].sum())
    inside = (shape != 32) & (shape != 10)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    named = NAMED[shape]
    bare = int((np.add.reduceat(named, starts) == 0).sum()) if len(starts) else 0
    return Traits(
        len(words), int(count[ord("A")]) / max(1, letters), (len(shape) - plain) / n, sum(map(str.__eq__, words, words[1:])) / n,
        bare / n, int((lengths < 4).sum()) / n,
    )


#: Each returns GOOD, BAD or ABSTAIN for the traits of a text.
LABELLERS = {
    "shouting": lambda t: BAD if t.capitals > 0.35 and t.words > 3 else ABSTAIN,
    "symbols": lambda t: BAD if t.symbols > 0.6 else ABSTAIN,
    "repeated words": lambda t: BAD if t.repeats > 0.2 else ABSTAIN,
    "table leftovers": lambda t: BAD if t.bare > 0.2 else ABSTAIN,
    "plain sentences": lambda t: GOOD if t.capitals < 0.2 and t.symbols < 0.1 and t.repeats < 0.05 else ABSTAIN,
    "function words": lambda t: ABSTAIN if t.words < 20 else GOOD if t.short - t.bare > 0.15 else BAD if t.short - t.bare < 0.02 else ABSTAIN,
    "clean marks": lambda t: GOOD if t.symbols + t.bare < 0.05 else BAD if t.symbols + t.bare > 0.3 else ABSTAIN,
}


def features(words: list[str], shape: np.ndarray) -> np.ndarray:
    """Hashed character-class n-grams and word repetition, as square roots of their shares."""
    c = shape.astype(np.uint32)
    two = c[:-1] * np.uint32(131) + c[1:]
    three = two[:-1] * np.uint32(137) + c[2:] + np.uint32(77)
    cells = (np.concatenate((c, two, three)) * np.uint32(2654435761)) >> np.uint32(32 - 11)
    x = np.bincount(cells, minlength=CELLS) / (len(cells) + EVIDENCE)
    x[0] += sum(map(str.__eq__, words, words[1:])) / (len(words) + EVIDENCE / 20)
    return np.sqrt(x).astype(np.float32)


def look(text: str | None) -> tuple[list[str], np.ndarray]:
    """Words of a text, and the class of each of its characters."""
    text = text or ""
    return text.split(), shapes()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]


def vote(text: str | None) -> str:
    """One character per labeller."""
    t = traits(*look(text))
    return "".join(f(t) for f in LABELLERS.values())


def settle(votes: dict[str, int], rounds: int = 100) -> tuple[dict[str, float], dict[str, float]]:
    """By expectation-maximisation: the probability of good text for each pattern of votes, and each labeller's accuracy.

    A pattern of votes counts as often as it occurs. The start takes any bad
    vote at its word, which also settles which of the two classes is the good one.
    """
    if not votes:
        return {}, {}
    patterns, weight = list(votes), np.array(list(votes.values()), float)
    cast = np.array([[[v == k for k in (GOOD, BAD, ABSTAIN)] for v in p] for p in patterns], float)
    good = np.array([0.1 if BAD in p else 0.9 for p in patterns])
    for _ in range(rounds):
        share = (weight @ good + 1) / (weight.sum() + 2)
        given = [np.einsum("p,pjk->jk", weight * g, cast) + 0.5 for g in (good, 1 - good)]
        given = [x / x.sum(axis=1, keepdims=True) for x in given]
        logs = [np.einsum("pjk,jk->p", cast, np.log(x)) + np.log(s) for x, s in zip(given, (share, 1 - share))]
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    right = weight @ (good[:, None] * cast[:, :, 0] + (1 - good)[:, None] * cast[:, :, 1])
    voted = weight @ (cast[:, :, 0] + cast[:, :, 1])
    return dict(zip(patterns, good.tolist())), {name: float(r / v) for name, r, v in zip(LABELLERS, right, voted) if v}


def regress(x: np.ndarray, y: np.ndarray, rounds: int = 300, penalty: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on probabilities y, by accelerated gradient steps."""
    weights, bias = np.zeros(x.shape[1], np.float32), 0.0
    if not len(x):
        return weights, 10.0
    balance = np.where(y > 0.5, 0.5 / max(1e-9, (y > 0.5).mean()), 0.5 / max(1e-9, (y <= 0.5).mean()))
    momentum, push, step = np.zeros_like(weights), 0.0, 4.0
    for _ in range(rounds):
        error = (1 / (1 + np.exp(-np.clip(x @ (weights + 0.9 * momentum) + bias + 0.9 * push, -50, 50))) - y) * balance / len(y)
        error = error.astype(np.float32)
        momentum = 0.9 * momentum - step * (x.T @ error + penalty * weights)
        push = 0.9 * push - step * error.sum()
        weights, bias = weights + momentum, bias + push
    return weights, float(bias)


@dataclass(frozen=True)
class QualityModel:
    """A linear scorer, and the accuracy found for each labeller that voted."""

    weights: np.ndarray
    bias: float
    accuracies: dict[str, float]

    def score(self, text: str | None) -> float:
        """Probability that a text is good; 0 if it has no words."""
        if not text or text.isspace():
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(features(*look(text)) @ self.weights + self.bias, -50, 50))))


def fit(docs: DataFrame, text_column: str = "text", sample_rows: int = 4000) -> QualityModel:
    """Learn from the texts alone; no label is read.

    The labellers vote on every text. The scorer learns from about sample_rows
    of them, half drawn from texts with a bad vote, by a hash of the text; copies count once.
    """
    texts = docs.select(quoted(text_column).alias("text")).where("text is not null")

    def votes(batches: Iterator[dict]) -> Iterable[dict]:
        seen = Counter()
        for rows in batches:
            seen.update(map(vote, rows["text"]))
        yield {"votes": list(seen), "n": list(seen.values())}

    # at most three to the power of the number of labellers
    counts = {r.votes: r.n for r in map_rows(texts, votes, "votes string, n bigint").groupBy("votes").agg(F.sum("n").alias("n")).collect()}
    good, accuracies = settle(counts)
    bad_votes = sum(n for v, n in counts.items() if BAD in v)
    chance = {bad: sample_rows / 2 / max(1, bad_votes if bad else sum(counts.values()) - bad_votes) for bad in (True, False)}
    draw = F.xxhash64(F.lit("sample"), "text") / 2.0**64 + 0.5
    drawn = texts.withColumn("draw", draw).where(F.col("draw") < min(1.0, max(chance.values())))

    def learn_from(batches: Iterator[dict]) -> Iterable[dict]:
        for rows in batches:
            cast = [(t, v) for t, d in zip(rows["text"], rows["draw"]) if d < chance[BAD in (v := vote(t))]]
            yield {"x": [features(*look(t)).tobytes() for t, _ in cast], "y": [good[v] for _, v in cast]}

    sample = sorted(map_rows(drawn, learn_from, "x binary, y double").distinct().collect())
    x = np.array([np.frombuffer(r.x, np.float32) for r in sample]).reshape(-1, CELLS)
    weights, bias = regress(x, np.array([r.y for r in sample]))
    # the sample holds as many bad texts as good ones; the corpus doesn't
    share = (sum(n * good[v] for v, n in counts.items()) + 1) / (sum(counts.values()) + 2)
    return QualityModel(weights, bias + float(np.log(share / (1 - share))), accuracies)


def judge(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score, keep) for every row of docs; keep is score >= 0.5.

    Null texts and texts without words have score 0 and aren't kept.
    Repeated rows get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task(batches: Iterator[dict]) -> Iterable[dict]:
        for rows in batches:
            scores = [shared.value.score(t) for t in rows["text"]]
            yield {"id": rows["id"], "score": scores, "keep": [s >= 0.5 for s in scores]}

    kind = docs.select(quoted(id_column)).dtypes[0][1]
    return map_rows(docs.select(quoted(id_column).alias("id"), quoted(text_column).alias("text")), task, f"id {kind}, score double, keep boolean")


def keep_good(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """The rows of docs, unchanged, whose text judge() would keep."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) >= 0.5 for t in texts], dtype=bool)

    return importable(docs).where(good(quoted(text_column)))
