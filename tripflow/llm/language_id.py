"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of hashed letter n-grams. Each
language's labelled texts are clustered into a few centroids; a text gets the
language of the centroid with the highest cosine, and is rejected when it lies
further from that centroid than nearly all texts the centroid was made from.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.frames import map_rows, quoted

#: Length of a vector: n-grams share so many cells.
CELLS = 1 << 13
#: Characters looked at together.
PART = 1 << 20


@lru_cache(maxsize=1)
def is_letter() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the one- to three-letter n-grams of a text by cell; None if it has no letter.

    Case is ignored, and everything but letters counts as one blank.
    """
    total = None
    for at in range(0, len(text or ""), PART):
        codes = np.frombuffer(text[at : at + PART].lower().encode("utf-32-le", "replace"), np.uint32)
        letter = is_letter()[codes]
        if not letter.any():
            continue
        codes = np.concatenate(([32], np.where(letter, codes, 32), [32])).astype(np.uint64)
        c = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
        two = c[:-1] * np.uint64(0x9E3779B1) + c[1:]
        three = two[:-1] * np.uint64(0x85EBCA77) + c[2:]
        cells = (np.concatenate((c, two, three)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 13)
        counts = np.bincount(cells.astype(np.int64), minlength=CELLS)
        total = counts if total is None else total + counts
    return total


def vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vector of length one, with logarithmic term frequency."""
    x = np.log1p(counts) * idf
    return (x / (np.sqrt(x @ x) or 1.0)).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (rows of length one), the language of each, and the lowest cosine each accepts."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    reach: np.ndarray

    def nearest(self, text: str | None) -> tuple[str | None, float, bool]:
        """Nearest language, its cosine, and whether the text is near enough; None without letters."""
        counts = gram_counts(text)
        if counts is None or not self.languages:
            return None, 0.0, False
        cosines = self.centroids @ vector(counts, self.idf)
        best = int(cosines.argmax())
        return self.languages[best], float(min(1.0, max(0.0, cosines[best]))), bool(cosines[best] >= self.reach[best])


def cluster(vectors: np.ndarray, clusters: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from mutually distant rows: centroids and the cosine that 99 % of members reach."""
    chosen = [vectors.sum(axis=0)]
    for _ in range(min(clusters, len(vectors)) - 1):
        chosen.append(vectors[np.argmin(np.max(vectors @ np.array(chosen).T / np.linalg.norm(chosen, axis=1), axis=1))])
    centroids = np.array(chosen)
    for _ in range(rounds):
        centroids = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
        member = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.array([vectors[member == k].sum(axis=0) if (member == k).any() else c for k, c in enumerate(centroids)])
    centroids = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    cosines = vectors @ centroids.T
    member = cosines.argmax(axis=1)
    used = [k for k in range(len(centroids)) if (member == k).any()]
    return centroids[used], np.array([np.quantile(cosines[member == k, k], 0.01) for k in used])


def fit(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", clusters: int = 4, sample_per_language: int = 800) -> LanguageModel:
    """Learn from all rows with a text and a language.

    Document frequencies come from every row. Centroids come from the
    sample_per_language texts of each language with the lowest hashes, or from
    all of them if there are fewer; copies count once, so that a language with a
    single text in many copies is learned too.
    """
    rows = labelled.select(quoted(text_column).alias("text"), quoted(language_column).cast("string").alias("lang")).where("text is not null and lang is not null")

    def frequencies(batches: Iterator[dict]) -> Iterable[dict]:
        seen, texts = np.zeros(CELLS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                if (counts := gram_counts(text)) is not None:
                    seen += counts > 0
                    texts += 1
        yield {"cell": range(-1, CELLS), "n": [texts, *seen]}

    spread = map_rows(rows.select("text"), frequencies, "cell int, n bigint").groupBy("cell").agg(F.sum("n")).toPandas()
    counts = np.zeros(CELLS + 1)
    counts[spread.iloc[:, 0] + 1] = spread.iloc[:, 1]
    idf = np.log((1 + counts[0]) / (1 + counts[1:])) + 1

    # the highest hash drawn of each language: as few rows as there are languages; the draw then happens where the texts are read
    draw = F.xxhash64(F.lit("sample"), "text")
    lowest = Window.partitionBy("lang").orderBy("draw")
    drawn = rows.where(F.col("text").rlike(r"\p{L}")).select("lang", draw.alias("draw")).distinct()
    drawn = drawn.withColumn("place", F.row_number().over(lowest)).where(F.col("place") <= sample_per_language)
    limits = {r.lang: r.highest for r in drawn.groupBy("lang").agg(F.max("draw").alias("highest")).collect()}
    if not limits:
        return LanguageModel(idf, [], np.zeros((0, CELLS), np.float32), np.zeros(0))
    limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair))[F.col("lang")]
    sample = rows.where(draw <= limit).select("lang", "text").distinct()

    def vectors(batches: Iterator[dict]) -> Iterable[dict]:
        for batch in batches:
            found = [(lang, vector(c, idf)) for lang, text in zip(batch["lang"], batch["text"]) if (c := gram_counts(text)) is not None]
            yield {"lang": [lang for lang, _ in found], "vector": [v for _, v in found]}

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        found = np.stack(group["vector"])
        middle, reach = cluster(found[np.lexsort(found.T[:64])], clusters)  # in an order of their own
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": [c.tolist() for c in middle], "reach": reach})

    learned = map_rows(sample, vectors, "lang string, vector array<float>", rows_per_batch=100).groupBy("lang").applyInPandas(centroids, "lang string, centroid array<float>, reach double").collect()
    learned.sort(key=lambda r: (r.lang, r.centroid))
    return LanguageModel(
        idf, [r.lang for r in learned], np.array([r.centroid for r in learned], np.float32).reshape(-1, CELLS), np.array([r.reach for r in learned])
    )


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, language, nearest, score) for every row of docs, by its whole text.

    nearest is the language of the nearest centroid, score its cosine. language
    is the same, or 'und' where the text is too far from it. Both are 'und',
    with score 0, for null texts, texts without a letter and an untaught model.
    Equal cosines go to the language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task(batches: Iterator[dict]) -> Iterable[dict]:
        for rows in batches:
            found = [shared.value.nearest(t) for t in rows["text"]]
            yield {
                "id": rows["id"], "language": [x[0] if x[2] else "und" for x in found],
                "nearest": [x[0] or "und" for x in found], "score": [x[1] for x in found],
            }

    kind = docs.select(quoted(id_column)).dtypes[0][1]
    return map_rows(docs.select(quoted(id_column).alias("id"), quoted(text_column).alias("text")), task, f"id {kind}, language string, nearest string, score double")
