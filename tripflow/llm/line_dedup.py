"""Removal of passages that repeat earlier text line by line, within or across documents.

A window is a shortest run of lines that holds `min_words` words. The smallest
of its line hashes is its fingerprint (winnowing), so any repeated run of that
many words shares a fingerprint with its earlier copy. Fingerprints that occur
once are dropped at once. The positions of the others are joined with the
earlier positions of the same fingerprint, each match is extended both ways as
far as the lines agree, and the lines of matches with enough words go.

The joined positions of a very common line would grow with the square of their
number. Its positions are therefore told apart by the whole windows around
them, and each window is compared with its first occurrence alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import cut, free_names, importable, map_rows, quoted

#: Positions of one fingerprint that are still joined in pairs.
PAIRED = 16
#: Tasks that share the rows of a very common key.
SPREAD = 64


def windows(sizes: list[int], min_words: int) -> set[tuple[int, int]]:
    """Shortest runs (start, end) of at least min_words words from each start and up to each end."""
    found, n = set(), len(sizes)
    total = end = 0
    for start in range(n):
        while end < n and total < min_words:
            total += sizes[end]
            end += 1
        if total < min_words:
            break
        found.add((start, end))
        total -= sizes[start]
    total = start = 0
    for end in range(1, n + 1):
        total += sizes[end - 1]
        while total - sizes[start] >= min_words:
            total -= sizes[start]
            start += 1
        if total >= min_words:
            found.add((start, end))
    return found


def positions(text: str, min_words: int) -> Iterator[tuple[int, int, list[int], list[int], list[int]]]:
    """Every fingerprint of a text: its hash, its line, the hashes before and from that line on, and the words per line.

    The hashes before it run backwards. Both lists reach as far as the windows
    that chose the fingerprint. Lines without words don't count; the others are
    numbered from 0 and compared without the white space around them.
    """
    hashes, sizes = [], []
    for line in text.split("\n"):
        if n := len(line.split()):
            hashes.append(xxhash.xxh64_intdigest(line.strip()) >> 1)
            sizes.append(n)
    reach = {}
    for start, end in windows(sizes, min_words):
        at = hashes.index(min(hashes[start:end]), start, end)
        first, last = reach.get(at, (start, end))
        reach[at] = min(first, start), max(last, end)
    for at, (start, end) in reach.items():
        yield hashes[at], at, hashes[start:at][::-1], hashes[at:end], sizes[start:end]


def windows_around(at: int, before: list[int], after: list[int], words: list[int], min_words: int) -> Iterator[tuple[int, int, int]]:
    """(hash, start, end) of each window that holds the line `at`, from what positions() gives for it."""
    packed = memoryview(np.array([*reversed(before), *after], np.int64).tobytes())
    for start, end in windows(words, min_words):
        if start <= len(before) < end:
            yield xxhash.xxh64_intdigest(packed[8 * start : 8 * end]) >> 1, at - len(before) + start, at - len(before) + end


def agreeing(a: Column, b: Column) -> Column:
    """Number of elements up to the first that differs between two arrays."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs == 0, F.size(a)).otherwise(differs.cast("int") - 1)


def meet(rows: DataFrame, counted: DataFrame, key: str) -> DataFrame:
    """rows joined with counted, which holds each key once and the number of its rows, n.

    A key with over a thousandth of all rows is spread over several tasks.
    There are fewer than a thousand such keys, so they can be broadcast.
    """
    total = counted.agg(F.sum("n")).first()[0] or 0
    heavy = counted.where(F.col("n") * 1000 > total).select(key, F.lit(True).alias("heavy"))
    place = F.pmod(F.xxhash64("id", "body", "at"), F.lit(SPREAD)).cast("int")
    spread = rows.join(F.broadcast(heavy), key, "left").withColumn("part", F.when(F.col("heavy"), place).otherwise(0)).drop("heavy")
    copies = F.when(F.col("n") * 1000 > total, SPREAD).otherwise(1)
    return spread.join(counted.withColumn("part", F.explode(F.sequence(F.lit(0), copies - 1))), [key, "part"]).drop("part")


def extended_matches(found: DataFrame, min_words: int) -> DataFrame:
    """(id, body, start, end) of runs around a fingerprint that equal runs around an earlier position of it."""
    position = F.struct("id", "body", "at", "before", "after", "words")
    together = found.groupBy("mark").agg(F.sort_array(F.collect_list(position)).alias("all"))
    later = together.select("all", F.posexplode("all").alias("i", "new"))
    pairs = later.select("new", F.explode(F.slice("all", F.lit(1), F.col("i"))).alias("old")).where(
        F.struct("new.id", "new.body", "new.at") > F.struct("old.id", "old.body", "old.at")
    )
    matches = pairs.select(
        "new", agreeing(F.col("new.before"), F.col("old.before")).alias("left"), agreeing(F.col("new.after"), F.col("old.after")).alias("right")
    )
    equal = F.slice("new.words", F.size("new.before") - F.col("left") + 1, F.col("left") + F.col("right"))
    long = matches.where(F.aggregate(equal, F.lit(0), lambda total, n: total + n) >= min_words)
    return long.select("new.id", "new.body", (F.col("new.at") - F.col("left")).alias("start"), (F.col("new.at") + F.col("right")).alias("end"))


def repeated_windows(found: DataFrame, min_words: int) -> DataFrame:
    """(id, body, start, end) of windows around a fingerprint that occur earlier as well."""
    kind = dict(found.dtypes)["id"]

    def task(batches: Iterator[dict]) -> Iterable[dict]:
        for rows in batches:
            around = zip(rows["id"], rows["body"], rows["at"], rows["before"], rows["after"], rows["words"])
            runs = [(key, body, *run) for key, body, *position in around for run in windows_around(*position, min_words)]
            yield {name: [x[i] for x in runs] for i, name in enumerate(["id", "body", "run", "at", "end"])}

    columns = found.select("id", "body", "at", "before", "after", "words")
    runs = cut(map_rows(columns, task, f"id {kind}, body bigint, run bigint, at int, end int"))
    place = F.struct("id", "body", "at")
    first = cut(runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("n")).where("first != last"))
    return meet(runs, first, "run").where(place > F.col("first")).select("id", "body", F.col("at").alias("start"), "end")


def without(text: str, spans: Iterable[tuple[int, int]]) -> tuple[str, int]:
    """The text without the lines of these spans, and how many lines that were; blank lines behind them go too."""
    gone = {i for start, end in spans for i in range(start, end)}
    kept, number, removed = [], -1, 0
    for line in text.split("\n"):
        number += bool(line.split())
        if number in gone:
            removed += 1
        else:
            kept.append(line)
    return "\n".join(kept), removed


def drop_repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 50) -> DataFrame:
    """docs with repeated runs of lines removed from their texts, and the column removed_lines.

    A line goes if it lies in a run of lines with min_words words or more that
    also occurs earlier: in a document with a smaller id, or further up in the
    same one. The first occurrence stays. Rows with equal id and text count as
    one document, so repeated rows stay alike. Null ids come first; null texts
    stay null and empty ones empty, with no lines removed. A text all of whose
    lines repeat becomes empty; its row stays.
    """
    texts = docs.select(quoted(id_column).alias("id"), quoted(text_column).alias("text")).where("text is not null")
    texts = texts.withColumn("body", F.xxhash64("text"))
    kind = dict(texts.dtypes)["id"]

    def count(batches: Iterator[dict]) -> Iterable[dict]:
        for rows in batches:
            marks = Counter(found[0] for text in rows["text"] for found in positions(text, min_words))
            yield {"mark": list(marks), "n": list(marks.values())}

    def locate(batches: Iterator[dict]) -> Iterable[dict]:
        for rows in batches:
            found = [(key, body, *x) for key, body, text in zip(rows["id"], rows["body"], rows["text"]) for x in positions(text, min_words)]
            yield {name: [x[i] for x in found] for i, name in enumerate(["id", "body", "mark", "at", "before", "after", "words"])}

    # rows with equal id and text are one document here
    once = texts.select("text", "id", "body")
    repeated = cut(map_rows(once, count, "mark bigint, n bigint").groupBy("mark").agg(F.sum("n").alias("n")).where("n > 1"))
    columns = f"id {kind}, body bigint, mark bigint, at int, before array<bigint>, after array<bigint>, words array<int>"
    found = cut(meet(map_rows(once, locate, columns), repeated, "mark"))
    later = extended_matches(found.where(F.col("n") <= PAIRED), min_words).union(repeated_windows(found.where(F.col("n") > PAIRED), min_words))
    spans = later.groupBy("id", "body").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    key, body, found, removed, result = free_names(docs, "key", "body", "spans", "removed_lines", "result")
    spans = spans.select(F.col("id").alias(key), F.col("body").alias(body), F.col("spans").alias(found))

    @F.pandas_udf("struct<text: string, removed: int>")
    def cleaned(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        cells = [(t, 0) if s is None or t is None else without(t, ((x["start"], x["end"]) for x in s)) for t, s in zip(text, spans)]
        return pd.DataFrame(cells, columns=["text", "removed"])

    same = quoted(id_column).eqNullSafe(F.col(key)) & (F.xxhash64(quoted(text_column)) == F.col(body))
    joined = importable(docs).join(spans, same, "left").withColumn(result, cleaned(quoted(text_column), F.col(found)))
    kept = [F.col(f"{result}.text").alias(c) if c == text_column else quoted(c) for c in docs.columns]
    return joined.select(*kept, F.col(f"{result}.removed").alias(removed))
