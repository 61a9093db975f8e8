"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked at a small bit distance.

Candidates come from a ring of bit segments. If two fingerprints differ in at
most `max_bits` bits, some segment starts a chain whose first 1, 2, ... segments
differ in no more than their proportional share of those bits. With five
segments and two bits that share is 0.4 a segment, so the first two segments of
the chain are equal: they are the join key, and the later shares drop most
candidates before the whole distance is counted. Where a key is crowded, it is
lengthened by a part of the remaining bits: cut into one part more than bits may
differ, one part is equal again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, islice

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.components import connected_components
from tripflow.llm.frames import cut, map_rows, quoted

#: Seed of the shingle hash.
SEED = 42
#: Shingles hashed at a time, so that a very long text needs little memory.
PART = 1 << 16
#: Fingerprints under one key that are still compared in pairs.
PAIRED = 32


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text, 0 to 2^64-1.

    A-Z count as a-z and ASCII white space parts words. A bit is set when more
    than half of the shingles' hashes have it; a text shorter than a shingle
    has one, of all its words, and a text without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashed, space = xxhash.xxh64_intdigest, b" ".join
    shingles = map(space, zip(*(islice(words, k, None) for k in range(shingle_words)))) if len(words) >= shingle_words else iter([space(words)])
    count, ones = 0, np.zeros(64, np.int64)
    while part := [hashed(s, SEED) for s in islice(shingles, PART)]:
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        count += len(part)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, bits) for every row of docs; bits is the fingerprint as a signed 64-bit integer."""

    def task(batches: Iterator[dict]) -> Iterable[dict]:
        for rows in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in rows["text"]], np.uint64)
            yield {"id": rows["id"], "bits": prints.view(np.int64)}

    kind = docs.select(quoted(id_column)).dtypes[0][1]
    return map_rows(docs.select(quoted(id_column).alias("id"), quoted(text_column).alias("text")), task, f"id {kind}, bits bigint")


def segments(max_bits: int) -> list[int]:
    """Masks of the ring's segments, as signed integers: 2 * max_bits + 1 of nearly equal width."""
    m = 2 * max_bits + 1
    ends = [64 * i // m for i in range(m + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(ends, ends[1:])]
    return [x - (1 << 64) if x >> 63 else x for x in masks]


def chain_starts_at(i: int, masks: list[int], difference: Column, max_bits: int) -> Column:
    """Whether each stretch of segments from i on differs in at most its share of max_bits."""
    m = len(masks)
    counts = [F.bit_count(difference.bitwiseAND(F.lit(masks[(i + k) % m]).cast("bigint"))) for k in range(m)]
    held = F.lit(True)
    for length, total in enumerate(accumulate(counts, lambda a, b: a + b), start=1):
        if max_bits * length % m or length == m:  # a whole share
            held &= total <= max_bits * length // m
    return held


def rest_of(mask: int, parts: int) -> list[int]:
    """The bits that a mask lacks, dealt in order to so many masks of nearly equal size."""
    free = [k for k in range(64) if not mask >> k & 1]
    ends = [len(free) * i // parts for i in range(parts + 1)]
    return [sum(1 << k for k in free[a:b]) for a, b in zip(ends, ends[1:])]


def by_company(keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose key (i, j, part) 2 to PAIRED rows have, and those whose key more have."""
    sizes = keyed.groupBy("i", "j", "part").agg(F.count("*").alias("n")).where("n > 1")
    shared = cut(keyed.join(sizes, ["i", "j", "part"]))
    return shared.where(F.col("n") <= PAIRED).drop("n"), shared.where(F.col("n") > PAIRED).drop("n")


def _key(i: int, j: int, mask: int) -> Column:
    """The bits under a mask, as the key of chain i and part j of the rest."""
    return F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col("bits").bitwiseAND(F.lit(_signed(mask)).cast("bigint")).alias("part"))


def linked_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints `bits` that join all within max_bits of each other.

    Keys with few fingerprints compare them in pairs; others are lengthened.
    Where many share even a long key, pairs would grow with the square of their
    number; there each fingerprint
    instead meets the others at the values that lie halfway between them, and
    links to the smallest one it meets: the same components, in linear space.
    """
    if max_bits < 2 or max_bits % 2:
        raise ValueError("max_bits must be an even number from 2")
    masks = segments(max_bits)
    chains = [sum(masks[(i + k) % len(masks)] for k in range(2)) for i in range(len(masks))]
    few, crowded = by_company(prints.select("bits", F.inline(F.array(*(_key(i, 0, chain) for i, chain in enumerate(chains))))))
    longer = F.lit(None)
    for i, chain in enumerate(chains):
        longer = F.when(F.col("i") == i, F.array(*(_key(i, j, chain | more) for j, more in enumerate(rest_of(chain, max_bits + 1))))).otherwise(longer)
    more_few, many = by_company(crowded.select("bits", F.inline(longer)))
    few = few.union(more_few)
    difference = F.col("a").bitwiseXOR(F.col("b"))
    held = F.lit(False)
    for i in range(len(masks)):
        held |= (F.col("i") == i) & chain_starts_at(i, masks, difference, max_bits)
    pairs = (
        few.select("i", "j", "part", F.col("bits").alias("a")).join(few.select("i", "j", "part", F.col("bits").alias("b")), ["i", "j", "part"])
        .where("a < b").where(held).where(F.bit_count(difference) <= max_bits).select("a", "b")
    )
    many = many.select("bits", F.col("bits").alias("at")).distinct()
    near = F.array(F.col("at"), *(F.col("at").bitwiseXOR(F.lit(_signed(1 << k)).cast("bigint")) for k in range(64)))
    for step in range(max_bits // 2):
        many = many.select("bits", F.explode(near).alias("at"))
        many = many.distinct() if step else many
    met = many.groupBy("at").agg(F.min("bits").alias("b"), F.count("*").alias("n")).where("n > 1")
    halfway = many.join(met, "at").where("bits != b").select(F.col("bits").alias("a"), "b").distinct()
    return pairs.union(halfway)


def _signed(x: int) -> int:
    x %= 1 << 64
    return x - (1 << 64) if x >> 63 else x


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(id, fingerprint, component_id) for every row of docs, compared by whole texts.

    component_id is the smallest id reachable over links of at most max_bits
    (an even number) differing bits, the row's own included. Exact copies share
    a fingerprint and are compared once. Null and empty texts have fingerprint
    zero and are linked like any other. Repeated rows give repeated results; a
    null id is nobody's component_id unless all ids in the component are null.
    """
    prints = cut(fingerprints(docs, id_column, text_column, shingle_words))
    distinct = prints.groupBy("bits").agg(F.min("id").alias("first"))
    found = connected_components(linked_fingerprints(distinct.select("bits"), max_bits))
    grouped = distinct.join(found, F.col("bits") == F.col("node"), "left").select("bits", "first", F.coalesce("component", "bits").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    resolved = grouped.join(smallest, "root").select("bits", "component_id")
    return prints.join(resolved, "bits").select("id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
