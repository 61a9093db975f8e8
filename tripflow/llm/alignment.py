"""Alignment of two tokenizers: where their tokens end together, and which tokens meet there.

Tokens move as Arrow columns. Each batch of documents is encoded into two lists
of ids, which are flattened beside the number of their document; cumulative sums
of token lengths give the byte at which each token ends, and a hash join on
document and end finds the ends that both tokenizers share. Pairs of tokens are
counted per task with a group-by, and Spark adds the counts up.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripflow.llm.bpe import SPACE, byte_letters
from tripflow.llm.frames import importable, quoted
from tripflow.sources.fs import fresh_folder

#: Pieces within which the first tokenizer merges.
PATTERN = f"'s|'t|'re|'ve|'m|'ll|'d| ?\\p{{L}}+| ?\\p{{N}}+| ?[^{SPACE}\\p{{L}}\\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: Bytes of text aligned together, and links counted together.
BYTES, LINKS = 1 << 20, 1 << 20
ALIGNED = "id {0}, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, pairs array<bigint>"


class Pair:
    """Two tokenizers with the bytes of each of their tokens.

    The first is a byte-level BPE vocabulary in JSON, whose tokens must be
    numbered in the order of their merges; the second is a SentencePiece model.
    """

    def __init__(self, first: str, second: str):
        with open(first, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocab, letters = model["vocab"], {letter: byte for byte, letter in byte_letters().items()}
        merged = [vocab["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the first vocabulary isn't numbered in the order of its merges")
        ranks = {bytes(letters[c] for c in token): number for token, number in vocab.items()}
        self.first = tiktoken.Encoding(first, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = pieces = SentencePieceProcessor(model_file=second)
        a = [b""] * (1 + max(ranks.values()))
        for token, number in ranks.items():
            a[number] = token
        b = [
            bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
            for i in range(pieces.vocab_size())
        ]
        self.tokens = [pa.array(tokens, pa.binary()) for tokens in (a, b)]
        self.lengths = [pa.array(map(len, tokens), pa.int64()) for tokens in (a, b)]
        self.names = [pa.array(map(str, range(len(tokens)))) for tokens in (a, b)]

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray, pa.BooleanArray]:
        """Ids of each text with a blank before it by both tokenizers, and whether the tokens of both give its bytes back."""
        ids = [self.first.encode_to_numpy(" " + text, disallowed_special=()) for text in texts]
        offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids])))
        a = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*ids, []]), pa.int32()))
        b = pa.array(self.second.encode(texts, num_threads=1), pa.list_(pa.int32()))
        wanted = pa.array([(" " + text).encode() for text in texts], pa.binary())
        back = [pc.binary_join(pa.ListArray.from_arrays(x.offsets, tokens.take(x.flatten())), b"") for x, tokens in zip((a, b), self.tokens)]
        return a, b, pc.and_(pc.equal(back[0], wanted), pc.equal(back[1], wanted))


def ends(ids: pa.ListArray, lengths: pa.Array, side: str) -> pa.Table:
    """Every token with its document, the byte of the document at which it ends, and its place in the batch."""
    flat, doc = ids.flatten(), ids.value_parent_indices().cast(pa.int64())
    total = pc.cumulative_sum(lengths.take(flat))
    before = pa.concat_arrays([pa.array([0], pa.int64()), total]).take(ids.offsets.cast(pa.int64()))  # sum up to each document
    return pa.table({"doc": doc, "end": pc.subtract(total, before.take(doc)), side: flat.cast(pa.int64()), f"{side}_at": pa.array(np.arange(len(flat)))})


def texts_between(names: pa.Array, cuts: pa.Array, separator: str) -> pa.Array:
    """The names up to each cut since the one before, joined."""
    offsets = pa.concat_arrays([pa.array([0], pa.int32()), pc.add(cuts, 1).cast(pa.int32())])
    return pc.binary_join(pa.ListArray.from_arrays(offsets, names), separator)


def align(pair: Pair, texts: list[str | None]) -> dict[str, list | pa.Array]:
    """Columns of ALIGNED but for the id, for a batch of texts."""
    a, b, whole = pair.encode([text or "" for text in texts])
    whole = pc.and_(whole, pa.array([bool(text) for text in texts], pa.bool_()))
    kept = pc.indices_nonzero(whole).cast(pa.int64())
    a, b = (pa.array(x.take(kept)) for x in (a, b))
    links = ends(a, pair.lengths[0], "a").join(ends(b, pair.lengths[1], "b"), ["doc", "end"], join_type="inner", use_threads=False)
    links = links.sort_by([("a_at", "ascending"), ("b_at", "ascending")]).combine_chunks()
    doc, a_at, b_at = (links[name].combine_chunks() for name in ("doc", "a_at", "b_at"))
    # a group ends at each shared end, of which a document's last byte is one
    groups = pc.binary_join_element_wise(texts_between(pair.names[0].take(a.flatten()), a_at, ","), texts_between(pair.names[1].take(b.flatten()), b_at, ","), "|")
    counts = pa.table({"doc": doc}).group_by("doc", use_threads=False).aggregate([([], "count_all")]).sort_by("doc")
    offsets = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(counts["count_all"].combine_chunks())]).cast(pa.int32())
    codes = pc.add(pc.multiply(links["a"], len(pair.tokens[1])), links["b"]).combine_chunks()
    strings = pc.binary_join(pa.ListArray.from_arrays(offsets, groups), ";").to_pylist()

    place = pc.index_in(pa.array(np.arange(len(texts))), value_set=kept)  # null for texts without tokens
    digests = pa.array([hashlib.sha256(s.encode()).hexdigest() for s in strings], pa.string())
    return {
        "n_a": pc.fill_null(pc.list_value_length(a).take(place), 0), "n_b": pc.fill_null(pc.list_value_length(b).take(place), 0),
        "n_groups": pc.fill_null(counts["count_all"].combine_chunks().take(place), 0), "groups_sha256": pc.fill_null(digests.take(place), ""),
        "pairs": pa.ListArray.from_arrays(offsets, codes).take(place),
    }


@lru_cache(maxsize=1)
def tokenizers(first: str, second: str) -> Pair:
    """Both tokenizers, read once per worker process."""
    return Pair(first, second)


def portions(batches: Iterator[pa.RecordBatch], column: str, most: int, size) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose values in a column add up to about `most` by size."""
    for batch in batches:
        sizes = pc.fill_null(size(batch.column(column)), 0).to_pylist()
        start = held = 0
        for at, n in enumerate(sizes):
            if at > start and held + n > most:
                yield batch.slice(start, at - start)
                start, held = at, 0
            held += n
        if batch.num_rows > start:
            yield batch.slice(start)


def align_documents(docs: DataFrame, first: str, second: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How the tokens of two tokenizers meet in every document.

    first and second are the paths of their files on every executor. Columns:
    id; n_a and n_b, the tokens of each; n_groups, the shortest stretches that
    both cut alike; n_links, the pairs of tokens that end together; n_best, those
    of them whose pair is the most frequent one of its second token in all
    documents, ties included; count_sum, the sum over links of how often their
    pair is linked in all documents; and groups_sha256, the digest of
    `a1,a2|b1;a3|b2,b3`, the ids of each group in order. Special tokens'
    strings are plain text. Documents whose text is null or empty, or isn't what
    the tokens of both stand for, have zeros and an empty digest. Repeated rows
    count each.
    """
    rows = docs.select(quoted(id_column).alias("id"), quoted(text_column).cast("string").alias("text"))
    schema, folder = ALIGNED.format(dict(rows.dtypes)["id"]), fresh_folder(docs.sparkSession, "alignment")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        pair = tokenizers(first, second)
        for part in portions(batches, "text", BYTES, pc.binary_length):
            found = align(pair, part.column("text").to_pylist())
            columns = [part.column("id"), *(found[name] for name in ("n_a", "n_b", "n_groups"))]
            columns[1:] = [c.cast(pa.int64()) for c in columns[1:]]
            yield pa.RecordBatch.from_arrays([*columns, found["groups_sha256"], found["pairs"]], names=["id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs"])

    importable(rows).mapInArrow(encode, schema).write.parquet(f"{folder}/aligned")
    aligned = docs.sparkSession.read.parquet(f"{folder}/aligned")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        total = pa.table({"pair": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        for part in portions(batches, "pairs", LINKS, pc.list_value_length):
            more = pa.table({"pair": part.column("pairs").flatten()}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
            both = pa.concat_tables([total, more.rename_columns(["pair", "n"])])
            total = both.group_by("pair", use_threads=False).aggregate([("n", "sum")]).rename_columns(["pair", "n"])
        yield from total.to_batches()

    width = len(tokenizers(first, second).tokens[1])
    pairs = importable(aligned.select("pairs")).mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    # of two tokens that end together one is the end of the other, so there are no more pairs than bytes in both vocabularies
    counts = pairs.toArrow().sort_by("pair")
    second_id = pc.subtract(counts["pair"], pc.multiply(pc.divide(counts["pair"], width), width))
    highest = pa.table({"b": second_id, "n": counts["n"]}).group_by("b").aggregate([("n", "max")])
    best = highest["n_max"].combine_chunks().take(pc.index_in(second_id, value_set=highest["b"]).combine_chunks()) if len(counts) else []
    known = pa.table({"pair": counts["pair"], "n": counts["n"], "best": pc.equal(counts["n"], best).cast(pa.int64()) if len(counts) else pa.array([], pa.int64())})
    sent = docs.sparkSession.sparkContext.broadcast(known.combine_chunks())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for part in portions(batches, "pairs", LINKS, pc.list_value_length):
            pairs = part.column("pairs")
            links = pa.table({"doc": pairs.value_parent_indices().cast(pa.int64()), "pair": pairs.flatten()})
            links = links.join(sent.value, "pair", join_type="inner", use_threads=False)
            sums = links.group_by("doc", use_threads=False).aggregate([([], "count_all"), ("best", "sum"), ("n", "sum")])
            place = pc.index_in(pa.array(np.arange(part.num_rows)), value_set=sums["doc"])
            found = [pc.fill_null(sums[name].combine_chunks().take(place), 0) for name in ("count_all", "best_sum", "n_sum")]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(name) for name in ("id", "n_a", "n_b", "n_groups")), *found, part.column("groups_sha256")],
                names=["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
            )

    result = schema.partition(", groups_sha256")[0] + ", n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
    return importable(aligned).mapInArrow(judge, result)
