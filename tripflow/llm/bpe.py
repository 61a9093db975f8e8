"""Byte-level BPE: encode texts to token ids and decode ids back to texts.

The vocabulary file is the JSON of a byte-level BPE tokenizer (vocabulary,
ranked merges, added tokens). A text is cut into words, numbers, symbol runs
and white space; each piece starts as single bytes and its best-ranked
neighbours merge until no merge applies. Merges come from a priority queue over
a doubly linked list of symbols; entries whose symbols have changed are skipped.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import regex
from pyspark.sql import DataFrame

from tripflow.llm.frames import map_rows, quoted

#: Characters with Unicode's White_Space property.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: White space apart from the one blank that belongs to the word behind it.
CHUNKS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Contractions, letters, numbers and symbols within a chunk.
PIECES = regex.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?\\p{{L}}+| ?\\p{{N}}+| ?[^{SPACE}\\p{{L}}\\p{{N}}]+|[{SPACE}]+")
#: A worker remembers the ids of so many chunks, and of as many that it met before those.
REMEMBERED = 150_000


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class ByteBpe(dict):
    """Encoder and decoder of one vocabulary; as a dict, the packed ids of chunks seen so far."""

    def __init__(self, path: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        self.width = 1 + max(vocab.values())
        self.of_byte = [vocab[letters[b]] for b in range(256)]
        self.rank: dict[int, int] = {}
        self.merged: list[int] = []
        for pair in spec["model"]["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.rank.setdefault(vocab[left] * self.width + vocab[right], len(self.merged))
            self.merged.append(vocab[left + right])
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cuts = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        back = {c: b for b, c in letters.items()}
        self.strings = {i: bytes(back[c] for c in token) for token, i in vocab.items()} | {i: t.encode() for t, i in self.added.items()}

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        ids = [self.of_byte[b] for b in piece]
        n, width, rank, merged = len(ids), self.width, self.rank.get, self.merged
        # an entry is rank * n + position: the best rank comes first, then the leftmost
        queue = [r * n + i for i, (x, y) in enumerate(zip(ids, ids[1:])) if (r := rank(x * width + y)) is not None]
        heapq.heapify(queue)
        after, before = list(range(1, n + 1)), list(range(-1, n))
        while queue:
            best, i = divmod(heapq.heappop(queue), n)
            j = after[i]
            if j >= n or ids[i] < 0 or rank(ids[i] * width + ids[j]) != best:
                continue  # one of the two symbols has merged since
            ids[i] = new = merged[best]
            ids[j] = -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (r := rank(new * width + ids[k])) is not None:
                    heapq.heappush(queue, r * n + i)
            h = before[i]
            if h >= 0 and (r := rank(ids[h] * width + new)) is not None:
                heapq.heappush(queue, r * n + h)
        return [x for x in ids if x >= 0]

    def __missing__(self, chunk: str) -> bytes:
        if (packed := self.older.get(chunk)) is None:
            pieces = [chunk] if chunk.removeprefix(" ").isalpha() else PIECES.findall(chunk)
            packed = array("I", self.merge(chunk.encode())).tobytes() if len(pieces) == 1 else b"".join(map(self.__getitem__, pieces))
        if len(chunk) < 100:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[chunk] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit integers; added tokens count as one."""
        parts = self.cuts.split(text) if self.cuts else [text]
        return b"".join(
            self.added[part].to_bytes(4, "little") if i % 2 else b"".join(map(self.__getitem__, CHUNKS.findall(part)))
            for i, part in enumerate(parts)
        )

    def decode(self, ids: bytes) -> str:
        """Text of packed ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.strings.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def tokenizer(path: str) -> ByteBpe:
    """The tokenizer of a vocabulary file, read once per worker process."""
    return ByteBpe(path)


def encode_documents(
    docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", decoded: bool = False
) -> DataFrame:
    """One row (id, n_tokens, token_ids) per row of docs, for its whole text.

    vocabulary is the path of the JSON file on every executor. token_ids holds
    little-endian unsigned 32-bit integers. With `decoded`, a column of that
    name has the text that these ids decode to. A null text counts as empty and
    has no tokens; repeated rows give repeated results; other columns are ignored.
    """

    def task(batches: Iterator[dict]) -> Iterable[dict]:
        bpe = tokenizer(vocabulary)
        for rows in batches:
            ids = [bpe.encode(t or "") for t in rows["text"]]
            back = {"decoded": [bpe.decode(x) for x in ids]} if decoded else {}
            yield {"id": rows["id"], "n_tokens": [len(x) // 4 for x in ids], "token_ids": ids} | back
        bpe.older = {}  # the worker may do other work next

    kind = docs.select(quoted(id_column)).dtypes[0][1]
    schema = f"id {kind}, n_tokens bigint, token_ids binary" + ", decoded string" * decoded
    return map_rows(docs.select(quoted(id_column).alias("id"), quoted(text_column).alias("text")), task, schema, rows_per_batch=500)


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Rows of encode_documents with the text that their ids stand for as `decoded`."""

    def task(batches: Iterator[dict]) -> Iterable[dict]:
        bpe = tokenizer(vocabulary)
        for rows in batches:
            yield rows | {"decoded": [bpe.decode(x) for x in rows["token_ids"]]}

    kind = dict(encoded.dtypes)["id"]
    return map_rows(encoded.select("id", "n_tokens", "token_ids"), task, f"id {kind}, n_tokens bigint, token_ids binary, decoded string")
