"""Token counts of the fields or sections of documents, from one encoding of the whole text.

Encoding sections apart would give other tokens than the model later sees.
So each document is encoded once, every token keeps the span of text it stands
for, and the spans are joined with those of the sections. A token that crosses a
boundary goes to one section by the rule that the caller names.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import map_rows, quoted

#: Split pattern of the byte-level BPE vocabularies given as rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "last", "most")


@lru_cache(maxsize=2)
def encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file, and the number of bytes of each token."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def byte_places(text: str, characters: np.ndarray) -> np.ndarray:
    """Places in the UTF-8 bytes of a text of places given in characters."""
    if text.isascii():
        return characters
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    widths = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
    return np.concatenate(([0], widths.cumsum()))[characters]


def allot(token_ends: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section; the last number is of tokens that no section gets.

    Sections are sorted, don't overlap, and may leave gaps. 'first' and 'last'
    give a token to the section of its first or last byte, 'most' to the one
    that holds most of it, the earlier one at a tie.
    """
    first = np.concatenate(([0], token_ends[:-1]))
    if not len(starts):
        return np.array([len(token_ends)])

    def section(at: np.ndarray) -> np.ndarray:
        """Section of each byte, or the number of sections where there is none."""
        found = np.searchsorted(starts, at, "right") - 1
        return np.where((found >= 0) & (at < ends[found]), found, len(starts))

    owner = section(token_ends - 1 if rule == "last" else first)
    if rule == "most":
        for i in np.flatnonzero((owner != section(token_ends - 1)) | (owner == len(starts))):
            shared = np.minimum(ends, token_ends[i]) - np.maximum(starts, first[i])
            owner[i] = shared.argmax() if shared.max() > 0 else len(starts)
    return np.bincount(owner, minlength=len(starts) + 1)


def lines(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends, in characters, of the lines of a text with their line breaks."""
    sizes = np.array([len(x) + 1 for x in text.split("\n")])
    sizes[-1] -= 1
    ends = sizes[sizes > 0].cumsum()
    return ends - sizes[sizes > 0], ends


def count_tokens(
    docs: DataFrame, ranks: str, sections: Column | None = None, rule: str = "first", id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, section, start, end, n_tokens) for every section of every row of docs.

    sections is an expression of type array<struct<start: int, end: int>> with
    spans in characters, sorted and not overlapping; without it, sections are
    the text's lines with their line breaks. Sections are numbered from 0; the
    row of section -1 has the tokens outside all sections, if there are any, so
    that a document's rows add up to its tokens. ranks is the path of the rank
    file on every executor. Special tokens count as the text they are written
    in. Null and empty texts have no tokens and no lines.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    spans = F.lit(None).cast("array<struct<start:int,end:int>>") if sections is None else sections

    def task(batches: Iterator[dict]) -> Iterable[dict]:
        encoder, sizes = encoding(ranks)
        for rows in batches:
            ids, found = [], []
            for key, text, given in zip(rows["id"], rows["text"], rows["spans"]):
                text = text or ""
                if given is not None:
                    starts, ends = (np.array([min(s[x], len(text)) for s in given], np.int64) for x in ("start", "end"))
                else:
                    starts, ends = lines(text)
                token_ends = sizes[encoder.encode_to_numpy(text, disallowed_special=())].cumsum()
                counts = allot(token_ends, byte_places(text, starts), byte_places(text, ends), rule)
                table = np.column_stack((np.arange(len(starts)), starts, ends, counts[:-1]))
                if counts[-1]:
                    table = np.vstack((table, [-1, -1, -1, counts[-1]]))
                ids += [key] * len(table)
                found.append(table)
            table = np.vstack(found) if found else np.zeros((0, 4), np.int64)
            yield {"id": ids} | {name: table[:, i] for i, name in enumerate(("section", "start", "end", "n_tokens"))}

    kind = docs.select(quoted(id_column)).dtypes[0][1]
    rows = docs.select(quoted(id_column).alias("id"), quoted(text_column).alias("text"), spans.alias("spans"))
    return map_rows(rows, task, f"id {kind}, section bigint, start bigint, end bigint, n_tokens bigint")
