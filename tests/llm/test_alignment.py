"""Tokenizer alignment against the tokenizers' own libraries and plain counting."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tripflow.llm import alignment
from tripflow.llm.bpe import byte_letters

ODD = [None, "", " ", "x", "é" * 4000, "漢字 😀\n\n", "<|endoftext|> a <s> </s> <0x41>", "It's 12³ o'clock\x85\x1c  ", "a▁b", "  two  blanks ", " \t x", "ab" * 2000]


def brute_force(texts, first, second):
    a, b = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
    a.encode_special_tokens = True
    back = {letter: byte for byte, letter in byte_letters().items()}
    all_links, rows = Counter(), []
    for text in texts:
        x = [(i, bytes(back[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        y = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text or "")]
        if not text or not b"".join(t for _, t in x) == b"".join(t for _, t in y) == (" " + text).encode():
            rows.append(([], [], [], ""))
            continue
        ends = []
        for tokens in (x, y):
            at, places = 0, {}
            for i, token in tokens:
                at += len(token)
                places[at] = i
            ends.append(places)
        links = [(ends[0][at], ends[1][at]) for at in ends[0] if at in ends[1]]
        groups, done = [], [0, 0]
        for at in sorted(ends[0].keys() & ends[1].keys()):
            parts = [[i for end, i in e.items() if before < end <= at] for e, before in zip(ends, done)]
            groups.append("|".join(",".join(map(str, p)) for p in parts))
            done = [at, at]
        all_links.update(links)
        rows.append((x, y, links, ";".join(groups)))
    highest = Counter()
    for (_, i), n in all_links.items():
        highest[i] = max(highest[i], n)
    return [
        (len(x), len(y), len(links), len(links), sum(all_links[p] == highest[p[1]] for p in links), sum(all_links[p] for p in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for x, y, links, groups in rows
    ]


@pytest.mark.parametrize("size", [1 << 20, 60])
def test_alignment_equals_plain_counting(spark, monkeypatch, size):
    monkeypatch.setattr(alignment, "BYTES", size)
    monkeypatch.setattr(alignment, "LINKS", size)
    first, second = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    pick = random.Random(6)
    texts = ODD + ["".join(pick.choice("ab 'sS\n é1²漢😀.") for _ in range(40)) for _ in range(150)]
    texts += [" ".join(pick.choice(["the", "of", "Winter", "reading", "naïve", "\tx"]) for _ in range(50)) for _ in range(20)] * 2
    df = spark.createDataFrame([(i, t, [1], "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs array<int>, id string")
    rows = {r.id: r for r in alignment.align_documents(df, first, second).collect()}
    got = [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in (rows[i] for i in range(len(texts)))]
    assert got == brute_force(texts, first, second)
    assert alignment.align_documents(df.limit(0), first, second).count() == 0
