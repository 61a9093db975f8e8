"""Operators on texts, with small made-up documents and plain versions to compare with."""

import os
import random

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from tripflow.llm import bpe, language_id, license_scan, line_dedup, mixing, quality, simhash, token_counts

WORDS = "amber brook cedar delta ember fjord grove heath inlet jetty knoll ledge marsh north ocean prism quarry ridge slope thorn".split()
#: Texts that operators must take without a crash.
ODD = [None, "", " \n\t ", "x", "é" * 5000, "漢字 😀\n\n", "<|endoftext|> a <|endoftext|>", "It's 12³ o'clock\x85\x1c  "]


def prose(n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(n))


def frame(spark, texts, **more):
    """Documents 0, 1, ...; columns with names that operators use themselves come along."""
    rows = [(i, t, "a", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, bits int")


@pytest.fixture()
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


def test_bpe_equals_the_tokenizers_library(spark, vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    pick = random.Random(5)
    texts = ODD + ["".join(pick.choice("ab 'sS\n é1²漢😀.") for _ in range(40)) for _ in range(300)] + ["ab" * 3000]
    got = {r.id: r for r in bpe.encode_documents(frame(spark, texts), path, decoded=True).collect()}
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert list(np.frombuffer(got[i].token_ids, "<u4")) == ids and got[i].n_tokens == len(ids)
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False) == (text or "")
    apart = bpe.decode_documents(bpe.encode_documents(frame(spark, ["one two"]), path), path).first()
    assert apart.decoded == "one two"


def test_tokens_of_sections_add_up(spark, vocabularies):
    ranks = os.path.join(vocabularies, "byte_bpe_50k.tiktoken")
    texts = [t for t in ODD if t is None or "\x1c" not in t] + ["first line\n\nsecond é line"]
    docs = frame(spark, texts)
    encoder, _ = token_counts.encoding(ranks)
    for rule in token_counts.RULES:
        rows = token_counts.count_tokens(docs, ranks, rule=rule).collect()
        for i, text in enumerate(texts):
            mine = sorted((r for r in rows if r.id == i), key=lambda r: r.section)
            assert sum(r.n_tokens for r in mine) == len(encoder.encode_ordinary(text or ""))
            assert "".join(text[r.start : r.end] for r in mine) == (text or "")
    ends = np.array([3, 5, 9])  # the second token crosses byte 4, the third lies half outside
    starts, stops = np.array([0, 4]), np.array([4, 7])
    assert token_counts.allot(ends, starts, stops, "first").tolist() == [2, 1, 0]
    assert token_counts.allot(ends, starts, stops, "last").tolist() == [1, 1, 1]
    assert token_counts.allot(ends, starts, stops, "most").tolist() == [2, 1, 0]


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("paired", [32, 4, 1])
def test_simhash_groups_equal_brute_force(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED", paired)  # 1: every shared key takes the way for crowded keys
    base = prose(400, 1)
    texts = ODD + [base] * 3 + [base.replace(" ", f" x{i} ", 1) for i in range(25)] + [prose(60, s) for s in range(20)]
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(g for g, q in zip(group, prints) if (p ^ q).bit_count() <= 2) for p in prints]
    got = {r.id: r for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == group


def test_pipeline_keeps_one_row_of_each_group(spark):
    a, b, c, d = (prose(60, s) for s in range(4))
    rows = [(1, a, "x"), (1, a, "x"), (1, a, "y"), (None, a, "x"), (None, b, "x"), (None, b, "y"), (2, c, "x"), (2, d, "x"), (3, d, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, a), (0, b), (2, c), (2, d)])


def plain_dedup(texts, least):
    """By definition: a line goes if a run of enough words around it occurs earlier."""
    lines = [(d, i, x.strip(), len(x.split())) for d, t in enumerate(texts) for i, x in enumerate((t or "").split("\n")) if x.split()]
    seen, gone = {}, set()
    for a in range(len(lines)):
        words, run = 0, ()
        for b in range(a, len(lines)):
            if lines[b][0] != lines[a][0]:
                break
            words, run = words + lines[b][3], (*run, lines[b][2])
            if words >= least:
                if run in seen:
                    gone |= {x[:2] for x in lines[a : b + 1]}
                else:
                    seen[run] = a
    return [[x[2] for x in lines if x[0] == d and x[:2] not in gone] for d in range(len(texts))]


@pytest.mark.parametrize("paired", [1, 6, 1000])
def test_repeated_runs_equal_brute_force(spark, monkeypatch, paired):
    """Whether positions of a line are joined in pairs or told apart by their windows."""
    monkeypatch.setattr(line_dedup, "PAIRED", paired)
    pick = random.Random(2)
    pool = [prose(pick.randrange(1, 9), s) for s in range(30)]
    texts = ODD + ["\n".join(pick.choice(pool) for _ in range(pick.randrange(12))) for _ in range(40)]
    texts += ["\n".join(pool[:6]), "\n".join([prose(5, 99), "", *pool[1:6], prose(5, 98)]), "\n".join([pool[0]] * 9)]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_runs(frame(spark, texts), min_words=12).collect()}
    want = plain_dedup(texts, 12)
    for i, text in enumerate(texts):
        assert [x.strip() for x in (got[i].text or "").split("\n") if x.split()] == want[i]
        assert got[i].removed_lines or got[i].text == text


def test_repeated_runs_with_null_ids_and_without_rows(spark):
    passage = "\n".join(prose(6, s) for s in range(4))
    rows = [(7, passage), (7, passage), (None, passage), (3, f"new\n{passage}"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(line_dedup.drop_repeated_runs(docs, min_words=20).collect(), key=str)
    assert got == sorted([(7, "", 4), (7, "", 4), (None, passage, 0), (3, "new", 4), (None, None, 0)], key=str)
    assert line_dedup.drop_repeated_runs(docs.limit(0), min_words=20).collect() == []


def test_mix_shares_shortages_with_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10.0), ("a", "y", 500.0), ("b", "z", 500.0)], "level0 string, level1 string, supply double")
    got = {r.level1: r.budget for r in mixing.share_out(leaves, ["level0", "level1"], {}, 200).collect()}
    assert got == {"x": 10.0, "y": 90.0, "z": 100.0}  # y takes what x lacks; b isn't touched
    got = {r.level1: r.budget for r in mixing.share_out(leaves, ["level0", "level1"], {"level0": {"a": 9}}, 800).collect()}
    assert got == {"x": 10.0, "y": 500.0, "z": 290.0}
    got = {r.level1: r.budget for r in mixing.share_out(leaves, ["level0", "level1"], {"level1": {"y": 0}}, 200).collect()}
    assert got == {"x": 10.0, "y": 0.0, "z": 190.0}  # z takes what y may not give


def test_mix_takes_whole_epochs_and_a_prefix(spark):
    from pyspark.sql import functions as F

    rows = [(i, prose(10, i), "big" if i < 300 else "small" if i < 310 else None) for i in range(320)] + [(999, None, "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copies string").withColumn("draw", F.lit(1))
    taken = mixing.mix(docs, {"source": F.col("copies")}, {}, budget_share=0.3, max_epochs=4)
    assert taken.columns == ["doc_id", "text", "copies", "draw", "_copies"]
    words = {r["copies"]: r.n for r in taken.groupBy("copies").agg(F.sum(F.col("_copies") * mixing.word_count(F.col("text"))).alias("n")).collect()}
    assert words == {"big": 320, "small": 320, None: 320}
    assert {r._copies for r in taken.where("copies = 'small'").collect()} == {3, 4}
    assert mixing.mix(docs.limit(0), {"source": F.col("copies")}, {}).count() == 0


def test_language_on_held_out_texts(spark):
    syllables = {"aa": "ka to mi re", "bb": "sch ung ver ich", "cc": "eau oi qué les"}
    pick = random.Random(4)
    texts = [(lang, " ".join("".join(pick.choices(s.split(), k=3)) for _ in range(30))) for lang, s in syllables.items() for _ in range(60)]
    rows = spark.createDataFrame(texts + [(None, "x"), ("aa", None)], "lang string, text string")
    model = language_id.fit(rows)
    fresh = [" ".join("".join(pick.choices(s.split(), k=3)) for _ in range(20)) for s in syllables.values()]
    got = {r.id: r for r in language_id.identify(frame(spark, fresh + ["漢字漢字", "12 $$", None, ""]), model).collect()}
    assert [got[i].nearest for i in range(3)] == list(syllables)
    assert got[3].language == "und"  # letters, but far from everything taught
    assert [(got[i].nearest, got[i].score) for i in (4, 5, 6)] == [("und", 0.0)] * 3


def test_quality_needs_no_labels(spark):
    good = [prose(60, s).replace("amber", "a").replace("brook", "of") + "." for s in range(150)]
    bad = [prose(40, s).upper() for s in range(20)] + [" ".join(w + "$$$" for w in prose(40, s).split()) for s in range(20)] + [("word " * 9 + "other ") * 5] * 10
    docs = frame(spark, good + bad + ODD)
    model = quality.fit(docs)
    kept = {r.id: r.keep for r in quality.judge(docs, model).collect()}
    assert all(kept[i] for i in range(150)) and not any(kept[i] for i in range(150, 200))
    assert not kept[200] and not kept[201]
    same = {r.doc_id for r in quality.keep_good(docs, model).collect()}
    assert same == {i for i, keep in kept.items() if keep}
    assert quality.judge(docs, quality.fit(docs.limit(0))).count() == docs.count()


def test_licences_are_found_within_other_text(spark):
    texts = [prose(30, s) for s in range(60)] + ODD
    texts += [prose(8, 7) + " released under the MIT license. " + prose(8, 8), "intro\nAll rights reserved.\n", "He has a license to drive under the law of the land."]
    docs = frame(spark, texts)
    found = license_scan.scan(docs, license_scan.fit(docs)).where("confirmed").collect()
    n = len(texts)
    assert sorted((r.id, r.paragraph, r.family) for r in found) == [(n - 3, 0, "MIT"), (n - 2, 1, "all rights reserved")]
    assert texts[n - 2][found[-1].start : found[-1].end] == "All rights reserved."


#: Customary notices as they stand at the top of source files.
WRAPPED = {
    "GPL": """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.""",
    "BSD": """Redistribution and use in source and binary forms, with or
without modification, are permitted provided that the following
conditions are met:""",
    "MIT": """Permission is hereby granted, free of charge, to any person
obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction""",
}


def test_wrapped_notices_are_one_row_each(spark):
    texts = [prose(30, s) for s in range(60)] + [f"{prose(9, 3)}\n\n{notice}\n\n{prose(9, 4)}" for notice in WRAPPED.values()]
    texts += ["\n".join(prose(9, s) for s in range(5)) + f"\n{WRAPPED['MIT']}\n" + prose(9, 8)]
    docs = frame(spark, texts)
    found = sorted(license_scan.scan(docs, license_scan.fit(docs)).collect(), key=lambda r: r.id)
    assert [(r.id, r.family, r.confirmed) for r in found] == [(60, "GPL", True), (61, "BSD", True), (62, "MIT", True), (63, "MIT", True)]
    assert all(texts[r.id][r.start : r.end] in WRAPPED[r.family] for r in found)
    assert license_scan.scan(docs.limit(0), license_scan.fit(docs)).count() == 0


def test_a_language_with_one_text_in_many_copies_is_learned(spark):
    texts = [("common", prose(20, s)) for s in range(400)] + [("rare", "žluťoučký kůň úpěl ďábelské ódy")] * 300 + [("numbers", "1 2 3")]
    model = language_id.fit(spark.createDataFrame(texts, "lang string, text string"), sample_per_language=30)
    assert set(model.languages) == {"common", "rare"}
    (row,) = language_id.identify(frame(spark, ["kůň úpěl ódy"]), model).collect()
    assert row.nearest == "rare"
    empty = language_id.identify(frame(spark, ["x"]).limit(0), model)
    assert empty.count() == 0
