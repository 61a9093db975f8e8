"""Stages of the corpus pipeline by value, and operators against plain versions, on made-up rows."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_texts import prose
from tokenizers import Tokenizer

import corpus_pipeline
from tripflow.llm import jobs, mixing, quality, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, lang=lambda i: "en", source=lambda i: "a"):
    return spark.createDataFrame([(i, t, lang(i), source(i), None if t is None else len(t)) for i, t in enumerate(texts)], SCHEMA)


def test_quality_stage_returns_good_rows_unchanged(spark):
    good = [prose(60, s).replace("amber", "a").replace("brook", "of") + "." for s in range(150)]
    bad = [prose(40, s).upper() for s in range(20)] + ["word " * 50] * 5 + [None, "", " \n"]
    docs = documents(spark, good + bad)
    kept = corpus_pipeline.good_texts(spark, docs, "").collect()
    assert sorted(kept) == sorted(docs.where("doc_id < 150").collect())


def test_line_stage_removes_later_passages(spark):
    passage = "\n".join(prose(8, s) for s in range(8))
    texts = [f"first\n{passage}", f"own line\n{passage}\nend", passage, None, "", "untouched  \n text", passage[:200]]
    got = {r.doc_id: r for r in corpus_pipeline.new_lines(spark, documents(spark, texts), "").collect()}
    assert {i: r.text for i, r in got.items()} == {0: texts[0], 1: "own line\nend", 3: None, 4: "", 5: texts[5], 6: texts[6]}
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in got.values())


def poured(leaves, weights, budget):
    """Budget of each leaf: siblings fill at the pace of their weights until the budget is gone or all are full."""
    if not weights:
        return {(): budget}
    below = {}
    for (top, *rest), supply in leaves.items():
        below.setdefault(top, {})[tuple(rest)] = supply
    full = {k: sum(v.values()) for k, v in below.items()}
    low, high = 0.0, 1e9
    for _ in range(100):
        pace = (low + high) / 2
        short = sum(min(full[k], pace * weights[0].get(k, 1)) for k in full) < budget
        low, high = (pace, high) if short else (low, pace)
    given = {k: min(full[k], high * weights[0].get(k, 1)) for k in full}
    return {(k, *rest): b for k in below for rest, b in poured(below[k], weights[1:], given[k]).items()}


@pytest.mark.parametrize("share", [0.1, 0.5, 0.95])
def test_budgets_equal_a_plain_pouring(spark, share):
    pick = random.Random(6)
    leaves = {(d, lang, s): float(pick.randrange(1, 900)) for d in "pq" for lang in "xyz" for s in "abcd" if pick.random() < 0.8}
    weights = {"one": {"p": 2.0}, "two": {"x": 3.0, "z": 0.5}, "three": {"a": 5.0}}
    rows = spark.createDataFrame([(*path, supply) for path, supply in leaves.items()], "one string, two string, three string, supply double")
    budget = share * sum(leaves.values())
    got = {(r.one, r.two, r.three): r.budget for r in mixing.share_out(rows, list(weights), weights, budget).collect()}
    assert got == pytest.approx(poured(leaves, list(weights.values()), budget), abs=1e-3)
    assert sum(got.values()) == pytest.approx(budget)


@pytest.mark.parametrize("sent", [0, mixing.SENT])
def test_mix_stage_fills_each_source_to_its_budget(spark, monkeypatch, sent):
    monkeypatch.setattr(mixing, "SENT", sent)
    monkeypatch.setattr(mixing, "PER_BUCKET", 50)
    pick = random.Random(9)
    texts = [prose(pick.randrange(1, 30), s) for s in range(600)] + [prose(900, 1)]
    docs = documents(spark, texts, lambda i: "de" if i % 5 == 0 else "en", lambda i: "hot" if i % 3 else f"s{i % 4}")
    kept = corpus_pipeline.mixed_sources(spark, docs, "").collect()
    assert len({r.doc_id for r in kept}) == len(kept) and set(kept) <= set(docs.collect())

    def words(rows):
        sums = Counter()
        for r in rows:
            sums["long" if len(r.text) >= 5000 else "short", r.lang, r.source] += len(r.text.split())
        return sums

    supply, taken = words(docs.collect()), words(kept)
    for leaf, budget in poured(supply, [{}, {}, {}], 0.8 * sum(supply.values())).items():
        longest = 900 if leaf[0] == "long" else 30
        assert budget - longest < taken[leaf] <= budget + 1e-3


def test_encoding_stage_equals_the_tokenizers_library(spark):
    texts = [prose(20, 1), None, "", "é漢😀 <|endoftext|>\n"]
    library = Tokenizer.from_file(jobs.vocabulary_path())
    for r in corpus_pipeline.token_ids(spark, documents(spark, texts), "").collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (np.frombuffer(r.token_ids, "<u4").tolist(), r.n_tokens, r.text) == (ids, len(ids), texts[r.doc_id] or "")


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_tokens_of_lines_equal_a_count_by_bytes(spark, rule):
    ranks = jobs.vocabulary_path("byte_bpe_50k.tiktoken")
    encoder, _ = token_counts.encoding(ranks)
    pick = random.Random(3)
    texts = ["".join(pick.choice(["\n", "\n\n", " ", "  ", "word", "é", "漢", "😀", ";", "\n    "]) for _ in range(60)) for _ in range(40)]
    want = Counter()
    for i, text in enumerate(texts):
        line = 0
        for token in encoder.decode_tokens_bytes(encoder.encode_ordinary(text)):
            held = [line + token[:b].count(b"\n") for b in range(len(token))]
            line = held[-1] + token.endswith(b"\n")
            most = min(Counter(held).items(), key=lambda x: (-x[1], x[0]))[0]
            want[i, {"first": held[0], "last": held[-1], "most": most}[rule]] += 1
    got = {(r.id, r.section): r.n_tokens for r in token_counts.count_tokens(documents(spark, texts), ranks, rule=rule).collect() if r.n_tokens}
    assert got == dict(want)


def test_labeller_accuracies_are_recovered():
    """Votes are drawn with known error rates, so that the estimates can be compared with the truth."""
    pick = np.random.default_rng(2)
    good = pick.random(40_000) < 0.8
    columns, right = [], []
    for miss_good, miss_bad in zip(np.linspace(0.01, 0.06, 7), np.linspace(0.05, 0.35, 7)):
        wrong = pick.random(len(good)) < np.where(good, miss_good, miss_bad)
        silent = pick.random(len(good)) < 0.3
        columns.append(np.where(silent, quality.ABSTAIN, np.where(good != wrong, quality.GOOD, quality.BAD)))
        right.append(1 - wrong[~silent].mean())
    votes = ["".join(v) for v in zip(*columns)]
    posterior, accuracies = quality.settle(Counter(votes))
    assert list(accuracies.values()) == pytest.approx(right, abs=0.01)
    chance = np.array([posterior[v] for v in votes])
    assert ((chance > 0.5) == good).mean() > 0.98 and abs(chance.mean() - good.mean()) < 0.01


def test_jobs_read_whole_tables_by_their_rules(spark, tmp_path):
    texts = [prose(12, s) if s % 2 else f"žluťoučký kůň {prose(3, s)} úpěl ďábelské ódy" for s in range(80)] + [None, "12 !"]
    documents(spark, texts, lambda i: "en" if i % 2 else "cs").write.parquet(f"{tmp_path}/documents.parquet")
    x = np.random.default_rng(4).normal(size=(151, 8))
    spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")

    found = {r.doc_id: r for r in jobs.languages(spark, str(tmp_path)).collect()}
    assert {i: r.held_out for i, r in found.items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in range(len(texts))}
    assert [found[i].lang_pred for i in range(82)] == ["en" if i % 2 else "cs" for i in range(80)] + ["und", "und"]

    library = Tokenizer.from_file(jobs.vocabulary_path())
    for r in jobs.bpe_round_trip(spark, str(tmp_path)).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()

    nearest = jobs.nearest_vectors(spark, str(tmp_path)).groupBy("query_id").agg(F.count("*").alias("n")).collect()
    assert {r.query_id: r.n for r in nearest} == {0: 5, 50: 5, 100: 5, 150: 5}
