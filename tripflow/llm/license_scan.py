"""Licence notices in the paragraphs of documents.

A multinomial logistic regression on sparse word n-grams tells licence families
apart from each other and from everything else. It learns from known notices,
with words missing and other text around them, and from paragraphs of the corpus.
A held-out part calibrates its probabilities. A family counts as confirmed only
if the paragraph also holds most of one of that family's notices, and as refuted
if it holds little of any. Notices are found on a single line and across the
lines that they are wrapped over.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import map_rows, quoted

#: Customary notices of each licence family.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "You may not use this file except in compliance with the License", "SPDX-License-Identifier: Apache-2.0"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted", "Released under the BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0": ["To the extent possible under law, the author has waived all copyright and related rights to this work", "Dedicated to the public domain under CC0 1.0"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3", "Licensed under the GNU General Public License, version 2", "you can redistribute it and/or modify it under the terms of the GNU General Public License", "under the terms of the GNU General Public License", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "LGPL": ["Licensed under the GNU Lesser General Public License, version 3", "under the terms of the GNU Lesser General Public License"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "SPDX-License-Identifier: MIT"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0", "Licensed under the Mozilla Public License 2.0"],
    "all rights reserved": ["All rights reserved", "No part of this publication may be reproduced without the prior written permission of the publisher"],
}
#: Punctuation that parts words; dots and hyphens within a word stay.
MARKS = str.maketrans({c: " " for c in ",;:!?()[]{}<>\"'`*/|"})
#: Share of a notice's word pairs that a paragraph must hold to confirm it.
CONFIRMED = 0.6
#: Share below which the paragraph is no notice of that family after all.
REFUTED = 0.3
UNKNOWN = "unknown"


def plain(text: str) -> str:
    """The text in lower case with blanks for punctuation, but for dots and hyphens within words; lines stay lines."""
    return text.lower().translate(MARKS).replace(". ", "  ").replace(".\n", " \n").removesuffix(".")


def grams(paragraph: str) -> set[str]:
    """Words and word pairs of a paragraph."""
    words = plain(paragraph).split()
    return {*words, *map(" ".join, zip(words, words[1:]))}


def pairs(notice: str) -> frozenset[str]:
    """Word pairs of a notice."""
    return frozenset(g for g in grams(notice) if " " in g)


@dataclass(frozen=True)
class LicenseModel:
    """Weights of each n-gram by class; class 0 is unknown. The temperature calibrates the probabilities."""

    families: list[str]
    weights: dict[str, np.ndarray]
    bias: np.ndarray
    temperature: float
    templates: list[list[frozenset[str]]]

    @cached_property
    def leads(self) -> dict[str, float]:
        """By word, the most that it and the pairs it begins can add to any family's lead over unknown."""
        best: dict[str, float] = {}
        pairs: dict[str, float] = {}
        for gram, w in self.weights.items():
            lead, (first, *more) = float((w[1:] - w[0]).max()), gram.split(" ")
            if more:
                pairs[first] = pairs.get(first, 0.0) + max(0.0, lead)
            else:
                best[first] = lead
        return {w: best.get(w, 0.0) + pairs.get(w, 0.0) for w in best.keys() | pairs.keys()}

    @cached_property
    def behind(self) -> float:
        """Lead over unknown that the nearest family has without any words, mostly far below zero."""
        return float((self.bias[1:] - self.bias[0]).max()) + 1e-3

    @cached_property
    def notices(self) -> list[tuple[str, frozenset[str]]]:
        """Family and word pairs of every notice."""
        return [(family, notice) for family, notices in zip(self.families, self.templates) for notice in notices]

    @cached_property
    def pairs(self) -> frozenset[str]:
        """Word pairs of all notices."""
        return frozenset().union(*(notice for _, notice in self.notices))

    def wrapped(self, lines: list[str]) -> list[tuple[int, int, str]]:
        """First and last line, and family, of each notice that only several of these plain lines together hold most of.

        Notices held most completely come first.
        """
        words = [(word, number) for number, line in enumerate(lines) for word in line.split()]
        text = [word for word, _ in words]
        held = self.pairs.intersection(map(" ".join, zip(text, text[1:])))
        found = []
        for family, notice in self.notices if len(held) > 1 else []:
            share = len(held & notice) / len(notice)
            if share < CONFIRMED:
                continue
            needed = max(CONFIRMED, 0.9 * share) * len(notice)  # a pair may also stand elsewhere
            places = [(words[i][1], words[i + 1][1], pair) for i in range(len(text) - 1) if (pair := f"{text[i]} {text[i + 1]}") in notice]
            for at, (first, *_) in enumerate(places):  # the shortest stretch that holds enough
                seen: set[str] = set()
                for _, last, pair in places[at:]:
                    seen.add(pair)
                    if len(seen) >= needed:
                        found.append((-share, last - first, first, last, family))
                        break
        return [(first, last, family) for _, size, first, last, family in sorted(found) if size]

    def possible(self, paragraph: str) -> bool:
        """False if this plain paragraph's words can't give any family a lead."""
        return self.behind + sum(map(self.leads.__getitem__, self.leads.keys() & paragraph.split())) > 0

    def classify(self, paragraph: str) -> tuple[str, float, float]:
        """Family, its probability, and the best share of one of its notices that the paragraph holds."""
        held = grams(paragraph)
        known = held & self.weights.keys()
        logits = (self.bias + sum(self.weights[g] for g in sorted(known))) / self.temperature
        chance = np.exp(logits - logits.max())
        best = int(chance.argmax())
        alike = max((len(t & held) / len(t) for t in self.templates[best]), default=0.0)
        return self.families[best], float(chance[best] / chance.sum()), alike


def fit(docs: DataFrame, text_column: str = "text", background: int = 3000, seed: int = 3) -> LicenseModel:
    """Learn from NOTICES and about `background` paragraphs of the corpus, one from each of as many documents.

    Background paragraphs that hold most of a notice are left out. Of long
    ones, the model learns from a stretch of 60 words.
    """
    texts = docs.select(quoted(text_column).alias("text")).where("text is not null")
    draw = F.xxhash64(F.lit(seed), "text") / 2.0**64 + 0.5
    drawn = texts.where(draw * texts.count() < background).distinct()

    def stretch(batches: Iterator[dict]) -> Iterable[dict]:
        for rows in batches:
            out = []
            for text in rows["text"]:
                pick = random.Random(len(text))
                words = pick.choice(text.split("\n")).split()
                at = pick.randrange(max(1, len(words) - 59))
                out.append(" ".join(words[at : at + 60]))
            yield {"text": out}

    others = sorted(r.text for r in map_rows(drawn, stretch, "text string").collect())
    families, templates = [UNKNOWN, *NOTICES], [[], *([pairs(n) for n in notices] for notices in NOTICES.values())]
    flat = [t for ts in templates for t in ts]
    others = [o for o in others if not any(len(t & grams(o)) >= CONFIRMED * len(t) for t in flat)]

    pick = random.Random(seed)
    examples = [(o, 0) for o in others] + [("", 0)]
    for label, notices in enumerate(NOTICES.values(), start=1):
        for i in range(150):
            words = pick.choice(notices).split() if i >= len(notices) else notices[i].split()
            if i % 3 == 2 and len(words) > 4:
                words.pop(pick.randrange(len(words)))
            around = pick.choice(others).split() if others and i % 2 else []
            cut = pick.randrange(len(around) + 1)
            examples.append((" ".join([*around[:cut], *words, *around[cut:]]), label))
    pick.shuffle(examples)
    held = [grams(text) for text, _ in examples]
    # the words of the notices; other words say nothing about licences
    terms = sorted({g for notices in NOTICES.values() for notice in notices for g in grams(notice)})
    place = {g: i for i, g in enumerate(terms)}
    x = np.zeros((len(examples), len(terms)), np.float32)
    for row, h in enumerate(held):
        x[row, [place[g] for g in h if g in place]] = 1
    y = np.eye(len(families), dtype=np.float32)[[label for _, label in examples]]
    taught = np.arange(len(x)) % 5 > 0
    weights, bias = np.zeros((len(terms), len(families)), np.float32), np.zeros(len(families), np.float32)
    for _ in range(300):
        error = softmax(x[taught] @ weights + bias) - y[taught]
        weights -= 0.5 * (x[taught].T @ error / taught.sum() + 1e-4 * weights)
        bias -= 0.5 * error.mean(axis=0)
    logits = x[~taught] @ weights + bias
    loss = {t: -np.log(np.maximum((softmax(logits / t) * y[~taught]).sum(axis=1), 1e-9)).mean() for t in np.geomspace(0.1, 3, 30)}
    return LicenseModel(families, {g: w for g, w in zip(terms, weights)}, bias, float(min(loss, key=loss.get)), templates)


def softmax(x: np.ndarray) -> np.ndarray:
    """Probabilities of each row's logits."""
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def notices(model: LicenseModel, text: str) -> list[tuple]:
    """The rows of scan() for one text, without its id."""
    lines, words, found, start = text.split("\n"), plain(text).split("\n"), [], 0
    for filled, run in groupby(range(len(lines)), lambda i: bool(words[i].strip())):
        run = list(run)
        places = []
        for i in run:
            places.append(start)
            start += len(lines[i]) + 1
        if not filled:
            continue
        rows = {}
        for at, i in enumerate(run):
            if model.possible(words[i]):
                family, chance, alike = model.classify(lines[i])
                if family != UNKNOWN and alike >= REFUTED:
                    rows[at] = (at, at, family, chance, alike)
        sure = {at: row for at, row in rows.items() if row[4] >= CONFIRMED}
        for first, last, family in model.wrapped([words[i] for i in run]) if len(run) > 1 else []:
            if not any(at in sure for at in range(first, last + 1)) and not any(row[2] == family for row in sure.values()):
                result = model.classify(" ".join(lines[i] for i in run[first : last + 1]))
                if result[0] == family and result[2] >= CONFIRMED:
                    sure |= dict.fromkeys(range(first, last + 1), (first, last, *result))
        for first, last, family, chance, alike in sorted(set((sure or rows).values())):
            found.append((run[first], places[first], places[last] + len(lines[run[last]]), family, chance, alike, alike >= CONFIRMED))
    return found


def scan(docs: DataFrame, model: LicenseModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per line or run of lines that the model gives to a licence family.

    Columns: id, paragraph (number of the first line, from 0), start and end
    (characters of the text), family, probability, similarity (share of the
    nearest notice that the lines hold) and confirmed (similarity is high
    enough). A notice may be wrapped over lines with no blank one between them.
    A line belongs to one row at most, and lines that aren't confirmed are left
    out beside a confirmed notice. Null and empty texts have no rows; repeated
    rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["id", "paragraph", "start", "end", "family", "probability", "similarity", "confirmed"]

    def task(batches: Iterator[dict]) -> Iterable[dict]:
        model = shared.value
        for rows in batches:
            found = []
            for key, text in zip(rows["id"], rows["text"]):
                found += [(key, *notice) for notice in notices(model, text or "")]
            yield {name: [f[i] for f in found] for i, name in enumerate(names)}

    kind = docs.select(quoted(id_column)).dtypes[0][1]
    schema = f"id {kind}, paragraph int, start int, end int, family string, probability double, similarity double, confirmed boolean"
    return map_rows(docs.select(quoted(id_column).alias("id"), quoted(text_column).alias("text")), task, schema)
