"""Licence notices in texts: a trained classifier whose findings a comparison with notices and the standard licence texts confirms.

The folder ``standard_licences`` holds the standard texts, in files whose names begin with the family.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.words import ALPHANUMERIC, LOWER, byte_class, find_words, mix, span_hashes, text_bytes, text_slices
from tributary.session import ensure_python_package

#: Usual short notices of each licence family.
NOTICES = {
    "Apache": ["Licensed under the Apache License, Version 2.0", "This project is released under the Apache License 2.0",
               "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"],
    "BSD": ["Released under the BSD License", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
            "Distributed under the BSD 3-Clause License"],
    "Creative Commons": ["Licensed under CC BY 4.0", "Licensed under CC BY-NC 4.0", "Licensed under CC BY-SA 3.0",
                         "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3", "Released under the GNU GPL v2 or later",
            "This program is free software; you can redistribute it under the terms of the GNU General Public License"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "This software is distributed under the terms of the MIT license"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Released under the Mozilla Public License 2.0"],
}
#: Names of each family, as they stand in headings and after "SPDX-License-Identifier".
NAMES = {
    "Apache": "apache", "BSD": "bsd|0bsd", "Creative Commons": "creative commons|cc by|cc0|cc zero",
    "GPL": r"[al]?gpl(?:v?\d)?|gnu (?:lesser |library |affero )?general public", "MIT": "mit", "MPL": r"mpl(?:v?\d)?|mozilla public"}
#: Names to fill into headings and mentions that the model learns from.
TITLES = {
    "Apache": ["Apache", "Apache 2.0"], "BSD": ["BSD", "BSD 2-Clause", "BSD 3-Clause"], "Creative Commons": ["Creative Commons", "CC BY 4.0", "CC0 1.0"],
    "GPL": ["GPL", "GPL 2.0 or later", "LGPL", "AGPL 3.0 only", "GNU General Public"], "MIT": ["MIT"], "MPL": ["MPL", "MPL 2.0", "Mozilla Public"]}
#: Lines that state a licence by its name.
STATEMENTS = ["{0} License", "The {0} License", "{0} License, Version 2.0", "The {0} License ({0})", "License: {0}", "SPDX-License-Identifier: {0}",
              "SPDX-License-Identifier: {0} OR {0}", "Licensed under the {0} License", "Released under the {0} license"]
#: Sentences that speak of a licence without placing anything under it.
MENTIONS = ["We stopped using the {0} license last year", "Is the {0} license better than the {1} license?", "They no longer accept the {0} license",
            "What does the {0} license allow?", "Which one would you choose, the {0} license or the {1} license?", "Many people prefer the {0} license to the {1} license",
            "I read an article about the {0} license", "The {0} license is not compatible with the {1} license", "Some companies avoid the {0} license",
            "How do {0} license and {1} license differ?", "This has nothing to do with the {0} license", "We do not use the {0} license or the {1} license",
            "Everybody talked about the {0} license", "Our team hates the {0} license", "A friend recommended the {0} license",
            "She explained why the {0} license was written", "Do you know whether {0} license or {1} license is older?"]
#: A heading has at most this many words.
HEADING_WORDS = 10
#: Standard texts are compared in pieces of this many words, or up to half as many more at the end of a paragraph.
PIECE_WORDS = 16
#: Words that may differ between two places where a text agrees with a standard text.
GAP_WORDS = 8
#: Features are numbers of this many bits.
BITS = 18
#: Paragraphs of the corpus that a model learns other text from, at most.
OTHER_PARAGRAPHS = 600
#: Share of a notice's words that a paragraph must have to confirm its family.
CONFIRM_SHARE = 0.6

_LINE = byte_class(b"\n")


class LicenceModel(NamedTuple):
    """Weights by feature and class (families in order, then unknown), and the sharpness that calibrates the probabilities."""

    families: list[str]
    notices: dict[str, list[str]]
    pieces: dict[str, list[str]]
    weights: np.ndarray
    sharpness: float


def _words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def standard_pieces(families: list[str]) -> dict[str, list[str]]:
    """The paragraphs of each family's standard texts, cut into pieces; shorter paragraphs are left to the names in headings."""
    pieces: dict[str, list[str]] = {family: [] for family in families}
    for file in sorted(files("tributary.llm").joinpath("standard_licences").iterdir(), key=lambda f: f.name):
        for family in families:
            if file.name.startswith(family):
                for paragraph in re.split(r"\n\s*\n", file.read_text("utf-8")):
                    words = _words(paragraph)
                    cuts = list(range(0, len(words) - PIECE_WORDS // 2 + 1, PIECE_WORDS))
                    pieces[family] += [" ".join(words[a:b]) for a, b in zip(cuts, cuts[1:] + [len(words)])]
    return pieces


def _whole_line(line: str) -> str:
    """``line`` between words that mark its ends, by which a heading differs from a name within a sentence."""
    return f"linebegins {line} lineends"


def _named(line: str) -> list[str]:
    """Families that a heading or an SPDX line names."""
    words = _words(line)
    text = " ".join(words)
    _, mark, identifiers = text.partition("spdx license identifier ")
    if mark:
        return [f for f, names in NAMES.items() if re.search(rf"\b(?:{names})\b", identifiers)]
    if len(words) > HEADING_WORDS:
        return []
    between = r"(?: (?:v?\d+|version|clause|style|new|simplified|revised|modified|attribution|sa|nc|nd|zero|universal|international))*"
    return [f for f, names in NAMES.items()
            if re.search(rf"\b(?:{names}){between} licen[sc]ed?\b|^licen[sc]ed?(?: under)?(?: the)? (?:{names})\b", text)]


def _triples(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes of three words in a row, whatever lines they are on; 0 where they are not in one text."""
    if len(hashes) < 3:
        return np.zeros(0, np.uint64)
    return np.where(text[2:] == text[:-2], mix(mix(hashes[:-2] + hashes[1:-1]) + hashes[2:]), np.uint64(0))


def _passages(triples: np.ndarray, text: np.ndarray, known: np.ndarray) -> list[tuple[int, int]]:
    """Runs of words, across lines, that agree with standard texts in places close to each other; long runs in overlapping parts."""
    low = np.zeros(1 << BITS, bool)
    low[known & np.uint64((1 << BITS) - 1)] = True
    hits = np.flatnonzero(low[triples & np.uint64((1 << BITS) - 1)])
    hits = hits[np.isin(triples[hits], known)]
    if not len(hits):
        return []
    heads = np.flatnonzero(np.concatenate(([True], (np.diff(hits) > GAP_WORDS) | (text[hits[1:]] != text[hits[:-1]]))))
    step = PIECE_WORDS * 3 // 2
    return [(at, min(at + 2 * step, stop)) for start, stop in zip(hits[heads].tolist(), (hits[np.append(heads[1:], len(hits)) - 1] + 3).tolist())
            if stop - start >= PIECE_WORDS // 4 for at in range(start, max(stop - step, start + 1), step)]


def _features(texts: pa.Array):
    """Paragraphs of all texts, hashes of their words, pairs and triples with the paragraph of each, and the words with their hashes."""
    data, offsets = text_bytes(texts)
    lines = find_words(data, offsets, _LINE)
    lower = LOWER[data]
    words = find_words(lower, np.append(lines.start, len(data)) if len(lines.start) else np.array([0, len(data)]), ALPHANUMERIC)
    h = span_hashes(lower, words.start, words.stop)
    owner = words.text
    kinds = [(h, owner)]
    for n in (2, 3):
        if len(h) >= n:
            same = owner[n - 1:] == owner[:len(owner) - n + 1]
            joined = h[:len(h) - n + 1].copy()
            for k in range(1, n):
                joined = mix(joined + h[k:len(h) - n + 1 + k])
            kinds.append((joined[same], owner[:len(owner) - n + 1][same]))
    feature = np.concatenate([k[0] for k in kinds]) >> np.uint64(64 - BITS)
    return data, lines, feature.astype(np.int64), np.concatenate([k[1] for k in kinds]), words, h


def _chances(feature: np.ndarray, owner: np.ndarray, n: int, weights: np.ndarray, sharpness: float = 1.0) -> np.ndarray:
    """Class probabilities of each paragraph, from the sum of its features' weights over the root of their number."""
    count = np.maximum(np.bincount(owner, minlength=n), 1)
    score = np.stack([np.bincount(owner, weights=w[feature], minlength=n) for w in weights.T], axis=1) / np.sqrt(count)[:, None] * sharpness
    score = np.exp(score - score.max(axis=1, keepdims=True))
    return score / score.sum(axis=1, keepdims=True)


def train_licences(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, text_column: str = "text") -> LicenceModel:
    """Multinomial logistic regression on licence notices and on other text.

    It learns the families from ``notices`` and standard texts with words left out or added, and from ``STATEMENTS``; the unknown
    class from ``MENTIONS`` and at most ``OTHER_PARAGRAPHS`` paragraphs of ``docs``.
    A fifth of the paragraphs is held out to calibrate the probabilities.
    """
    families = sorted(notices)
    pieces = standard_pieces(families)
    paragraphs = docs.select(F.explode(F.split(text_column, "\n")).alias("p")).where(F.length("p") > 0)
    picked = paragraphs.distinct().orderBy(F.xxhash64("p"), "p").limit(OTHER_PARAGRAPHS)
    others = [r.p for r in picked.collect() if not any(_confirmed(r.p, notices[f]) for f in families)]
    rng = np.random.default_rng(1)
    filler = _words(" ".join(others)) or ["text"]
    texts, label = list(others), [len(families)] * len(others)
    for k, family in enumerate(families):
        for source in [notices[family]] * 100 + [pieces[family]] * (200 if pieces[family] else 0):
            words = [w for w in _words(source[rng.integers(len(source))]) if rng.random() > 0.1]
            texts.append(" ".join(list(rng.choice(filler, rng.integers(0, 8))) + words + list(rng.choice(filler, rng.integers(0, 8)))))
            label.append(k)
        titles = TITLES.get(family, [family])
        for form in STATEMENTS * 12:
            texts.append(_whole_line(form.format(titles[rng.integers(len(titles))])))
            label.append(k)
        for form in MENTIONS * 12:
            other = TITLES.get(families[rng.integers(len(families))], [family])
            around = [" ".join(rng.choice(filler, rng.integers(0, 4))) for _ in range(2)]
            sentence = form if rng.random() < 0.5 else f"{around[0]} {rng.choice(filler)} the {{0}} license {around[1]}"
            texts.append(_whole_line(sentence.format(titles[rng.integers(len(titles))], other[rng.integers(len(other))])))
            label.append(len(families))
    _, _, feature, owner, _, _ = _features(pa.array(texts, pa.string()))
    label = np.array(label)
    target = np.eye(len(families) + 1)[label]
    share = 1 / np.bincount(label, minlength=len(families) + 1).clip(1)[label]
    train = (np.arange(len(texts)) % 5 != 4) * share
    scale = 1 / np.sqrt(np.maximum(np.bincount(owner, minlength=len(texts)), 1))
    used, column = np.unique(feature, return_inverse=True)
    weights = np.zeros((len(used), len(families) + 1))
    speed = np.full_like(weights, 1e-8)
    for _ in range(120):
        off = (_chances(column, owner, len(texts), weights) - target) * (train * scale)[:, None]
        change = np.stack([np.bincount(column, weights=o[owner], minlength=len(used)) for o in off.T], axis=1)
        speed += change**2
        weights -= 0.3 * change / np.sqrt(speed)
    held = train == 0
    loss = lambda s: -(np.log(np.maximum(_chances(column, owner, len(texts), weights, s)[held, label[held]], 1e-12)) * share[held]).sum()
    sharpness = min((0.25, 0.5, 1.0, 2.0, 4.0), key=loss)
    table = np.zeros((1 << BITS, len(families) + 1), np.float32)
    table[used] = weights
    return LicenceModel(families, notices, pieces, table, sharpness)


def _confirmed(paragraph: str, notices: list[str]) -> bool:
    return _holds(set(_words(paragraph)), [set(_words(n)) for n in notices])


def _holds(have: set[str], notices: list[set[str]]) -> bool:
    return any(len(have & want) >= CONFIRM_SHARE * len(want) for want in notices)


def scan_licences(docs: DataFrame, model: LicenceModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's id, ``licences`` (families noticed in it, sorted) and ``notices`` (paragraph number, family, probability).

    A paragraph, a line of text, has the licence that the model finds likeliest if that is not the unknown class and the paragraph has most
    of the words of one of the family's notices.  So has a passage that agrees with the standard texts and has most of the words of a
    piece of the family's; it may run over several lines and counts for the one where it begins.  Headings and SPDX lines have those of the
    licences they name that the model finds likelier than the unknown class.  A null text has no paragraphs.
    """
    ensure_python_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        wanted = np.zeros(1 << BITS, bool)
        _, _, telling, *_ = _features(pa.array([n for f in known.families for n in known.notices[f]]))
        wanted[telling] = True
        pieces = {f: [set(p.split()) for p in known.pieces[f]] for f in known.families}
        *_, words, h = _features(pa.array([p for f in known.families for p in known.pieces[f]], pa.string()))
        standard = np.setdiff1d(_triples(h, words.text), np.zeros(1, np.uint64))
        *_, naming = _features(pa.array(["spdx license licence licensed licenced"]))
        for block in text_slices(batches, "text"):
            data, lines, feature, owner, words, h = _features(block.column("text"))
            found: list[dict[tuple[int, str], float]] = [{} for _ in range(block.num_rows)]

            def note(line: int, family: str, probability: float) -> None:
                text = lines.text[line]
                key = int(line - lines.first[text]), family
                found[text][key] = max(found[text].get(key, 0.0), float(probability))

            def line_text(line: int) -> str:
                return data[lines.start[line]:lines.stop[line]].tobytes().decode("utf-8", "replace")

            # Only paragraphs with several words of some notice can be confirmed.
            some = np.bincount(owner, weights=wanted[feature], minlength=len(lines.start))[:len(lines.start)] >= 2
            number = np.cumsum(some) - 1
            part = some[owner] if len(owner) else np.zeros(0, bool)
            if some.any():
                chance = _chances(feature[part], number[owner[part]], int(some.sum()), known.weights, known.sharpness)
                best = chance.argmax(axis=1)
                for k in np.flatnonzero(best < len(known.families)):
                    line = np.flatnonzero(some)[k]
                    family = known.families[best[k]]
                    if _confirmed(line_text(line), known.notices[family]):
                        note(line, family, chance[k, best[k]])

            line_of = words.text
            text_of = lines.text[line_of]
            spans = _passages(_triples(h, text_of), text_of, standard)
            named = [(line, family) for line in np.unique(line_of[np.isin(h, naming)]).tolist() for family in _named(line_text(line)) if family in pieces]
            passages = [" ".join(_words(data[words.start[a]:words.stop[b - 1]].tobytes().decode("utf-8", "replace"))) or "-" for a, b in spans]
            passages += [_whole_line(line_text(line)) for line, _ in named]
            if passages:
                _, _, feature, owner, _, _ = _features(pa.array(passages, pa.string()))
                chance = _chances(feature, owner, len(passages), known.weights, known.sharpness)
                for (a, _), passage, row in zip(spans, passages, chance):
                    best = int(row.argmax())
                    if best < len(known.families) and _holds(set(passage.split()), pieces[known.families[best]]):
                        note(line_of[a], known.families[best], row[best])
                for (line, family), row in zip(named, chance[len(spans):]):
                    if row[known.families.index(family)] > row[-1]:
                        note(line, family, row[known.families.index(family)])
            yield pa.RecordBatch.from_pydict({
                "id": block.column("id"), "licences": pa.array([sorted({family for _, family in f}) for f in found], pa.list_(pa.string())),
                "notices": pa.array([[{"paragraph": k, "family": family, "probability": p} for (k, family), p in sorted(f.items())] for f in found], pa.list_(kind))})

    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, "id bigint, licences array<string>, notices array<struct<paragraph:int,family:string,probability:double>>"
                            ).withColumnRenamed("id", id_column)
