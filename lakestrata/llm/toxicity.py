"""Toxic passages, from a recurrent network with attention over words.

Each word comes with what its own form and its character triples say about
toxic texts.  The network reads windows of words forth and back, weighs its
states by attention, and scores the window.  Windows overlap, all are scored,
and a document is as toxic as its worst one.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from sys import intern

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from lakestrata.llm.common import drawn_ids, map_texts, rows_with_ids
from lakestrata.llm.gru import Adam, Params, both_ways, both_ways_backward, sigmoid

#: Words in a window and between the starts of two.
WINDOW, STRIDE = 16, 8
#: Numbers that describe a word: its own evidence, the mean and the greatest
#: evidence of its character triples, and 1.
_INPUTS = 4


def _plain(word: str) -> str:
    return word.strip(".,;:!?\"'()[]#$%&*|-").lower()


def _triples(word: str) -> list[str]:
    return [f"<{word}>"[i : i + 3] for i in range(len(word))]


@dataclass(frozen=True)
class Evidence:
    """Log-odds of toxic texts for words and for character triples."""

    words: dict[str, float]
    triples: dict[str, float]

    def of(self, words: list[str]) -> np.ndarray:
        found = np.zeros((len(words), _INPUTS), np.float32)
        found[:, 3] = 1
        for i, word in enumerate(words):
            if word := _plain(word):
                triples = [self.triples.get(t, 0.0) for t in _triples(word)]
                found[i, :3] = self.words.get(word, 0.0), sum(triples) / len(triples), max(triples)
        return found


def gather_evidence(texts: list[set[str]], toxic: np.ndarray) -> Evidence:
    """Log-odds from the share of toxic and of other texts with a word or
    triple, drawn toward zero for rare ones."""
    tables = []
    for of in (lambda w: [w], _triples):
        counts = Counter(), Counter()
        for words, label in zip(texts, toxic):
            counts[label].update({x for w in words for x in of(w)})
        clean, bad = int((toxic == 0).sum()), int((toxic == 1).sum())
        odds = {x: np.log((counts[1][x] + 3) / (bad + 6)) - np.log((counts[0][x] + 3) / (clean + 6)) for x in counts[1]}
        tables.append({x: float(v) for x, v in odds.items() if abs(v) > 0.7})
    return Evidence(*tables)


@dataclass(frozen=True)
class ToxicityModel:
    evidence: Evidence
    params: Params


def _windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For texts of so many words laid end to end: the word numbers of all
    windows (row: place in the window), which of them are in the text, and the
    text of each window.  A text without words has one empty window."""
    count = np.maximum(1, -(-(lengths - WINDOW + STRIDE) // STRIDE))
    owner = np.repeat(np.arange(len(lengths)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    place = nth * STRIDE + np.arange(WINDOW)[:, None]
    return (np.cumsum(lengths) - lengths)[owner] + place, place < lengths[owner], owner


def _score(p: Params, x: np.ndarray, present: np.ndarray, traces: tuple | None = None) -> tuple:
    """Scores of windows with what the gradients need."""
    h = both_ways((x @ p["in0"], x @ p["in1"]), p, present, traces)
    weight = np.exp(np.minimum(h @ p["attend"], 30)) * present
    weight = weight / np.maximum(weight.sum(0), 1e-9)
    pool = np.einsum("tn,tnh->nh", weight, h)
    return sigmoid(pool @ p["out"] + p["bias"]), h, weight, pool


def _fit(x: np.ndarray, present: np.ndarray, label: np.ndarray, p: Params, steps: int, rng) -> None:
    adam = Adam(p, 0.01)
    for _ in range(steps):
        rows = rng.integers(0, len(label), 256)
        seen, here = x[:, rows], present[:, rows]
        traces: tuple = ([], [])
        score, h, weight, pool = _score(p, seen, here, traces)
        d = ((score - label[rows]) / len(rows)).astype(np.float32)
        d_pool = d[:, None] * p["out"]
        gain = np.einsum("tnh,nh->tn", h - pool, d_pool) * weight
        grads = {"out": d @ pool, "bias": d.sum(keepdims=True), "attend": np.einsum("tn,tnh->h", gain, h)}
        d_h = weight[:, :, None] * d_pool + gain[:, :, None] * p["attend"]
        for i, d_a in enumerate(both_ways_backward(d_h, p, here, traces, grads)):
            grads[f"in{i}"] = np.einsum("tni,tng->ig", seen, d_a)
        adam.step(grads)


def train(texts: list[str], labels: list[int], share: float = 0.5, width: int = 8, steps: int = 200) -> ToxicityModel:
    """Fit the network to texts labelled 0 or 1; ``share`` of all texts that it
    will see are toxic, which need not be the share among the given ones.

    Evidence for a training text comes from the other half of the texts, so
    the network learns how far to trust it.  It is fitted to the most
    suspicious window of each text: by evidence first, then by its own score.
    """
    toxic = np.array(labels)
    # one object for each distinct word
    split = [[intern(w) for w in t.split()] for t in texts]
    forms = [{intern(_plain(w)) for w in words} - {""} for words in split]
    half = np.arange(len(texts)) % 2
    x = np.zeros((0, _INPUTS), np.float32)
    if texts:
        other = [gather_evidence([f for f, h in zip(forms, half) if h != k], toxic[half != k]) for k in (0, 1)]
        x = np.concatenate([other[h].of(words) for words, h in zip(split, half)])
    words, present, owner = _windows(np.array([len(s) for s in split], np.int64))
    x = np.concatenate((x, np.zeros((1, _INPUTS), np.float32)))[np.where(present, words, len(x))]
    present = present.astype(np.float32)
    rng = np.random.default_rng(7)
    normal = lambda *shape: (0.3 * rng.standard_normal(shape)).astype(np.float32)
    p = {"in0": normal(_INPUTS, 3 * width), "in1": normal(_INPUTS, 3 * width), "u0": normal(width, 3 * width)}
    p |= {"u1": normal(width, 3 * width), "attend": normal(2 * width), "out": normal(2 * width), "bias": np.zeros(1, np.float32)}
    suspicion = x[:, :, 0].max(0)
    for _ in range(2 if texts else 0):
        order = np.lexsort((suspicion, owner))
        worst = order[np.flatnonzero(np.diff(owner[order], append=-1))]
        _fit(x[:, worst], present[:, worst], toxic[owner[worst]], p, steps, rng)
        parts = np.array_split(np.arange(len(owner)), len(owner) // 4096 + 1)
        suspicion = np.concatenate([_score(p, x[:, i], present[:, i])[0] for i in parts])
    odds = lambda ones, zeros: np.log((ones + 1e-6) / (zeros + 1e-6))
    p["bias"] += np.float32(odds(share, 1 - share) - odds((toxic == 1).mean(), (toxic == 0).mean())) if texts else 0
    return ToxicityModel(gather_evidence(forms, toxic), p)


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learn: Column,
    sample: int = 1000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train on at most ``sample`` toxic and as many other texts among the rows
    of ``labels`` that ``learn`` selects.  A text with several labels counts as
    toxic if one says so; null labels and texts are left out."""
    usable = labels.where(learn & F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("_label"))
    share = usable.agg(F.avg("_label")).first()[0] or 0.0
    texts, targets = [], []
    for label in (0, 1):
        ids = drawn_ids(usable.where(F.col("_label") == label), sample, id_col)
        found = [t for (t,) in rows_with_ids(docs.where(F.col(text_col).isNotNull()), ids, [text_col], id_col)]
        texts += found
        targets += [label] * len(found)
    return train(texts, targets, share)


def window_scores(model: ToxicityModel, texts: list[str]) -> np.ndarray:
    """The greatest window score of each text; 0 without a word."""
    places: dict[str, int] = {}
    tokens, lengths = [], []
    for text in texts:
        words = text.split()
        tokens += [places.setdefault(w, len(places)) for w in words]
        lengths.append(len(words))
    inputs = np.concatenate((model.evidence.of(list(places)), np.zeros((1, _INPUTS), np.float32)))
    tokens = np.array([*tokens, len(places)])
    words, present, owner = _windows(np.array(lengths, np.int64))
    worst = np.zeros(len(texts))
    for part in np.array_split(np.arange(len(owner)), len(owner) // 4096 + 1):
        here = present[:, part]
        x = inputs[tokens[np.where(here, words[:, part], -1)]]
        score = _score(model.params, x, here.astype(np.float32))[0] * here[0]
        np.maximum.at(worst, owner[part], score)
    return worst


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` from 0 to 1 for every whole text: that of its worst window.

    Null and empty texts score 0.  Repeated rows and null ids are kept; other
    columns are ignored.
    """

    def start():
        return lambda texts: [window_scores(model, texts)]

    return map_texts(docs, start, [StructField("score", DoubleType())], id_col, text_col)
