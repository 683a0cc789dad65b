"""The language of whole texts, from a recurrent network over bytes.

The network reads each word's bytes forth and back and gives every position
the probabilities of the languages; a document's are the mean over all its
positions.  As its state starts anew at each word, a word that repeats is read
once for all its places.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from lakestrata.llm.common import drawn_ids, map_texts, rows_with_ids
from lakestrata.llm.gru import Adam, Params, both_ways, both_ways_backward

#: The label of texts without a letter.
UNDETERMINED = "und"
#: Bytes that are read together; longer words are read in parts.
PART = 24
#: Parts whose states are held together, and tokens whose sums are.
READ_TOGETHER, SUMMED_TOKENS = 1 << 12, 1 << 16
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    params: Params


def _parts(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the words' parts (row: part, a space around each word, 0 after
    the end) and the word of each part."""
    rows, owner = [], []
    for i, word in enumerate(words):
        data = b" " + word.encode() + b" "
        for start in range(0, len(data), PART):
            rows.append(data[start : start + PART].ljust(PART, b"\0"))
            owner.append(i)
    return np.frombuffer(b"".join(rows), np.uint8).reshape(-1, PART), np.array(owner, np.int64)


def _read(p: Params, codes: np.ndarray, traces: tuple | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language probabilities at every position, the states behind them, and
    which positions hold a byte."""
    present = (codes > 0).astype(np.float32)
    h = both_ways((p["in0"][codes], p["in1"][codes]), p, present, traces)
    scores = np.exp(h @ p["out"] + p["bias"])
    return scores / scores.sum(2, keepdims=True), h, present


def train(
    texts: list[str], labels: list[str], words_of_text: int = 100, width: int = 16, steps: int = 250, batch: int = 512
) -> LanguageModel:
    """Fit the network to at most ``words_of_text`` words, drawn at random,
    of each labelled text."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(7)
    codes, target = [], []
    for text, label in zip(texts, labels):
        words = [w for w in text.lower().split() if _LETTER.search(w)]
        rows, _ = _parts([words[i] for i in rng.permutation(len(words))[:words_of_text]])
        codes.append(rows)
        target.append(np.full(len(rows), languages.index(label)))
    codes, target = np.concatenate(codes), np.concatenate(target)
    one_hot = np.eye(len(languages), dtype=np.float32)
    normal = lambda *shape, scale=0.3: (scale * rng.standard_normal(shape)).astype(np.float32)
    p = {f"in{i}": normal(256, 3 * width) for i in (0, 1)} | {f"u{i}": normal(width, 3 * width, scale=0.2) for i in (0, 1)}
    p |= {"out": normal(2 * width, len(languages)), "bias": np.zeros(len(languages), np.float32)}
    adam = Adam(p, 0.01)
    for _ in range(steps if len(codes) else 0):
        rows = rng.integers(0, len(codes), batch)
        seen = codes[rows].T
        seen = seen[: np.flatnonzero(seen.any(1))[-1] + 1]
        traces: tuple = ([], [])
        guess, h, present = _read(p, seen, traces)
        d_scores = (guess - one_hot[target[rows]]) * (present / present.sum())[:, :, None]
        grads = {"out": np.einsum("tnh,tnl->hl", h, d_scores), "bias": d_scores.sum((0, 1))}
        inputs = both_ways_backward(d_scores @ p["out"].T, p, present, traces, grads)
        for i, d_a in enumerate(inputs):
            grads[f"in{i}"] = np.zeros_like(p[f"in{i}"])
            np.add.at(grads[f"in{i}"], seen, d_a)
        adam.step(grads)
    return LanguageModel(languages, p)


def learn_languages(
    docs: DataFrame, learn: Column, sample: int = 2000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    words_of_text: int = 100,
) -> LanguageModel:
    """Train on at most ``sample`` of the rows that ``learn`` selects and that
    have a text and a language, and on ``words_of_text`` words of each.  Languages outside the sample aren't learned;
    without any row the model knows none."""
    usable = docs.where(learn & F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    rows = rows_with_ids(usable, drawn_ids(usable, sample, id_col), [text_col, lang_col], id_col)
    return train([r[0] for r in rows], [r[1] for r in rows], words_of_text) if rows else LanguageModel([], {})


def pooled(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """The mean language probabilities over all positions of each text; zeros
    without a letter."""
    places: dict[str, int] = {}
    tokens, ends = [], []
    for text in texts:
        tokens += [places.setdefault(w, len(places)) for w in text.lower().split()]
        ends.append(len(tokens))
    words = list(places)
    lettered = [i for i, w in enumerate(words) if w.isalpha() or _LETTER.search(w)]
    sums = np.zeros((len(words) + 1, len(model.languages) + 1))
    codes, owner = _parts([words[i] for i in lettered])
    order = np.argsort((codes > 0).sum(1), kind="stable")
    for rows in np.array_split(order, len(order) // READ_TOGETHER + 1):
        if len(rows):
            seen = codes[rows].T
            seen = seen[: np.flatnonzero(seen.any(1))[-1] + 1]
            guess, _, present = _read(model.params, seen)
            found = np.concatenate(((guess * present[:, :, None]).sum(0), present.sum(0)[:, None]), 1)
            np.add.at(sums, np.array(lettered)[owner[rows]], found)
    # an empty word at the end of each text keeps sums of empty texts apart
    tokens = np.insert(np.array(tokens, np.int64), ends, len(words))
    starts = np.array([0, *ends[:-1]]) + np.arange(len(texts))
    totals = np.zeros((len(texts), sums.shape[1]))
    stops = np.append(starts[1:], len(tokens))
    first = 0
    while first < len(texts):  # some texts at a time, as each token has a row of sums
        last = max(first + 1, int(np.searchsorted(stops, starts[first] + SUMMED_TOKENS, "right")))
        totals[first:last] = np.add.reduceat(sums[tokens[starts[first] : stops[last - 1]]], starts[first:last] - starts[first])
        first = last
    return totals[:, :-1] / np.maximum(totals[:, -1:], 1)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``lang_pred`` and its probability ``score`` for every whole text.

    Texts that are null or have no letter are ``und`` with score 0, as are all
    texts if the model knows no language.  Repeated rows and null ids are
    kept; other columns are ignored.
    """

    def start():
        def rows(texts: list[str]) -> list:
            if not model.languages:
                return [[UNDETERMINED] * len(texts), [0.0] * len(texts)]
            found = pooled(model, texts)
            score = found.max(1)
            return [
                [model.languages[i] if s > 0 else UNDETERMINED for i, s in zip(found.argmax(1), score)],
                np.minimum(score, 1.0),
            ]

        return rows

    return map_texts(docs, start, [StructField("lang_pred", StringType()), StructField("score", DoubleType())], id_col, text_col)
