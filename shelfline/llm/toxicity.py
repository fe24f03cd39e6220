"""Score texts for toxicity with a subsequence string-kernel support vector machine.

Two words are alike when they share subsequences of three characters; a subsequence
counts less the more it is stretched, so an insult stays recognisable with characters
inserted or left out. The machine sees words through their kernel values with a set of
landmark words (the Nyström method), which turns it into one weight per subsequence: a
text of any length is scored in one pass, by its worst word and its length.

Labels belong to whole texts. Training alternates between picking the words that make
each toxic text toxic, and each clean text's most suspicious words, and fitting the machine to
these; the former also enter with a character inserted. It runs on the driver over at most ``max_toxic`` and ``max_clean`` labelled texts.

Defined cases: null and empty texts score as a text without suspicious words; labels that
are null are not used; without both classes every text scores 0; repeated rows score alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.words import fold
from shelfline.sources.tables import read_table

#: A subsequence may stretch over this many characters more than its first.
SPAN = 5
#: Weight of a subsequence for every character it stretches over.
DECAY = 0.75
CODE_BITS = 16
_STEPS = [(a, b) for b in range(2, SPAN + 1) for a in range(1, b)]
#: Letters set apart by single spaces read as one word too.
_SPACED = re.compile(r"(?<!\S)\w(?: \w){2,}(?!\S)")
GROUP_CHARS = 1_000_000


def words_of(text: str) -> list[str]:
    """The distinct lower-case words of a text, without marks at their ends, framed by a start and an end sign."""
    text = text.lower()
    found = {w.strip(".,;:!?\"'()[]$%&*#|") for w in text.split()}
    found.update(s.replace(" ", "") for s in _SPACED.findall(text))
    return [f"^{w}$" for w in found if w]


class Subsequences:
    """The subsequences of many words: code, weight and the word each belongs to."""

    def __init__(self, words: pa.Array):
        text = "".join(words.to_pylist())
        self.chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        self.sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.left = np.repeat(self.first + self.sizes, self.sizes) - np.arange(len(self.chars))

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Per stretch: where subsequences start, their codes, their common weight."""
        one = self.chars * np.uint32(0x9E3779B1)
        for a, b in _STEPS:
            at = np.flatnonzero(self.left > b)
            mixed = (one[at] ^ (self.chars[at + a] * np.uint32(0x85EBCA6B))) * np.uint32(0xC2B2AE35)
            mixed = (mixed ^ (mixed >> np.uint32(15)) ^ self.chars[at + b]) * np.uint32(0x27D4EB2F)
            yield at, mixed >> np.uint32(32 - CODE_BITS), DECAY ** (b - 2)

    def totals(self, weight: np.ndarray) -> np.ndarray:
        """For each word, the sum of its subsequences' weights over its own length in feature space.

        ``weight`` has a number, or a row of numbers, for every code.
        """
        value, norm = np.zeros((len(self.chars), *weight.shape[1:])), np.zeros(len(self.chars))
        for at, code, w in self:
            value[at] += w * weight[code]
            norm[at] += w * w
        length = np.sqrt(np.maximum(np.add.reduceat(norm, self.first), 1.0))
        return np.add.reduceat(value, self.first) / length.reshape(-1, *[1] * (value.ndim - 1))


@dataclass(frozen=True)
class Model:
    """One weight per subsequence, the value of a harmless word, and a logistic regression."""

    weights: np.ndarray
    harmless: float
    line: np.ndarray

    def probability(self, summary: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(summary @ self.line, -30, 30)))


def summarise(value: np.ndarray, sizes: np.ndarray, harmless: float) -> np.ndarray:
    """Per text: its highest word value (``harmless`` without words), log of its number of words, 1."""
    out = np.ones((len(sizes), 3))
    out[:, 0], some = harmless, sizes > 0
    if some.any():
        out[some, 0] = np.maximum.reduceat(value, (np.cumsum(sizes) - sizes)[some])
    out[:, 1] = np.log1p(sizes)
    return out


def _landmark_features(words: pa.Array) -> np.ndarray:
    """Normalised subsequence features of the landmarks, a column each."""
    out = np.zeros((1 << CODE_BITS, len(words)), np.float32)
    subsequences = Subsequences(words)
    word = np.repeat(np.arange(len(words)), subsequences.sizes)
    for at, code, w in subsequences:
        np.add.at(out, (code, word[at]), w)
    out /= np.maximum(np.linalg.norm(out, axis=0), 1e-6)
    return out


def _fit_svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton's method; the last weight is the offset."""
    x = np.hstack((x, np.ones((len(x), 1))))
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        inside = y * (x @ w) < 1
        a, c = x[inside], cost[inside, None]
        new = np.linalg.solve(ridge + a.T @ (a * c), a.T @ (y[inside] * cost[inside]))
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def _fit_line(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + 1e-2 * np.eye(len(w))
        w = w + np.linalg.solve(hessian, x.T @ (y - p) - 1e-2 * w)
    return w


def _with_insertions(words: list[str], signs: str = "-.*_x") -> list[str]:
    """Each word with one character put in, at a place and with a sign that follow from the word."""
    out = []
    for i, w in enumerate(words):
        cut = 2 + (i * 7) % max(1, len(w) - 3)
        out.append(w[:cut] + signs[i % len(signs)] + w[cut:])
    return out


def train(texts: list[str], toxic: np.ndarray, landmarks: int = 200, rounds: int = 4, support: int = 3) -> Model:
    """Fit the machine to labelled texts. ``toxic`` is boolean.

    Every third text of each class only calibrates. A word can make a text toxic only if ``support``
    toxic texts have it and toxic texts have it five times as often as clean ones.
    """
    calibrating = np.where(toxic, np.cumsum(toxic), np.cumsum(~toxic)) % 3 == 0
    if len({*toxic[calibrating]}) < 2 or len({*toxic[~calibrating]}) < 2:
        return Model(np.zeros(1 << CODE_BITS), 0.0, np.array([0.0, 0.0, -30.0]))
    held, held_toxic = [texts[i] for i in np.flatnonzero(calibrating)], toxic[calibrating]
    per_text, toxic = [pa.array(words_of(texts[i]), pa.string()) for i in np.flatnonzero(~calibrating)], toxic[~calibrating]
    sizes = np.array([len(w) for w in per_text])
    coded = pa.concat_arrays(per_text).dictionary_encode()
    words, code = coded.dictionary, coded.indices.to_numpy()
    text = np.repeat(np.arange(len(toxic)), sizes)
    bad = np.bincount(code, toxic[text], len(words))
    good = np.bincount(code, ~toxic[text], len(words))
    odds = np.log((bad + 0.1) / toxic.sum()) - np.log((good + 0.5) / (~toxic).sum())
    # Landmarks: the words most typical of toxic texts, and common words of clean ones.
    typical = np.argsort(-odds * np.sqrt(bad), kind="stable")[: landmarks * 3 // 4]
    common = np.argsort(-good, kind="stable")[: landmarks // 4]
    chosen = np.unique(np.concatenate((typical, common)))
    z = _landmark_features(words.take(pa.array(chosen)))
    values, vectors = np.linalg.eigh(z.T @ z)
    kept = values > 1e-3
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    value, suspects = odds * np.sqrt(bad), np.empty(0, np.int64)
    place = np.arange(len(code)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    weights = np.zeros(1 << CODE_BITS)
    for _ in range(rounds):
        ranked = code[np.lexsort((-value[code], text))]
        known = np.where((bad[code] >= support) & (odds[code] > np.log(5)), value[code], -np.inf)
        best = np.lexsort((-known, text))[(place < 3) & toxic[text]]
        if not (known[best] > -np.inf).any():
            break
        witness, times = np.unique(code[best[known[best] > -np.inf]], return_counts=True)
        suspects = np.setdiff1d(np.union1d(suspects, ranked[(place < 3) & ~toxic[text]]), witness)
        stretched = _with_insertions(words.take(pa.array(witness)).to_pylist())
        examples = pa.concat_arrays([words.take(pa.array(np.concatenate((witness, suspects)))), pa.array(stretched)])
        y = np.repeat([1.0, -1.0, 1.0], [len(witness), len(suspects), len(witness)])
        cost = np.concatenate((times, np.maximum(good[suspects], 1.0), times))
        w = _fit_svm(word_values(examples, z, 1000) @ whiten, y, cost)
        weights = z @ (whiten @ w[:-1])
        value = word_values(words, weights)
    harmless = float(np.median(value))
    seen = summaries(held, Model(weights, harmless, np.zeros(3)))
    return Model(weights, harmless, _fit_line(seen, held_toxic.astype(float)))


def word_values(words: pa.Array, weight: np.ndarray, at_once: int = 50_000) -> np.ndarray:
    """``Subsequences.totals`` of any number of words, in bounded memory."""
    return np.concatenate([Subsequences(words.slice(i, at_once)).totals(weight) for i in range(0, len(words), at_once)])


def scores(text: Column | str, model: Model) -> Column:
    """Probability that a text is toxic."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, found, begin, chars = batch.to_pylist(), [], 0, 0
            for i, t in enumerate(texts):
                chars += len(t or "")
                if chars >= GROUP_CHARS or i == len(texts) - 1:
                    found.append(model.probability(summaries(texts[begin : i + 1], model)))
                    begin, chars = i + 1, 0
            yield pa.array(np.concatenate(found) if found else np.empty(0))

    return score(text)


def summaries(texts: list[str | None], model: Model) -> np.ndarray:
    """What the words of each text sum up to under the model."""
    per_text = [words_of(t or "") for t in texts]
    sizes = np.array([len(w) for w in per_text])
    if not sizes.sum():
        return summarise(np.empty(0), sizes, model.harmless)
    coded = pa.array([w for ws in per_text for w in ws]).dictionary_encode()
    value = word_values(coded.dictionary, model.weights)
    return summarise(value[coded.indices.to_numpy()], sizes, model.harmless)


def learn(
    documents: DataFrame,
    labels: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    max_toxic: int = 1_000,
    max_clean: int = 2_000,
) -> Model:
    """Train on labelled documents: per class, those whose ids hash lowest, up to the given numbers.

    ``labels`` has ``key`` and ``toxic`` (1 or 0).
    """
    chosen = None
    for value, most in ((1, max_toxic), (0, max_clean)):
        part = labels.where(F.col("toxic") == value).orderBy(F.xxhash64(key), key).limit(most)
        part = part.select(F.col(key).alias("label_key"), F.lit(value).alias("label"))
        chosen = part if chosen is None else chosen.union(part)
    rows = (
        documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
        .join(F.broadcast(chosen), F.col("id") == F.col("label_key"))
        .select("id", "text", "label")
        .toPandas()
        .sort_values("id")
    )
    return train([t or "" for t in rows["text"]], (rows["label"] == 1).to_numpy())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    model = learn(documents, read_table(spark, data_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), scores("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
