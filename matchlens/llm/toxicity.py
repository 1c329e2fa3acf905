"""Toxicity scores from a small convolutional text classifier, trained in numpy.

A word is embedded as the sum of two hashed rows, one of the word and one of its
first letters, so that inflected and compound forms share what is learned.  Only
rows that several sample texts touch are learned; all others stay at zero, so
rare words are neither memorised nor guessed at.  Filters of several widths slide over the whole text; their maxima feed a logistic
output.  A threshold is calibrated for each language, which is guessed from the
text's own words, and scores are shifted so that 0.5 is the threshold.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.corpus import filter_texts, map_texts, sampled

_WORDS = re.compile(r"[^\W\d_]+")
ROWS = 1 << 20  # rows of the embedding table; the last is kept zero for padding
PAD = ROWS - 1
PROFILE_ROWS = 1 << 16
STEM = 4  # letters of a stem
MIN_TEXTS = 5  # sample texts that must touch a row for it to be learned


def hashed_words(text: str) -> np.ndarray:
    """The table rows of every word and of its stem, one line a word; a text without words is one pad."""
    words = _WORDS.findall(text.lower())
    if not words:
        return np.full((1, 2), PAD, np.uint32)
    rows = np.empty((len(words), 2), np.uint32)
    rows[:, 0] = np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint32, len(words))
    rows[:, 1] = np.fromiter(map(xxhash.xxh32_intdigest, [word[:STEM] + "-" for word in words]), np.uint32, len(words))
    return rows & PAD


@dataclass
class ToxicityModel:
    """Weights of the network, word profiles of languages and the calibrated thresholds."""

    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 12
    size: int = 4
    languages: list[str] = field(default_factory=list)

    def __post_init__(self):
        draw = np.random.default_rng(7)
        self.table = np.zeros((ROWS, self.size), np.float32)
        self.kernels = [draw.normal(0, 0.5, (w, self.size, self.filters)).astype(np.float32) for w in self.widths]
        self.bias = np.full((len(self.widths), self.filters), 0.1, np.float32)
        self.out = draw.normal(0, 0.5, (len(self.widths), self.filters)).astype(np.float32)
        self.out_bias = np.float32(0)
        self.profile = np.zeros((PROFILE_ROWS, 0), np.float32)
        self.thresholds = np.zeros(1, np.float32)

    def convolve(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Response of the k-th width's filters at every position that has a full window."""
        kernel, n = self.kernels[k], len(vectors) - self.widths[k] + 1
        return sum(vectors[o:o + n] @ kernel[o] for o in range(len(kernel)))

    def logits(self, texts: list[np.ndarray]) -> np.ndarray:
        """Raw scores of texts, given as word hashes; all of a text's words count."""
        gap = np.full((max(self.widths) - 1, 2), PAD, np.uint32)
        words = np.concatenate([part for text in texts for part in (text, gap)])
        lengths = np.array([len(text) for text in texts])
        starts = np.cumsum(lengths + len(gap)) - lengths - len(gap)
        bounds = np.stack([starts, starts + lengths], 1).ravel()
        vectors = self.table[words].sum(1)
        vectors = np.concatenate([vectors, vectors[-1:]])  # the last bound must lie inside
        total = np.full(len(texts), self.out_bias, np.float32)
        for k in range(len(self.widths)):
            answer = self.convolve(vectors, k)
            answer = np.concatenate([answer, np.full((len(vectors) - len(answer), self.filters), -np.inf, np.float32)])
            best = np.maximum.reduceat(answer, bounds)[::2]
            total += np.maximum(best + self.bias[k], 0) @ self.out[k]
        return total

    def step(self, words: np.ndarray, target: int, rate: float) -> None:
        """One gradient step on one text; only the windows that gave a maximum are changed."""
        pads = np.full((max(self.widths) - 1, 2), PAD, np.uint32)
        words = np.concatenate([words, pads])
        vectors = self.table[words].sum(1)
        n = len(words) - len(pads)
        peaks, active = [], []
        logit = self.out_bias
        for k in range(len(self.widths)):
            answer = self.convolve(vectors, k)[:n]
            peak = answer.argmax(0)
            value = np.maximum(answer[peak, np.arange(self.filters)] + self.bias[k], 0)
            peaks.append(peak)
            active.append(value)
            logit += value @ self.out[k]
        error = np.float32(1 / (1 + np.exp(-np.clip(logit, -30, 30))) - target)
        self.out_bias -= rate * 0.1 * error
        for k, (peak, value) in enumerate(zip(peaks, active, strict=True)):
            back = error * self.out[k] * (value > 0)
            self.out[k] -= rate * 0.1 * error * value
            self.bias[k] -= rate * 0.1 * back
            for o in range(self.widths[k]):
                at, kernel = words[peak + o], self.kernels[k][o]
                change = back[:, None] * kernel.T  # by filter
                self.kernels[k][o] -= rate * 0.1 * (vectors[peak + o].T * back)
                np.subtract.at(self.table, at, rate * change[:, None])
                self.table[PAD] = 0

    def language(self, texts: list[np.ndarray]) -> np.ndarray:
        """Number of the likeliest language by the profile of words, len(languages) if none is known."""
        if not self.languages:
            return np.zeros(len(texts), np.int64)
        lengths = np.array([len(text) for text in texts])
        votes = np.add.reduceat(self.profile[np.concatenate(texts)[:, 0] & (PROFILE_ROWS - 1)], np.cumsum(lengths) - lengths)
        return votes.argmax(1)

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        shifted = self.logits(texts) - self.thresholds[self.language(texts)]
        return 1 / (1 + np.exp(-np.clip(shifted.astype(np.float64), -40, 40)))


def _threshold(logits: np.ndarray, labels: np.ndarray) -> float:
    """Midpoint of the cut with the fewest errors."""
    order = np.argsort(logits)
    logits, labels = logits[order], labels[order]
    errors = np.concatenate([[0], np.cumsum(labels)]) + np.concatenate([np.cumsum((1 - labels)[::-1])[::-1], [0]])
    best = np.flatnonzero(errors == errors.min())
    cut = best[len(best) // 2]
    edges = np.concatenate([[logits[0] - 2], logits, [logits[-1] + 2]])
    return float((edges[cut] + edges[cut + 1]) / 2)


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", lang_column: str | None = "lang", sample_rows: int = 5_000,
          epochs: int = 4) -> ToxicityModel:
    """Fit the classifier on labelled documents.

    The sample is bounded: about `sample_rows` labelled rows, half of each class
    where there are enough, chosen by a hash of the id; their whole texts are
    used.  One row in five is left out of the fit and calibrates the thresholds.
    Rows with a null id or label are ignored.  Without rows of both classes every
    score is below one half.
    """
    known = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    model = ToxicityModel()
    if len(counts) < 2:
        model.out[:], model.out_bias = 0, np.float32(-4)
        return model
    chosen = None
    for label, count in sorted(counts.items()):
        part = sampled(known.where(F.col("label") == label), "id", sample_rows // 2, count)
        chosen = part if chosen is None else chosen.union(part)
    # About sample_rows short rows, so the texts need not be shuffled.
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                       (F.col(lang_column) if lang_column else F.lit(None)).cast("string").alias("lang")).join(
        F.broadcast(chosen.groupBy("id").agg(F.max("label").alias("label"))), "id")

    def setup():
        return lambda ids, texts: {"tag": ids, "words": [hashed_words(text).tobytes() for text in texts]}

    tagged = rows.withColumn("tag", F.to_json(F.struct("id", "label", "lang")))
    found = [(r.tag, np.frombuffer(r.words, np.uint32).reshape(-1, 2))
             for r in map_texts(tagged, "tag string, words binary", setup, "tag", "text").collect()]
    return fit(model, found, epochs)


def fit(model: ToxicityModel, found: list[tuple[str, np.ndarray]], epochs: int, rate: float = 0.3) -> ToxicityModel:
    """Fit weights, language profiles and thresholds on (JSON tag, word hashes) pairs."""
    found = sorted(found, key=lambda pair: (xxhash.xxh32_intdigest(pair[0]), pair[0]))
    tags, texts = [json.loads(tag) for tag, _ in found], [words for _, words in found]
    targets = np.array([tag["label"] for tag in tags])
    fitted = [i for i in range(len(texts)) if i % 5]
    holders = np.bincount(np.concatenate([np.unique(texts[i]) for i in fitted]), minlength=ROWS)
    learned = [np.where(holders[words] >= MIN_TEXTS, words, PAD).astype(np.uint32) for words in texts]
    draw = np.random.default_rng(3)
    for epoch in range(epochs):
        for i in fitted:
            # Half of the words are left out each time, so every telling word gets its turn.
            kept = np.where(draw.random((len(learned[i]), 1)) < 0.5, learned[i], PAD)
            model.step(kept, targets[i], rate / (1 + epoch))
    model.languages = sorted({tag["lang"] for tag in tags if tag.get("lang")})
    if model.languages:
        counts = np.full((PROFILE_ROWS, len(model.languages)), 0.5)
        for tag, words in zip(tags, texts, strict=True):
            if tag.get("lang"):
                rows = np.unique(words[:, 0] & (PROFILE_ROWS - 1))
                counts[rows, model.languages.index(tag["lang"])] += 1
        counts /= counts.sum(0)
        model.profile = np.log(counts / counts.mean(1, keepdims=True)).astype(np.float32)
    held = [i for i in range(len(texts)) if i % 5 == 0] or fitted
    logits, langs = model.logits([texts[i] for i in held]), model.language([texts[i] for i in held])
    overall = _threshold(logits, targets[held])
    model.thresholds = np.full(max(1, len(model.languages)), overall, np.float32)
    for lang in range(len(model.languages)):
        own = langs == lang
        if min(np.bincount(targets[held][own], minlength=2)) >= 10:
            model.thresholds[lang] = _threshold(logits[own], targets[held][own])
    return model


def score(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, `score` from 0 to 1 and `predicted`, 1 where the score is at least one half.

    A null text is scored as the empty text; repeated rows give repeated results.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def setup():
        own = broadcast.value

        def work(ids, texts):
            found = own.scores([hashed_words(text) for text in texts])
            return {id_column: ids, "score": found, "predicted": (found >= 0.5).astype(np.int32)}
        return work

    kind = docs.schema[id_column].dataType.simpleString()
    return map_texts(docs, f"`{id_column}` {kind}, score double, predicted int", setup, id_column, text_column)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """The documents that score below one half, with all their columns."""
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def setup():
        return lambda texts: broadcast.value.scores([hashed_words(text or "") for text in texts]) < 0.5
    return filter_texts(docs, setup, text_column)
