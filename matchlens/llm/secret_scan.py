"""Secrets in texts: fixed patterns, and random-looking strings found by character models.

Two character Markov models, one of random strings and one of ordinary words and
identifiers, give each long token a log-likelihood ratio; tokens that look more
like random strings than nearly all ordinary samples are reported beside the
matches of the fixed patterns.  Texts hold keys that no pattern knows, so strings
that a first model, made from short words, takes for random are no ordinary samples.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.corpus import map_texts, sampled

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
MIN_LENGTH = 16  # of a reported random-looking token
_TOKEN = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_LENGTH},}}")
_ORDINARY = re.compile(r"[A-Za-z0-9+/_=-]{4,}")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_CODES = np.full(128, 0, np.int64)
_CODES[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the fixed patterns, leftmost and non-overlapping within a kind."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def apart_from(base: list[tuple[int, int, int]], more: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans of `more` that touch none of `base`, which is sorted by start."""
    starts, furthest = [b[0] for b in base], [0, *accumulate((b[2] for b in base), max)]
    return [s for s in more if furthest[bisect_left(starts, s[2])] <= s[0]]


def _transitions(strings: list[str]) -> np.ndarray:
    """Log probability of each character after each other one, with add-one-half smoothing."""
    counts = np.full((len(ALPHABET), len(ALPHABET)), 0.5)
    for string in strings:
        codes = _CODES[np.frombuffer(string.encode("ascii"), np.uint8)]
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    return np.log(counts / counts.sum(1, keepdims=True))


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratio of each character pair, and the ratio per pair above which a token is random."""

    ratio: np.ndarray
    threshold: float

    def score(self, token: str) -> float:
        codes = _CODES[np.frombuffer(token.encode("ascii"), np.uint8)]
        return float(self.ratio[codes[:-1], codes[1:]].mean())

    def is_random(self, token: str) -> bool:
        """Whether a token looks random; rules and other repeated signs have too few characters for that."""
        return len(set(token)) >= 6 and self.score(token) > self.threshold


def _identifiers(words: list[str], draw: np.random.Generator, count: int = 20_000) -> list[str]:
    """Names, paths and numbers as programs and addresses have them, made of a corpus's own words."""
    out = ["-".join(str(n) for n in draw.integers(0, 10 ** draw.integers(1, 9, 3))) for _ in range(count // 20)]
    if words:
        joints, cases = ("", "_", "-", "/", "="), (str.lower, str.upper, str.title)
        for i, (first, second) in enumerate(draw.integers(0, len(words), (count, 2))):
            case = cases[i % 3]
            out.append(case(words[first]) + joints[i % 5] + case(words[second]))
    return out


def fit(random_strings: list[str], ordinary: list[str]) -> SecretModel:
    """Train both models on samples of which the ordinary ones may hold some random strings.

    A first model knows only words too short to be reported.  Ordinary samples that
    it scores like the random ones are left out of the second.  The threshold lies
    above 999 in 1,000 of the long samples that stay, and at least at 0.3.
    """
    draw = np.random.default_rng(12)
    short = [s for s in ordinary if len(s) < MIN_LENGTH]
    made, chance = _identifiers([s for s in short if s.isalpha()], draw), _transitions(random_strings)
    first = SecretModel(chance - _transitions(short + made), 0.0)
    usual = float(np.quantile([first.score(s) for s in random_strings if len(s) > 1] or [0.3], 0.02))
    clean = [s for s in ordinary if len(s) < 8 or first.score(s) < usual]
    model = SecretModel(chance - _transitions(clean + made), 0.3)
    scores = [model.score(s) for s in clean + made if len(s) >= MIN_LENGTH]
    return SecretModel(model.ratio, max(0.3, float(np.quantile(scores or [0.0], 0.999))))


def train(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample_rows: int = 4_000,
          sample_chars: int = 8_000) -> SecretModel:
    """Learn from labelled strings of a bounded sample of documents.

    Values that a fixed pattern matches are labelled random, other strings of the
    same characters ordinary unless they look random (see fit).  The first
    `sample_chars` characters of about `sample_rows` documents are read, chosen by
    a hash of the id.  Random strings drawn from three alphabets are added, so a
    corpus without secrets will do.
    """
    rows = docs.where(F.length(text_column) > 0).select(id_column, F.substring(text_column, 1, sample_chars).alias(text_column))
    sample = sampled(rows, id_column, sample_rows, rows.count())

    def setup():
        def work(ids, texts):
            matched, plain = [], []
            for text in texts:
                at, rest = 0, []
                for start, kind, end in base_spans(text):
                    matched.append(_ORDINARY.findall(text[start:end])[-1:] if kind == 0 else [text[start:end]])
                    rest.append(text[at:start])
                    at = max(at, end)
                plain.append(list(set(_ORDINARY.findall(" ".join([*rest, text[at:]])))))
            matched += [[]] * (len(texts) - len(matched))
            return {"random": [[s for found in matched for s in found]] + [[]] * (len(texts) - 1), "ordinary": plain}
        return work

    found = map_texts(sample, "random array<string>, ordinary array<string>", setup, id_column, text_column).collect()
    draw = np.random.default_rng(11)
    made = ["".join(draw.choice(list(letters), 32)) for letters in
            ("0123456789abcdef", ALPHABET[:26] + "0123456789", ALPHABET) for _ in range(400)]
    return fit(made + sorted(s for r in found for s in r.random), sorted({s for r in found for s in r.ordinary}))


def scan(docs: DataFrame, model: SecretModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, counts of every kind, `base_sha256` and `spans`.

    A span is kind:start:end in code points, end exclusive; spans are ordered by
    start, then kind, and comma-joined.  `base_sha256` is the digest of the spans
    of the fixed patterns.  A random-looking token that touches one of those is not
    reported again.  A null text is taken as empty.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def setup():
        own = broadcast.value

        def work(ids, texts):
            out = {name: [] for name in (id_column, *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans")}
            for doc, text in zip(ids, texts, strict=True):
                base = base_spans(text)
                more = [(m.start(), 3, m.end()) for m in _TOKEN.finditer(text) if own.is_random(m[0])]
                more = apart_from(base, more)
                written = [",".join(f"{KINDS[k]}:{start}:{end}" for start, k, end in spans)
                           for spans in (base, sorted(base + more))]
                out[id_column].append(doc)
                for k, kind in enumerate(KINDS):
                    out[f"n_{kind}"].append(sum(s[1] == k for s in base + more))
                out["base_sha256"].append(hashlib.sha256(written[0].encode()).hexdigest())
                out["spans"].append(written[1])
            return out
        return work

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, {', '.join(f'n_{k} bigint' for k in KINDS)}, base_sha256 string, spans string"
    return map_texts(docs, schema, setup, id_column, text_column)
