"""Language identification by compression.

Each language has a raw-content zstandard dictionary made of sample texts.  A
text is compressed with every dictionary; the language whose dictionary gives
the smallest result is its language.  Texts are reduced to lower-case letters
and single spaces first and compressed in short blocks, so that the whole of a
long text is measured against the dictionary and not against itself.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.corpus import filter_texts, map_texts, sampled

UNDETERMINED = "und"
BLOCK_BYTES = 2048
LEVEL = 6
_NOT_LETTERS = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    """Sample text per language, by language name."""

    dictionaries: dict[str, bytes]


def plain(text: str) -> bytes:
    """Lower-case letters with single spaces between words, in UTF-8."""
    return _NOT_LETTERS.sub(" ", text.lower()).strip().encode()


def train(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
          dictionary_bytes: int = 32_768, sample_rows: int = 400, sample_chars: int = 4_000) -> LanguageModel:
    """Build one dictionary per language from labelled documents.

    The sample is bounded: the first `sample_chars` characters of about
    `sample_rows` documents per language, chosen by a hash of the id.  Rows without a
    text or a language are ignored; without any labelled row the model knows no
    language.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.substring(text_column, 1, sample_chars).alias("text"),
                       F.col(lang_column).alias("lang")).where("lang is not null and text <> ''")
    dictionaries = {}
    for lang, count in sorted((r.lang, r["count"]) for r in rows.groupBy("lang").count().collect()):
        sample = sampled(rows.where(F.col("lang") == lang), "id", sample_rows, count).select("id", "text")
        texts = dict.fromkeys(plain(r.text) for r in sorted(sample.collect(), key=lambda r: (str(hash(r.id)), r.text)))
        if content := b" ".join(texts)[:dictionary_bytes]:
            dictionaries[lang] = content
    return LanguageModel(dictionaries)


class Classifier:
    """Compressed sizes of a text under every dictionary of a model."""

    def __init__(self, model: LanguageModel):
        self.by_lang = {}
        for lang, content in model.dictionaries.items():
            settings = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, source_size=BLOCK_BYTES, dict_size=len(content), min_match=3,
                write_content_size=False, write_checksum=False, write_dict_id=False)
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(compression_params=settings)
            self.by_lang[lang] = zstandard.ZstdCompressor(compression_params=settings, dict_data=data).compress

    def __call__(self, text: str | None) -> tuple[str, float, float]:
        """Language, confidence from 0 to 1, and margin to the runner-up as a share of the smallest size."""
        if not self.by_lang or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        content = plain(text)
        blocks = [content[i:i + BLOCK_BYTES] for i in range(0, len(content), BLOCK_BYTES)]
        sizes = sorted((sum(len(compress(b)) for b in blocks), lang) for lang, compress in self.by_lang.items())
        best, lang = sizes[0]
        confidence = 1.0 / sum(2.0 ** max(best - size, -60) for size, _ in sizes)
        margin = (sizes[1][0] - best) / best if len(sizes) > 1 else 1.0
        return lang, confidence, margin


def identify(docs: DataFrame, model: LanguageModel, min_margin: float = 0.001,
             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, `lang_pred`, `score` (0 to 1), `margin`, `accepted`.

    `accepted` is false where the two smallest sizes differ by less than
    `min_margin` of the smallest.  A null text or one without a letter is `und`
    with score 0 and is not accepted.  Repeated rows give repeated results.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def setup():
        classify = Classifier(broadcast.value)

        def work(ids, texts):
            found = [classify(text) for text in texts]
            return {id_column: ids, "lang_pred": [f[0] for f in found], "score": [f[1] for f in found],
                    "margin": [f[2] for f in found], "accepted": [f[2] >= min_margin for f in found]}
        return work

    kind = docs.schema[id_column].dataType.simpleString()
    return map_texts(docs, f"`{id_column}` {kind}, lang_pred string, score double, margin double, accepted boolean",
                     setup, id_column, text_column, keep_null=True)


def keep_identified(docs: DataFrame, model: LanguageModel, min_margin: float = 0.001, text_column: str = "text") -> DataFrame:
    """The documents whose language is accepted (see identify), with all their columns."""
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def setup():
        classify = Classifier(broadcast.value)
        return lambda texts: [classify(text)[2] >= min_margin for text in texts]
    return filter_texts(docs, setup, text_column)
