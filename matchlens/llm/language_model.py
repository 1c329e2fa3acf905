"""Language-model scores from a log-frequency Bloom filter of n-gram counts.

Word and word-pair counts of the training texts are quantised on a log scale; an
n-gram of level q is put into a Bloom filter q times, as (n-gram, 1) to
(n-gram, q).  Its count is read back by probing level after level until one is
missing.  The filter is built in segments by hash, one segment in one place; a
larger corpus has more segments, not larger ones, and each entry always has its 12
bits.  Up to a bound the filter is broadcast to the workers.  A larger one stays a
table: the n-grams of every block of texts are sent to groups of segments and come back
with their counts.  Either way whole texts are scored with pair probabilities mixed
with word probabilities.  Every n-gram is looked up once: its count levels are stored
as a code, from which first the mixing weights are fitted on all counted texts and then
the scores are summed.  Words are 64-bit hashes throughout.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from matchlens.llm.corpus import ROWS_AT_ONCE, map_texts, store

SEGMENT_CHARS = 1 << 22  # training text for each segment of the filter, about
GROUP_BYTES = 32 << 20  # of neighbouring segments that are looked up in one place, about
HASHES = 4
BITS_PER_ENTRY = 12
GROWTH = 1.5  # ratio of one count level to the next
TOKENS_AT_ONCE = 2_000_000
END = np.uint64(xxhash.xxh64_intdigest(b""))  # closes every text and precedes its first word

# Least count of every level; level 0 is an n-gram that was not seen.
_LEAST = [0, 1]
while _LEAST[-1] < 1 << 50:
    _LEAST.append(max(_LEAST[-1] + 1, int(_LEAST[-1] * GROWTH)))
LEAST = np.array(_LEAST, np.int64)
MIDDLE = np.append((LEAST[:-1] + LEAST[1:] - 1) / 2, LEAST[-1]).astype(np.float64)
NEAREST = (LEAST[:-1] + LEAST[1:] + 1) // 2  # least count that is nearer to the next level
LEVEL_BITS = len(LEAST).bit_length()


def hashed_tokens(text: str) -> np.ndarray:
    """Hashes of the lower-cased words (split at ASCII white space), closed by END."""
    words = text.encode().lower().split()
    out = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return np.append(out, END)


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def pair_keys(tokens: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it, for the tokens of one text."""
    before = np.concatenate([[END], tokens[:-1]])
    return _mixed(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _positions(keys: np.ndarray, level: int, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Bit positions of (n-gram, level) inside segments of the given numbers of bits."""
    first = _mixed(keys + np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
    second = (first >> np.uint64(32)) | np.uint64(1)
    for i in range(HASHES):
        yield (first + np.uint64(i) * second) % sizes


def segment_of(keys: np.ndarray, segment_bits: int) -> np.ndarray:
    return (keys >> np.uint64(63 - segment_bits) >> np.uint64(1)).astype(np.int64)


@dataclass
class KnownLevels:
    """Quantised counts that were looked up before, by n-gram in ascending order."""

    keys: np.ndarray
    found: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        return self.found[np.searchsorted(self.keys, keys)].astype(np.int64)


@dataclass
class CountFilter:
    """Filter segments: their number as a power of two, the first byte and number of bits of each, and their bytes."""

    segment_bits: int
    starts: np.ndarray
    sizes: np.ndarray
    content: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Quantised count of every n-gram, by repeated membership probes."""
        segments = segment_of(keys, self.segment_bits)
        found = np.zeros(len(keys), np.int64)
        active = np.flatnonzero(self.sizes[segments] > 0)
        level = 1
        while len(active):
            own = segments[active]
            present = np.ones(len(active), bool)
            for position in _positions(keys[active], level, self.sizes[own]):
                byte = self.content[self.starts[own] + (position >> np.uint64(3)).astype(np.int64)]
                present &= (byte >> (position & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            active = active[present]
            found[active] = level
            level += 1
            if level == len(LEAST):
                break
        return found


def _by_segment(keys: np.ndarray, segment_bits: int, *others: np.ndarray) -> list[pa.Array]:
    """Segment numbers of ascending n-grams, the n-grams of each segment packed together, and other values likewise."""
    segments = segment_of(keys, segment_bits)
    firsts = np.flatnonzero(np.concatenate([[True], segments[1:] != segments[:-1]]))

    def packed(values: np.ndarray) -> pa.Array:
        offsets = (np.append(firsts, len(values)) * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(firsts), [None, pa.py_buffer(offsets), pa.py_buffer(values)])
    return [pa.array(segments[firsts]), *map(packed, (keys, *others))]


def _counted(segment_bits: int):
    """Local counts of words and pairs, packed per filter segment."""
    def packed(parts: list[np.ndarray], is_word: bool) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(parts), return_counts=True)
        segments, *columns = _by_segment(keys, segment_bits, counts.astype(np.uint32))
        return pa.RecordBatch.from_arrays([segments, pa.array([is_word] * len(segments)), *columns],
                                          ["segment", "is_word", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs, held = [], [], 0
        for batch in batches:
            for text in batch.column(0):
                tokens = hashed_tokens(text.as_py() or "")
                words.append(tokens)
                pairs.append(pair_keys(tokens))
                held += len(tokens)
                if held >= TOKENS_AT_ONCE:
                    yield packed(words, True)
                    yield packed(pairs, False)
                    words, pairs, held = [], [], 0
        if held:
            yield packed(words, True)
            yield packed(pairs, False)
    return run


def _merged(parts: list[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.frombuffer(b"".join(part[0] for part in parts), np.uint64)
    counts = np.frombuffer(b"".join(part[1] for part in parts), np.uint32)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order].astype(np.int64)
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[firsts], np.add.reduceat(counts, firsts) if len(keys) else counts


def _build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build each filter segment from all its local counts, which arrive next to each other."""
    schema = pa.schema([("segment", pa.int64()), ("bits", pa.int64()), ("filter", pa.binary()),
                        ("words", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])

    def build(segment: int, blocks: list[tuple]) -> pa.RecordBatch:
        words, word_counts = _merged([block[1:] for block in blocks if block[0]])
        pairs, pair_counts = _merged([block[1:] for block in blocks if not block[0]])
        keys = np.concatenate([words, pairs])
        levels = np.searchsorted(LEAST, np.concatenate([word_counts, pair_counts]), "right") - 1
        size = int(levels.sum()) * BITS_PER_ENTRY
        bits = np.zeros(-(-size // 8) * 8, np.uint8)
        for level in range(1, levels.max(initial=0) + 1):
            own = keys[levels >= level]
            for position in _positions(own, level, np.uint64(size)):
                bits[position] = 1
        return pa.RecordBatch.from_pylist([{"segment": segment, "bits": size, "filter": np.packbits(bits, bitorder="little").tobytes(),
                                            "words": words.view(np.int64), "counts": word_counts}], schema=schema)

    current, blocks = None, []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if row[0] != current and blocks:
                yield build(current, blocks)
                blocks = []
            current = row[0]
            blocks.append(row[1:])
    if blocks:
        yield build(current, blocks)


def _asked(group_bits: int):
    """The distinct n-grams of blocks of texts, packed per group of filter segments."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column(0).to_numpy()
            for block in np.unique(blocks):
                tokens = [hashed_tokens(text or "") for text in batch.filter(pa.array(blocks == block)).column(1).to_pylist()]
                groups, keys = _by_segment(np.unique(np.concatenate([*tokens, *map(pair_keys, tokens)])), group_bits)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(groups), block)), groups, keys], ["block", "group", "keys"])
    return run


def _answered(segment_bits: int):
    """Counts of packed n-grams, which come after the filter segments of their group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, segments, counts = None, [], None
        for batch in batches:
            groups = batch.column("group").to_numpy()
            firsts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]])) if len(groups) else []
            for start, end in zip(firsts, [*firsts[1:], len(groups)]):
                part = batch.slice(start, end - start)
                if groups[start] != current:
                    current, segments, counts = groups[start], [], None
                own = part.slice(0, part.column("block").null_count)
                segments += zip(*(own.column(name).to_pylist() for name in ("segment", "bits", "filter")), strict=True)
                asked = part.slice(own.num_rows)
                if not asked.num_rows:
                    continue
                if counts is None:
                    counts, segments = _joined(segments, segment_bits), []
                keys = asked.column("keys").to_pylist()
                levels = counts.levels(np.frombuffer(b"".join(keys), np.uint64)).astype(np.uint8)
                levels = np.split(levels, np.cumsum([len(k) // 8 for k in keys])[:-1])
                yield pa.RecordBatch.from_arrays([asked.column("block"), asked.column("keys"), pa.array([x.tobytes() for x in levels], pa.binary())],
                                                 ["block", "keys", "levels"])
    return run


def look_up(texts: DataFrame, segments: DataFrame, segment_bits: int) -> DataFrame:
    """Quantised counts of all n-grams of blocks of texts (`block`, `text`), from a filter that is a table.

    Neighbouring segments form groups of bounded size.  Each group is read once, and
    the n-grams that fall into it stream past it: one row for each block and group, so
    that rows stay few though blocks and segments both grow with the corpus.
    """
    size = (segments.agg(F.sum("bits")).first()[0] or 0) // 8
    group_bits = min(segment_bits, max(6, (size // GROUP_BYTES).bit_length()))
    asked = texts.select("block", "text").mapInArrow(_asked(group_bits), "block bigint, group bigint, keys binary")
    own = segments.select(F.shiftright("segment", segment_bits - group_bits).alias("group"), "segment", "bits", "filter")
    together = own.unionByName(asked, allowMissingColumns=True).repartition("group").sortWithinPartitions(
        "group", F.col("block").asc_nulls_first())
    return together.mapInArrow(_answered(segment_bits), "block bigint, keys binary, levels binary")


def _known(answers: list[tuple[bytes, bytes]]) -> KnownLevels:
    keys, first = np.unique(np.frombuffer(b"".join(a[0] for a in answers), np.uint64), return_index=True)
    return KnownLevels(keys, np.frombuffer(b"".join(a[1] for a in answers), np.uint8)[first])


@dataclass
class LanguageModel:
    """The filter, the corpus totals and exact counts of frequent words.

    `counts` is None if the filter is too large to broadcast; `segments` holds it in any case.
    """

    counts: CountFilter | KnownLevels | None
    segment_bits: int
    segments: DataFrame | None
    tokens: int
    vocabulary: int
    frequent: np.ndarray
    frequent_counts: np.ndarray

    def codes(self, texts: list[np.ndarray]) -> np.ndarray:
        """For every token, packed: level of its pair without the text's own ones, of the word before it, of the pair, of the word."""
        tokens = np.concatenate(texts)
        distinct, at = np.unique(tokens, return_inverse=True)
        levels = self.counts.levels(distinct)
        before = np.concatenate([np.concatenate([[END], text[:-1]]) for text in texts])
        pairs = [pair_keys(text) for text in texts]
        pair = self.counts.levels(np.concatenate(pairs))
        # A pair's key is mixed with its text's number, so that one sort counts the pairs of each text apart.
        numbered = np.concatenate([_mixed(keys + np.uint64(i)) for i, keys in enumerate(pairs)])
        _, same, own = np.unique(numbered, return_inverse=True, return_counts=True)
        others = np.searchsorted(NEAREST, np.maximum(LEAST[pair] - own[same], 0), "right")
        code = others
        for level in (levels[np.searchsorted(distinct, before)], pair, levels[at]):
            code = code << LEVEL_BITS | level
        return code.astype(np.uint32)

    def shares(self, before: np.ndarray, pair: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Share of a word after the one before it, and probability of the word, from count levels."""
        return np.minimum(LEAST[pair] / np.maximum(MIDDLE[before], 1), 1.0), (MIDDLE[word] + 1) / (self.tokens + self.vocabulary + 1)

    def fitted_weights(self, codes: DataFrame, rounds: int = 30) -> np.ndarray:
        """Weight of pairs by level of the first word, fitted on all tokens of counted texts by expectation maximisation.

        Each text counts as if its own pairs were new.  Tokens of equal levels are
        counted together first, so the fit itself takes a few thousand numbers.
        """
        counted = codes.mapInArrow(_code_counts, "code bigint, tokens bigint").groupBy("code").agg(F.sum("tokens").alias("tokens")).toArrow()
        code, tokens = counted["code"].to_numpy(), counted["tokens"].to_numpy()
        others, before, _, word = _levels(code)
        pair, word = self.shares(before, others, word)
        weights = np.full(len(LEAST), 0.1)
        for _ in range(rounds if len(code) else 0):
            mixed = weights[before] * pair
            share = mixed / (mixed + (1 - weights[before]) * word)
            # Two pseudo-tokens of weight 0.05 steady rare levels.
            weights = (np.bincount(before, share * tokens, len(LEAST)) + 0.1) / (np.bincount(before, tokens, len(LEAST)) + 2)
        return weights

    def log_probabilities(self, weights: np.ndarray) -> np.ndarray:
        """log10 probability of a token by the last three levels of its code."""
        _, before, pair, word = np.minimum(_levels(np.arange(1 << 3 * LEVEL_BITS)), len(LEAST) - 1)
        pair, word = self.shares(before, pair, word)
        weight = np.where(before > 0, weights[before], 0)
        return np.log10(weight * pair + (1 - weight) * word)


def _levels(code: np.ndarray) -> list[np.ndarray]:
    return [code >> i * LEVEL_BITS & (1 << LEVEL_BITS) - 1 for i in (3, 2, 1, 0)]


def _code_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of tokens of every code, without the level of the whole pair count, which the fit doesn't use."""
    kept = ~np.uint32((1 << LEVEL_BITS) - 1 << LEVEL_BITS)
    for batch in batches:
        code, tokens = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint32) & kept, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(code.astype(np.int64)), pa.array(tokens)], ["code", "tokens"])


def train(docs: DataFrame, text_column: str = "text", max_bytes: int = 256 << 20,
          max_frequent: int = 500_000) -> tuple[LanguageModel, DataFrame]:
    """Count all texts and return the model and the exact counts of the words that are not in its frequent table.

    The filter takes 1.5 bytes an entry; one of more than `max_bytes` is not
    broadcast but joined.  The frequent table holds at most `max_frequent` words.
    """
    rows = docs.select(F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    chars = rows.agg(F.coalesce(F.sum(F.length("text").cast("bigint")), F.lit(0))).first()[0]
    segment_bits = max(6, (chars // SEGMENT_CHARS).bit_length())
    blocks = rows.mapInArrow(_counted(segment_bits), "segment bigint, is_word boolean, keys binary, counts binary")
    segments = store(blocks.repartition("segment").sortWithinPartitions("segment").mapInArrow(
        _build_segments, "segment bigint, bits bigint, filter binary, words array<bigint>, counts array<bigint>"), "segments")
    words = segments.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).select(
        F.col("w.words").alias("word"), F.col("w.counts").alias("count"))
    level = F.floor(F.log2("count")).cast("int")
    by_level = {r.level: r for r in words.groupBy(level.alias("level")).agg(
        F.count("*").alias("words"), F.sum("count").alias("tokens")).collect()}
    least, room = 64, max_frequent
    while least and by_level.get(least - 1, (0, 0))[1] <= room:
        least -= 1
        room -= by_level.get(least, (0, 0))[1]
    frequent = words.where(F.col("count") >= 2.0 ** least).toArrow().sort_by("word")
    size = segments.agg(F.sum("bits")).first()[0] or 0
    model = LanguageModel(_gathered(segments, segment_bits) if size <= 8 * max_bytes else None, segment_bits, segments,
                          sum(r.tokens for r in by_level.values()), sum(r.words for r in by_level.values()),
                          frequent["word"].to_numpy(), frequent["count"].to_numpy())
    return model, words.where(F.col("count") < 2.0 ** least)


def _gathered(segments: DataFrame, segment_bits: int) -> CountFilter:
    """The whole filter in one place."""
    return _joined(segments.select("segment", "bits", "filter").toLocalIterator(), segment_bits)


def _joined(segments: Iterable[tuple[int, int, bytes]], segment_bits: int) -> CountFilter:
    """A filter of some segments; n-grams of the others count as never seen."""
    sizes, starts = np.zeros(1 << segment_bits, np.uint64), np.zeros(1 << segment_bits, np.int64)
    parts, end = [np.zeros(0, np.uint8)], 0
    for segment, bits, content in segments:
        sizes[segment], starts[segment] = bits, end
        parts.append(np.frombuffer(content, np.uint8))
        end += len(content)
    return CountFilter(segment_bits, starts, sizes, np.concatenate(parts))


def _scores(model: LanguageModel, texts: list[str | None]) -> dict:
    """Lengths and codes of texts, what frequent words add to their base scores, and their other words."""
    tokens = [hashed_tokens(text or "") for text in texts]
    lengths = np.array([len(t) for t in tokens])
    starts = np.cumsum(lengths) - lengths
    together = np.concatenate(tokens).view(np.int64)
    at = np.minimum(np.searchsorted(model.frequent, together), max(len(model.frequent) - 1, 0))
    known = model.frequent[at] == together if len(model.frequent) else np.zeros(len(together), bool)
    logs = np.where(known, np.log10((model.frequent_counts[at] if len(model.frequent) else 0) + 1.0), 0.0)
    codes = np.split(model.codes(tokens), starts[1:])
    return {"n_tokens": lengths, "n_known": np.add.reduceat(known.astype(np.int64), starts),
            "known_log": np.add.reduceat(logs, starts), "codes": [code.tobytes() for code in codes],
            "others": [part[~mask] for part, mask in zip(np.split(together, starts[1:]), np.split(known, starts[1:]), strict=True)]}


def _scored_by_block(docs: DataFrame, model: LanguageModel, own: Broadcast, schema: str, id_column: str, text_column: str) -> DataFrame:
    """Code texts in blocks, each after the counts of its n-grams, which come from the filter's table."""
    # Neighbouring rows of a partition have neighbouring numbers.
    block = F.shiftright(F.monotonically_increasing_id(), ROWS_AT_ONCE.bit_length() - 1)
    texts = store(docs.select(block.alias("block"), F.col(id_column).alias("id"), F.col(text_column).alias("text")), "texts")
    found = look_up(texts, model.segments, model.segment_bits)
    together = found.withColumn("is_text", F.lit(False)).unionByName(texts.withColumn("is_text", F.lit(True)), allowMissingColumns=True)
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, answers, informed = None, [], None
        for batch in batches:
            blocks, is_text = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            bounds = np.flatnonzero((blocks[1:] != blocks[:-1]) | (is_text[1:] != is_text[:-1])) + 1
            for start, end in zip([0, *bounds], [*bounds, len(blocks)], strict=True):
                part = batch.slice(start, end - start)
                if blocks[start] != current:
                    current, answers, informed = blocks[start], [], None
                if not is_text[start]:
                    answers += zip(part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True)
                    continue
                informed = informed or replace(own.value, counts=_known(answers))
                yield pa.RecordBatch.from_pydict({id_column: part.column(4), **_scores(informed, part.column(5).to_pylist())}, schema=arrow)

    return together.select("block", "is_text", "keys", "levels", "id", "text").repartition("block").sortWithinPartitions(
        "block", "is_text").mapInArrow(run, schema)


def _summed(logs: Broadcast):
    """Replace the codes of each text, its last column, by the sum of their log probabilities."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.uint32((1 << 3 * LEVEL_BITS) - 1)
        for batch in batches:
            sums = [logs.value[np.frombuffer(codes.as_buffer(), np.uint32) & last].sum() for codes in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.float64())], [*batch.schema.names[:-1], "score"])
    return run


def score(docs: DataFrame, model: LanguageModel, rare: DataFrame, id_column: str = "doc_id",
          text_column: str = "text", counted: Column | None = None) -> DataFrame:
    """One row per document: id, `n_tokens`, `n_known`, `train_tokens`, `base_score`, `score`.

    `score` is the model's log10 probability of the whole text; `base_score` that of
    exact word counts with add-one smoothing.  Counts of rare words come by a join
    of just those words; frequent ones are in the model.  A null or empty text has
    one token, its end.  Repeated rows give repeated results.

    How pairs and words are mixed is fitted on all rows that the model has counted.
    `counted` is a condition on the id that tells them from new ones; without it all
    are.  So score new texts together with the counted ones.
    """
    context = docs.sparkSession.sparkContext
    own = context.broadcast(replace(model, segments=None))
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, n_tokens bigint, n_known bigint, known_log double, codes binary, others array<bigint>"
    if model.counts is None:
        scored = _scored_by_block(docs, model, own, schema, id_column, text_column)
    else:
        scored = map_texts(docs, schema, lambda: lambda ids, texts: {id_column: ids, **_scores(own.value, texts)}, id_column, text_column)
    scored = store(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    weights = model.fitted_weights(scored.where(F.lit(True) if counted is None else counted).select("codes"))
    kept = scored.select("row", id_column, "n_tokens", "n_known", "known_log", "codes")
    summed = kept.mapInArrow(_summed(context.broadcast(model.log_probabilities(weights))),
                             StructType([*kept.schema.fields[:-1], StructField("score", DoubleType())]))
    found = (scored.select("row", F.explode("others").alias("word")).join(rare, "word").groupBy("row")
             .agg(F.sum(F.log10(F.col("count") + 1.0)).alias("rare_log"), F.count("*").alias("rare_known")))
    base = (F.col("known_log") + F.coalesce("rare_log", F.lit(0.0))
            - F.col("n_tokens") * F.lit(float(np.log10(model.tokens + model.vocabulary + 1))))
    return summed.join(found, "row", "left").select(
        id_column, "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), base.alias("base_score"), "score")
