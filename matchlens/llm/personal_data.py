"""Personal data in texts, found and redacted with DataFrame expressions only.

Fixed patterns with their checks find e-mail and IP addresses, card numbers and
international phone numbers.  Beside them, neighbouring groups of digits in
number-like runs are proposed, overlapping as they are.  Boosted trees judge each
proposal by its format and its surroundings.  They learn from labelled examples:
phone and card numbers as people write them without the fixed patterns' marks,
among dates, amounts, order numbers and the like.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
# Possessive quantifiers and look-behinds keep matching linear in long runs; the matches are the plain patterns' own.
PATTERNS = (
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    r"[0-9]++(?:[\x20-][0-9]++)*+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)
_NUMBER_LIKE = r"(?<![A-Za-z0-9])[+(]?[0-9]++(?:[().\x20/-]{1,3}+[0-9]++)*+"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPANS = "array<struct<start:int,kind:int,end:int,match:string>>"
MIN_DIGITS, MAX_DIGITS, MAX_GROUPS = 7, 19, 7

# Formats of the examples: # is any digit, % one that makes the card checksum right, ! one that makes it wrong.
_PHONES = ("(###) ###-####", "###-###-####", "###.###.####", "### ### ####", "(###) ### ####", "1-###-###-####", "0### ######",
           "0###/######", "0## ########", "0# ## ## ## ##", "0#.##.##.##.##", "0##-###-####", "(0##) #### ####", "### ## ## ##",
           "0049 ### #######", "001 ### ### ####", "0#### ######")
_CARDS = ("####.####.####.###%", "####/####/####/###%", "####.######.####%")
_PHONES_IF_NAMED = ("###-####", "### ####", "##########", "0#########")
_OTHERS = ("20##-1#-2#", "1#.0#.20##", "0#/1#/19##", "20##-0#-1# 1#", "19##-20##", "19## 19## 20##", "# ### ###", "#.###.###", "## ### ###",
           "##.###.###", "########", "##########", "####-#####", "###-#######-#######", "978-#-##-######-#", "####.####.####.###!",
           "##.#### ##.####", "10.##.#.####", "20##/######", "# # # # # # # #", "#-# #-# #-# #-#", "##### #####", "################",
           "### ### ### ###", "20##0#1#-####", "##-##-##-##")
_NAMED, _PHONE_WORDS = ("tel ", "phone: ", "call ", "fax ", "Mobil ", "Tel.: "), "tel|phone|call|fax|mobil|card"
_COUNTED, _COUNT_WORDS = ("order ", "invoice ", "no. ", "ref ", "ISBN ", "id "), r"order|invoice|\bn[or]\b|ref|isbn|\bid\b"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the card checksum."""
    def value(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _valid_spans(spans: Column, kind: int) -> Column:
    return F.filter(spans, lambda span: _valid(kind, span["match"]))


def _valid(kind: int, match: Column) -> Column:
    if KINDS[kind] == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if KINDS[kind] == "card":
        digits = _digits(match)
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if KINDS[kind] == "phone":
        return F.length(_digits(match)).between(10, 15)
    return F.lit(True)


def _located(text: Column, pattern: str, matches: Column, kind: int) -> Column:
    """Start and end of every match: what splitting at the matches leaves tells how far apart they are."""
    steps = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)), matches,
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(done: Column, x: Column) -> Column:
        first = done["at"] + x["gap"]
        last = first + F.length(x["match"])
        span = F.struct(first.alias("start"), F.lit(kind).alias("kind"), last.alias("end"), x["match"].alias("match"))
        return F.struct(last.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))
    return F.when(F.size(matches) > 0, F.aggregate(steps, start, step, lambda done: done["spans"])).otherwise(
        F.array().cast(_SPANS))


def _with_spans(docs: DataFrame, text: Column) -> DataFrame:
    """Add `_base`, the valid matches of the fixed patterns in order, and `_runs`, number-like runs of enough digits."""
    patterns = (*PATTERNS, _NUMBER_LIKE)
    docs = docs.withColumn("_text", F.coalesce(text, F.lit("")))
    docs = docs.withColumns({f"_m{k}": F.regexp_extract_all("_text", F.lit(p), F.lit(0)) for k, p in enumerate(patterns)})
    located = [_located(F.col("_text"), p, F.col(f"_m{k}"), k) for k, p in enumerate(patterns)]
    base = [_valid_spans(located[k], k) for k in range(len(KINDS))]
    runs = F.filter(located[-1], lambda s: F.length(_digits(s["match"])) >= MIN_DIGITS)
    return docs.withColumns({"_base": F.array_sort(F.concat(*base)), "_runs": runs}).drop(*(f"_m{k}" for k in range(len(patterns))))


def _proposals(text: Column, runs: Column) -> Column:
    """For every run, its sequences of up to MAX_GROUPS neighbouring groups that have enough digits."""
    def of_run(run: Column) -> Column:
        groups = F.regexp_extract_all(run["match"], F.lit("[^0-9]*+[0-9]++"), F.lit(0))
        before = F.lower(F.substring(text, F.greatest(run["start"] - 11, F.lit(1)), F.least(run["start"], F.lit(12))))
        return _let(F.struct(groups.alias("groups"), before.alias("before"), run["start"].alias("start")), of_groups)

    def of_groups(run: Column) -> Column:
        ends = F.aggregate(run["groups"], F.array(run["start"]), lambda done, group: F.concat(
            done, F.array(F.element_at(done, -1) + F.length(group))))
        return _let(ends, lambda ends: F.flatten(F.transform(run["groups"], lambda _, i: F.filter(F.transform(
            F.sequence(F.lit(1), F.least(F.lit(MAX_GROUPS), F.size(run["groups"]) - i)), lambda n: part(run, ends, i, n)),
            lambda p: F.length(_digits(p["match"])).between(MIN_DIGITS, MAX_DIGITS)))))

    def part(run: Column, ends: Column, i: Column, n: Column) -> Column:
        match = F.regexp_replace(F.array_join(F.slice(run["groups"], i + 1, n), ""), "^[^0-9+(]+", "")
        return F.struct(F.get(ends, i + n).alias("end"), match.alias("match"), run["before"].alias("before"),
                        F.when(i > 0, F.get(run["groups"], i)).otherwise("").alias("first"),
                        F.when(i > 0, F.get(run["groups"], i - 1)).otherwise("").alias("last"),
                        F.coalesce(F.get(run["groups"], i + n), F.lit("")).alias("next"))
    return F.transform(runs, lambda run: F.transform(of_run(run), lambda p: F.struct(
        (p["end"] - F.length(p["match"])).alias("start"), p["end"].alias("end"), _features(p).alias("features"))))


def _let(value: Column, body) -> Column:
    """An expression that uses a value several times but computes it once."""
    return F.get(F.transform(F.array(value), body), 0)


def _features(part: Column) -> Column:
    """Format of a proposal (digits, groups, signs, checksum), what joins it to its neighbours, and words before its run."""
    match, digits = part["match"], _digits(part["match"])
    groups = F.transform(F.regexp_extract_all(match, F.lit("[0-9]+"), F.lit(0)), F.length)
    flags = [match.contains("("), match.contains("."), match.contains("/"), match.contains("-"), match.contains(" "), _luhn(digits),
             match.rlike("^[(]?0"), match.rlike("^(?:19|20)[0-9]{2}(?![0-9])"), part["first"] != "", part["first"].rlike("^[^0-9 ]"),
             part["next"] != "", part["next"].rlike("^[^0-9 ]"), part["before"].rlike(_PHONE_WORDS), part["before"].rlike(_COUNT_WORDS)]
    sizes = (F.length(digits), F.size(groups), F.array_max(groups), F.array_min(groups), F.get(groups, 0), F.coalesce(F.get(groups, 1), F.lit(0)),
             F.element_at(groups, -1), F.length(_digits(part["last"])), F.length(_digits(part["next"])))
    return F.array(*(x.cast("double") for x in (*sizes, *flags)))


@dataclass(frozen=True)
class Judge:
    """Boosted trees of equal depth, and the least score of a selected proposal.

    Inner nodes are numbered from the root on, node n leading to 2n + 1 up to its
    bound and to 2n + 2 above it; `numbers` and `bounds` hold those of all trees in a
    row, and `values` all leaves.
    """

    depth: int
    numbers: tuple[int, ...]
    bounds: tuple[float, ...]
    values: tuple[float, ...]
    threshold: float

    def score(self, features: str) -> str:
        """The score as SQL over an array of features.  Lists are texts, which Spark turns into arrays once."""
        def listed(numbers: tuple, kind: str) -> str:
            return f"CAST(split('{','.join(map(str, numbers))}', ',') AS array<{kind}>)"
        inner, leaves = 2**self.depth - 1, 2**self.depth
        at = f"aggregate(sequence(1, {self.depth}), 0, (n, _) -> 2 * n + IF({features}[{listed(self.numbers, 'int')}[t * {inner} + n]] "
        at += f"<= {listed(self.bounds, 'double')}[t * {inner} + n], 1, 2))"
        return (f"aggregate(sequence(0, {len(self.values) // leaves - 1}), 0D, (total, t) -> "
                f"total + {listed(self.values, 'double')}[t * {leaves} + {at} - {inner}])")


def _tree(features: np.ndarray, slope: np.ndarray, curvature: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A regression tree of a Newton step: numbers and bounds of its inner nodes, values of its leaves, and every row's value.

    Features are small whole numbers, so each value of one may bound a split.  A node
    that no split improves sends all its rows to the lower side.
    """
    most = features.max() + 1
    numbers, bounds, leaves = np.zeros(2**depth - 1, int), np.full(2**depth - 1, 1e9), np.zeros(2**depth)
    values, parts = np.zeros(len(slope)), [np.arange(len(slope))]
    for node in range(2**(depth + 1) - 1):
        rows = parts[node]
        if node >= len(numbers):
            leaves[node - len(numbers)] = values[rows] = slope[rows].sum() / (curvature[rows].sum() + 1.0)
            continue
        best = 1e-3
        for number in range(features.shape[1]) if len(rows) else ():
            low, weight = (np.cumsum(np.bincount(features[rows, number], x[rows], most)) for x in (slope, curvature))
            gain = low**2 / (weight + 1) + (low[-1] - low)**2 / (weight[-1] - weight + 1) - low[-1]**2 / (weight[-1] + 1)
            if gain.max() > best:
                best, numbers[node], bounds[node] = gain.max(), number, gain.argmax()
        is_low = features[rows, numbers[node]] <= bounds[node]
        parts += [rows[is_low], rows[~is_low]]
    return numbers, bounds, leaves, values


def _number(form: str, draw: random.Random) -> str:
    """A number of a format."""
    text = "".join(str(draw.randrange(10)) if c == "#" else c for c in form)
    if form[-1] in "%!":
        digits = [int(c) for c in reversed(text[:-1]) if c.isdigit()]
        check = -sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10
        text = text[:-1] + str((check + draw.randrange(1, 10) * (form[-1] == "!")) % 10)
    return text


def examples(count: int, seed: int = 1) -> list[tuple[str, list[int]]]:
    """Texts with one to four numbers, and where in them personal ones start and end, as start * 1000 + end."""
    draw, out = random.Random(seed), []
    for _ in range(count):
        text, spans, kind = "seen ", [], draw.choice(("phone", "phone", "card", "named", "other", "other", "other"))
        if kind == "named" or kind == "phone" and draw.random() < 0.3:
            text += draw.choice(_NAMED)
        elif kind == "other" and draw.random() < 0.3:
            text += draw.choice(_COUNTED)
        forms = {"phone": _PHONES, "card": _CARDS, "named": _PHONES_IF_NAMED, "other": _OTHERS}[kind]
        form = draw.choice(forms)
        for _ in range(1 if kind == "named" else draw.choice((1, 1, 2, 3, 4))):
            number = _number(form, draw)
            if kind != "other":
                spans.append(len(text) * 1000 + len(text) + len(number))
            text += number + draw.choice((" ", " ", " / ", ", "))
        out.append((text + "there", spans))
    return out


def train(spark: SparkSession, count: int = 10_000, trees: int = 16, depth: int = 5, rate: float = 0.3) -> Judge:
    """Fit boosted trees on the proposals of `count` example texts, which the driver holds.

    A proposal that is exactly a personal number is a positive sample, any other
    one negative.  Half of the texts calibrate the threshold: it lies above all but
    one in a hundred negative proposals.
    """
    texts, spans = zip(*examples(count))
    table = pa.table({"half": [i % 2 for i in range(count)], "text": texts, "spans": pa.array(spans, pa.list_(pa.int64()))})
    rows = _with_spans(spark.createDataFrame(table), F.col("text"))
    found = rows.select("half", "spans", F.explode(F.flatten(_proposals(F.col("_text"), F.col("_runs")))).alias("p"))
    matched = F.array_contains("spans", (F.col("p.start") * 1000 + F.col("p.end")).cast("bigint"))
    # Few formats differ, so equal samples are counted.
    found = found.groupBy(matched.cast("double").alias("label"), "half", F.col("p.features").alias("f")).count().orderBy("f", "label", "half").toArrow()
    features = np.array(found["f"].to_pylist(), int)
    label, half, seen = (found[name].to_numpy() for name in ("label", "half", "count"))
    shapes, scores, grown = seen * (half == 0), np.zeros(len(label)), []
    # All rows go down the trees; only those of the first half shape them.
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-scores))
        *tree, values = _tree(features, shapes * (label - chance), shapes * chance * (1 - chance), depth)
        scores += rate * values
        grown.append(tree)
    numbers, bounds, leaves = (np.concatenate(part) for part in zip(*grown))
    highest = np.quantile(np.repeat(scores, seen * ((half == 1) & (label == 0))), 0.99)
    return Judge(depth, tuple(numbers.tolist()), tuple(bounds.tolist()), tuple((rate * leaves).tolist()), max(0.0, float(highest) + 1e-6))


def find(docs: DataFrame, judge: Judge | None, text_column: str = "text") -> DataFrame:
    """Add `base_spans` and `all_spans`, arrays of (start, kind, end) in order, to every row.

    Positions are code points, the end exclusive; kinds are numbers into KINDS.  All
    columns are kept.  A null text has no spans.  Selected proposals that touch a
    fixed pattern's match or a proposal of the same run with a better score are left out.
    """
    found = _with_spans(docs, F.col(text_column))
    plain = [f"transform({name}, s -> struct(s.start, s.kind, s.end))" for name in ("_base", "_more")]
    if judge is None:
        found = found.withColumn("_more", F.slice("_base", 1, 0))
    else:
        found = found.withColumn("_proposed", F.when(F.size("_runs") > 0, _proposals(F.col("_text"), F.col("_runs"))))
        found = found.withColumn("_more", F.expr(f"""
            transform(flatten(transform(coalesce(_proposed, array()), run -> aggregate(
                array_sort(filter(transform(
                    filter(run, p -> NOT exists(_base, b -> b.start < p.end AND p.start < b.end)),
                    p -> struct(-({judge.score('p.features')}) AS low, p.start, p.end, IF(p.features[0] >= 14, 2, 3) AS kind)),
                    p -> p.low < -{judge.threshold}D)),
                CAST(array() AS array<struct<low:double,start:int,end:int,kind:int>>),
                (kept, p) -> IF(exists(kept, k -> k.start < p.end AND p.start < k.end), kept, concat(kept, array(p)))))),
            p -> struct(p.start, p.kind, p.end))"""))
    return found.withColumns({"base_spans": F.expr(plain[0]), "all_spans": F.array_sort(F.concat(F.expr(plain[0]), F.expr(plain[1])))}
                             ).drop("_text", "_base", "_runs", "_proposed", "_more")


def count_of(spans: str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def written(spans: str) -> Column:
    """Spans as kind:start:end, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, judge: Judge | None, text_column: str = "text") -> DataFrame:
    """Replace every span by its kind in brackets; rows, other columns and null texts stay as they are."""
    # The row is kept apart, so that its columns may have any names.
    found = find(docs.select(F.struct(*docs.columns).alias("row"), F.col(text_column).alias("text")), judge)
    kinds = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    text = F.col("text")

    def step(done: Column, s: Column) -> Column:
        kept = F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.get(kinds, s["kind"]))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], kept).otherwise(done["text"]).alias("text"))
    clean = F.aggregate("all_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
                        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    clean = F.when(F.size("all_spans") > 0, clean).otherwise(text)
    return found.select(*((clean if name == text_column else F.col("row")[name]).alias(name) for name in docs.columns))
