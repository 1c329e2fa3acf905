"""Places from landed gazetteer ZIP archives: the newest usable dump of every region."""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEMBER = "cities15000.txt"
LINES_AT_ONCE = 10_000

# Fields of a line in order, with the type each is read as.
PLACE_FIELDS = {
    "geonameid": "bigint", "name": "string", "asciiname": "string", "alternatenames": "string",
    "latitude": "double", "longitude": "double", "feature_class": "string", "feature_code": "string",
    "country_code": "string", "cc2": "string", "admin1_code": "string", "admin2_code": "string",
    "admin3_code": "string", "admin4_code": "string", "population": "bigint", "elevation": "int", "dem": "int",
    "timezone": "string", "modification_date": "date",
}
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
READABLE = {
    "bigint": WHOLE_NUMBER,
    "int": WHOLE_NUMBER,
    "double": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


class GazetteerLoad(NamedTuple):
    places: DataFrame
    bad_archives: DataFrame
    bad_lines: DataFrame


def fault(content: bytes | None) -> str | None:
    """Why an archive can't be used; None if it is whole and holds the place file."""
    if content is None:
        return "no content"
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            damaged = archive.testzip()
            if damaged is not None:
                return f"damaged member {damaged}"
            return None if MEMBER in archive.namelist() else f"no member {MEMBER}"
    except (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, NotImplementedError, RuntimeError, ValueError, OSError) as error:
        return f"unreadable ZIP: {error}"


def _faults(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        reasons = [fault(content.as_py()) for content in batch.column("content")]
        kept = batch.select(["archive_id", "archive_name", "fetched_at"])
        yield kept.append_column("reason", pa.array(reasons, pa.string()))


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbered lines of every archive's place file, a bounded number at a time."""
    def packed(name: str, archive_id: int, first: int, lines: list[str]) -> pa.RecordBatch:
        n = len(lines)
        return pa.RecordBatch.from_pydict({
            "archive_name": pa.array([name] * n, pa.string()), "archive_id": pa.array([archive_id] * n, pa.int64()),
            "line_no": pa.array(range(first, first + n), pa.int64()), "line": pa.array(lines, pa.string())})

    for batch in batches:
        for i in range(batch.num_rows):
            name, archive_id, content = (batch.column(c)[i].as_py() for c in ("archive_name", "archive_id", "content"))
            with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open(MEMBER) as member:
                first, lines = 1, []
                for line in member:
                    lines.append(line.removesuffix(b"\n").decode(errors="replace"))
                    if len(lines) == LINES_AT_ONCE:
                        yield packed(name, archive_id, first, lines)
                        first, lines = first + len(lines), []
                yield packed(name, archive_id, first, lines)


def _read(text: Column, kind: str) -> Column:
    """A field as its type; NULL if it is empty or can't be read."""
    if kind == "string":
        return F.nullif(text, F.lit(""))
    return F.when(text.rlike(READABLE[kind]), text.try_cast(kind))


def gazetteer_load(archives: DataFrame) -> GazetteerLoad:
    """One row per well-formed line of each region's newest usable archive.

    Archives are judged where they are read, and only their names and dates are
    compared; the chosen ones are then unpacked.  Unusable archives are kept apart
    with the reason, lines without 19 fields or a whole number as id with their
    position.
    """
    head = archives.select("archive_id", "archive_name", "fetched_at").schema
    judged = archives.select("archive_id", "archive_name", "fetched_at", "content").mapInArrow(
        _faults, head.add("reason", "string"))
    newest = (judged.where("reason is null").groupBy("archive_name")
              .agg(F.max(F.struct("fetched_at", "archive_id")).alias("newest")).select("newest.archive_id"))
    lines = archives.select("archive_id", "archive_name", "content").join(newest, "archive_id", "left_semi").mapInArrow(
        _lines, "archive_name string, archive_id bigint, line_no bigint, line string")
    split = lines.withColumn("fields", F.split("line", "\t", -1))
    good = (F.size("fields") == len(PLACE_FIELDS)) & _read(F.get("fields", 0), "bigint").isNotNull()
    places = split.where(good).select("archive_name", "archive_id", "line_no", *(
        _read(F.get("fields", i), kind).alias(name) for i, (name, kind) in enumerate(PLACE_FIELDS.items())))
    return GazetteerLoad(places, judged.where("reason is not null").select("archive_id", "reason"),
                         split.where(~good).select("archive_id", "line_no", "line"))
