"""Gazetteer archives; all archives and places are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from matchlens.sources.gazetteer import MEMBER, fault, gazetteer_load


def zipped(text: str, member: str = MEMBER) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(member, text)
    return out.getvalue()


def line(geonameid="7", name=' "Évora" ', population="12", date="2024-02-30"):
    return "\t".join([geonameid, name, "Evora", "", "38.5", "x", "P", "PPL", "NA", *[""] * 5, population, "", "-3", "UTC", date])


def test_newest_usable_archive_of_each_region(spark):
    day = [dt.datetime(2026, 1, d) for d in range(1, 5)]
    good = zipped("\n".join([line(), "too\tshort", line(geonameid="7.5"), line(date="2024-02-29", population="1e3")]) + "\n")
    rows = [(1, "a.zip", day[0], zipped(line("1"))), (2, "a.zip", day[1], good), (3, "a.zip", day[2], good[:-30]),
            (4, "a.zip", day[3], zipped("x", "other.txt")), (5, "b.zip", day[0], None), (6, "A.zip", day[0], zipped("")),
            (7, "c.zip", day[0], zipped(line("1"))), (8, "c.zip", day[0], zipped(line("2")))]
    load = gazetteer_load(spark.createDataFrame(rows, "archive_id bigint, archive_name string, fetched_at timestamp_ntz, content binary"))
    places = {(r.archive_id, r.line_no): r for r in load.places.collect()}
    assert set(places) == {(2, 1), (2, 4), (8, 1)}
    first, last = places[2, 1], places[2, 4]
    assert (first.name, first.country_code, first.alternatenames, first.latitude, first.longitude) == (' "Évora" ', "NA", None, 38.5, None)
    assert (first.population, first.elevation, first.dem, first.modification_date) == (12, None, -3, None)
    assert (last.population, last.modification_date) == (None, dt.date(2024, 2, 29))
    assert {r.archive_id for r in load.bad_archives.collect()} == {3, 4, 5}
    assert {(r.archive_id, r.line_no) for r in load.bad_lines.collect()} == {(2, 2), (2, 3)}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "archive_id bigint, archive_name string, fetched_at timestamp_ntz, content binary")
    assert not gazetteer_load(empty).places.count()


def test_landed_archives_load(spark, data_dir):
    from matchlens.plans import jobs
    places = jobs.run_gazetteer_load(spark, str(data_dir / "sf0.001"))
    assert places.count() == places.select("archive_id", "line_no").distinct().count() > 0
    assert places.groupBy("archive_name").agg({"archive_id": "min"}).count() == places.select("archive_id").distinct().count()


def test_damaged_lzma_member_is_a_fault():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_LZMA) as archive:
        archive.writestr(MEMBER, "made up for the test " * 500)
    content = bytearray(file.getvalue())
    content[60:120] = bytes(60)
    assert fault(file.getvalue()) is None
    assert fault(bytes(content))
