"""Suggestions for unresolved spellings against brute force; all names are made up for the test."""

from __future__ import annotations

import unicodedata

from matchlens.operators import alias_search

TEAMS = ["Norland", "norlánd", "São Tomé", "Ab", "Aa", "Ilar"]
SPELLINGS = ["NORLAND", " Nor  land ", "Sao Tomé", "", " ", "a", "Ilår NT", "ilar\tx", "İlar", "Ab", "Zzz"]


def _folded(text):
    marks = ("Mn", "Mc", "Me")
    plain = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) not in marks).lower()
    return " ".join(plain.split())


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_suggestions_equal_brute_force(spark):
    results = spark.createDataFrame(
        [(i % 40, 1, s, "Ab") for i, s in enumerate(SPELLINGS * 9)] + [(99, 1, "Zzz", "Zzz"), (99, 1, "Zzz", "Zzz"), (1, 2, "no", "roster")],
        "match_id bigint, pool_id bigint, home_team string, away_team string")
    slots = ["TBD", "1A", "3A/B/C", None, "W73"]
    feed = spark.createDataFrame([(n, 1, s, "W73") for n, s in enumerate(slots)], "match_no int, pool_id bigint, team1 string, team2 string")
    mapping = spark.createDataFrame([(1, "history", s, s.strip()) for s in SPELLINGS] + [(1, "feed", s, s) for s in slots if s]
                                    + [(2, "history", "no", "no")], "pool_id bigint, source string, team_name string, canonical_name string")
    dim = spark.createDataFrame([(1, t) for t in TEAMS], "pool_id bigint, country_name string")
    got = {(r.source, r.spelling): tuple(r)[3:] for r in alias_search.alias_suggestions(mapping, dim, results, feed).collect()}
    expected = {}
    for source, spelling in [("history", s) for s in SPELLINGS if s.strip() not in TEAMS] + [("feed", "W73")]:
        distance, team = min((_distance(_folded(spelling), _folded(t)), t) for t in TEAMS)
        longer = max(len(_folded(spelling)), len(_folded(team)))
        ids = {i % 40 for i, s in enumerate(SPELLINGS * 9) if s == spelling} | ({99} if spelling == "Zzz" else set())
        expected[source, spelling] = (team, distance, 1 - distance / longer if longer else 1.0, 5 if source == "feed" else len(ids))
    assert got == expected
