"""Landed JSON files read back as feed rows."""

from __future__ import annotations

import json
import os

from fixturecast.plans import stages


def _land(folder: str, name: str, body: dict) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        json.dump(body, f, indent=2)


def test_loading_reports_every_expected_file(spark, scratch):
    # Made-up landed files: missing, empty and null arrays, an unknown field, and an element delivered twice.
    match = {"id": 7, "homeTeam": {"id": 1}, "awayTeam": {"id": 2}, "odds": [1, 2]}
    files = f"{scratch}/files"
    os.makedirs(files)
    _land(files, "matches_BRA_2026.json", {"matches": [match, match, {"id": None}], "count": 3})
    _land(files, "matches_BRA_2025.json", {"matches": []})
    _land(files, "matches_BRA_2024.json", {"matches": None})
    _land(files, "matches_BRA_2023.json", {"message": "none"})
    _land(files, "teams_BRA_2026.json", {"teams": [{"id": 1, "name": "Um"}]})
    _land(files, "teams_BRA_2025.json", {"teams": [{"id": 1, "name": "One"}, {"id": 2, "name": "Dois"}, {"id": "x"}]})
    competitions = spark.createDataFrame([("BRA", 2026, 38), ("CUP", 2026, 6)], "code string, current_season long, rounds long")
    report = stages.load_landed(spark, files, competitions, f"{scratch}/store").collect()
    found = {(r.kind, r.season): (r.found, r.elements, r.rows_loaded) for r in report if r.competition == "BRA"}
    assert found == {
        ("matches", 2026): (True, 3, 3), ("matches", 2025): (True, 0, 0), ("matches", 2024): (True, 0, 0), ("matches", 2023): (True, 0, 0),
        ("teams", 2026): (True, 1, 1), ("teams", 2025): (True, 3, 1), ("teams", 2024): (False, 0, 0), ("teams", 2023): (False, 0, 0),
    }
    others = [r for r in report if r.competition == "CUP"]
    assert len(others) == 8 and not any(r.found or r.elements or r.rows_loaded for r in others)
    assert {r.source_file for r in others} >= {"matches_CUP_2023.json", "teams_CUP_2026.json"}

    # The later stages run on the loaded tables.
    for name, rows in (("competitions", competitions), ("team_overrides", spark.createDataFrame([], "team_id long, competition string, team_short_name string, team_abbr string"))):
        rows.write.parquet(f"{scratch}/in/{name}.parquet")
    table = stages.curated(spark, f"{scratch}/in", f"{scratch}/store").collect()
    assert {(r.team_id, r.fixtures) for r in table} == {(1, 2), (2, 2), (None, 2)}
