"""Final league tables of some simulated seasons, worked out with NumPy inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fixturecast.functions.draws import uniforms

UNIT_BITS = 20  # room for the wins beside the points
UNIT = 1 << UNIT_BITS
GOAL_BITS = 31  # room for the goals scored beside the goal difference
DRAWS_AT_ONCE = 1 << 16  # few enough to stay in the processor's cache
ROWS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class FinalTables:
    """The tables of scenarios ``first``, ``first + 1``, ... of one competition.

    ``totals`` are each team's points and wins in one number, ``goals`` its goal difference and
    goals scored, both by team and scenario. ``order`` is the row in ``teams`` of the team at each
    place, by scenario and place.
    """

    teams: pa.Table
    first: int
    totals: np.ndarray
    goals: np.ndarray
    order: np.ndarray

    def scenario_rows(self) -> Iterator[dict]:
        """A row for each scenario and team."""
        n, size = self.order.shape
        ids = self.teams["team_id"].to_numpy()
        step = max(1, ROWS_AT_ONCE // size)
        for start in range(0, n, step):
            order = self.order[start : start + step]
            scenarios = np.arange(start, start + len(order))
            totals, goals = (values[order, scenarios[:, None]].ravel() for values in (self.totals, self.goals))
            yield {
                "scenario": np.repeat(self.first + scenarios, size).astype(np.int32),
                "team_id": ids[order].ravel(),
                "points": totals >> UNIT_BITS,
                "wins": totals & (UNIT - 1),
                "goal_diff": goals >> GOAL_BITS,
                "goals_for": goals & ((1 << GOAL_BITS) - 1),
                "position": np.tile(np.arange(1, size + 1, dtype=np.int32), len(order)),
            }

    def place_counts(self, starts: Iterable[int] | None = None) -> Iterator[dict]:
        """Per team and range of places: scenarios, and their summed points, places and goal differences.

        ``starts`` are the first places of the ranges; without them every place counts by itself.
        """
        n, size = self.order.shape
        places = np.arange(1, size + 1)
        starts = places if starts is None else np.unique([1, *(s for s in starts if 1 < s <= size)])
        cells = (self.order * len(starts) + np.searchsorted(starts, places, side="right") - 1).ravel()
        found = None
        if size * len(starts) > 4 * cells.size:  # most teams see few of the places
            found, cells = np.unique(cells, return_inverse=True)
        counts = np.bincount(cells)
        seen = np.flatnonzero(counts)
        cell = seen if found is None else found

        def summed(values: np.ndarray) -> np.ndarray:
            return np.bincount(cells, values.ravel())[seen].astype(np.int64)

        scenarios = np.arange(n)[:, None]
        yield {
            "team_id": self.teams["team_id"].to_numpy()[cell // len(starts)],
            "position": starts[cell % len(starts)].astype(np.int32),
            "scenarios": counts[seen],
            "sum_points": summed(self.totals[self.order, scenarios] >> UNIT_BITS),
            "sum_positions": summed(np.tile(places, n)),
            "sum_goal_diffs": summed(self.goals[self.order, scenarios] >> GOAL_BITS),
        }

    def points_by_place(self) -> Iterator[dict]:
        """Per place and final points: scenarios."""
        n, size = self.order.shape
        points = self.totals[self.order, np.arange(n)[:, None]] >> UNIT_BITS
        span = int(points.max()) + 1
        found, counts = np.unique(np.arange(1, size + 1) * span + points, return_counts=True)
        yield {"position": (found // span).astype(np.int32), "points": found % span, "scenarios": counts}


def _start(teams: pa.Table, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Totals and goals before the draws, with a spare last row for teams that are not in the table."""
    totals = teams["points"].to_numpy() * UNIT + teams["wins"].to_numpy()
    goals = (teams["goal_diff"].to_numpy() << GOAL_BITS) + teams["goals_for"].to_numpy()
    return np.repeat(np.r_[totals, 0][:, None], n, axis=1), np.r_[goals, 0][:, None]


def _rows_of(teams: pa.Table, side: pa.ChunkedArray) -> np.ndarray:
    """Each team's row in ``teams``; the spare one for a team that is not there."""
    ids, wanted = teams["team_id"].to_numpy(), side.to_numpy()
    order = np.argsort(ids)
    found = order[np.minimum(np.searchsorted(ids, wanted, sorter=order), len(ids) - 1)]
    return np.where(ids[found] == wanted, found, len(ids))


def drawn_results(games: pa.Table, teams: pa.Table, scenarios: range, method: str) -> FinalTables:
    """Draws each game's result (``seed``, ``p_home``, ``p_home_or_draw``) once per scenario.

    Goals stay as they stand, so they settle ties on points and wins in all scenarios alike.
    """
    teams = teams.sort_by([("goal_diff", "descending"), ("goals_for", "descending"), ("team_id", "ascending")])
    size, numbers = len(teams), np.arange(scenarios.start, scenarios.stop)
    totals, goals = _start(teams, len(numbers))
    home, away = _rows_of(teams, games["home_team_id"]), _rows_of(teams, games["away_team_id"])
    seeds = games["seed"].to_numpy()
    p_home, p_home_or_draw = (games[c].to_numpy()[:, None] for c in ("p_home", "p_home_or_draw"))
    step = max(1, DRAWS_AT_ONCE // len(numbers))
    for at in range(0, len(games), step):
        part = slice(at, at + step)
        u = uniforms(seeds[part], numbers, method)
        won, kept = u < p_home[part], u < p_home_or_draw[part]  # by the home team; a draw is kept, not won
        for_home = won * (2 * UNIT + 1) + kept * UNIT
        for_away = (3 * UNIT + 1) - kept * (2 * UNIT + 1) - won * UNIT
        for own, other, more, less in zip(home[part], away[part], for_home, for_away):
            totals[own] += more
            totals[other] += less
    totals = totals[:size]
    # Greater totals first, then the teams' own order, in one number.
    bits = size.bit_length()
    ranked = np.ascontiguousarray((-totals << bits | np.arange(size)[:, None]).T)
    ranked.sort(axis=1)
    return FinalTables(teams, scenarios.start, totals, np.broadcast_to(goals[:size], totals.shape), ranked & ((1 << bits) - 1))


def drawn_scores(games: pa.Table, teams: pa.Table, scenarios: range, method: str) -> FinalTables:
    """Draws both teams' goals of each game once per scenario, from a seed and cumulative chances for each."""
    teams = teams.sort_by("team_id")
    size, numbers = len(teams), np.arange(scenarios.start, scenarios.stop)
    totals, goals = _start(teams, len(numbers))
    goals = np.repeat(goals, len(numbers), axis=1)
    home, away = _rows_of(teams, games["home_team_id"]), _rows_of(teams, games["away_team_id"])
    home_seeds, away_seeds = games["home_seed"].to_numpy(), games["away_seed"].to_numpy()
    home_chances, away_chances = games["home_chances"].to_numpy(), games["away_chances"].to_numpy()
    step = max(1, DRAWS_AT_ONCE // len(numbers))
    for at in range(0, len(games), step):
        draws = zip(*(uniforms(seeds[at : at + step], numbers, method) for seeds in (home_seeds, away_seeds)))
        for game, (first, second) in enumerate(draws, at):
            # As many goals as there are chances that the draw reaches.
            made = np.searchsorted(home_chances[game], first, side="right")
            let_in = np.searchsorted(away_chances[game], second, side="right")
            for team, own, other in ((home[game], made, let_in), (away[game], let_in, made)):
                totals[team] += (own > other) * (2 * UNIT + 1) + (own >= other) * UNIT
                goals[team] += (own - other << GOAL_BITS) + own
    totals, goals = totals[:size], goals[:size]
    return FinalTables(teams, scenarios.start, totals, goals, np.lexsort((-goals.T, -totals.T)))
