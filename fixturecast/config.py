"""Model parameters, validated once and frozen."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Points for a win, a draw and a loss.
WIN_POINTS, DRAW_POINTS, LOSS_POINTS = 3, 1, 0


@dataclass(frozen=True)
class ForecastParams:
    """Parameters of the points-per-game forecast.

    ``k_prior`` is the strength of the venue prior in the head-to-head
    shrinkage, ``min_hist_games`` the number of head-to-head games after which
    the head-to-head rate fully replaces the venue rate, ``w_hist``/``w_form``
    the blend used when only a venue rate is known (rescaled to sum to 1) and
    ``alpha`` the strength of the difficulty adjustment.
    """

    k_prior: float = 3.0
    min_hist_games: float = 3.0
    w_hist: float = 0.2
    w_form: float = 0.8
    alpha: float = 0.35
    history_seasons: int = 3
    form_window: int = 5
    baseline_rate: float = 1.5

    def __post_init__(self) -> None:
        for name in ("k_prior", "w_hist", "w_form", "alpha"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must be >= 0, got {getattr(self, name)}")
        if self.min_hist_games < 1:
            raise ValueError(f"min_hist_games must be >= 1, got {self.min_hist_games}")
        if self.history_seasons < 1 or self.form_window < 1:
            raise ValueError("history_seasons and form_window must be >= 1")
        total = self.w_hist + self.w_form
        if total == 0:
            raise ValueError("w_hist and w_form cannot both be 0")
        if total != 1:
            object.__setattr__(self, "w_hist", self.w_hist / total)
            object.__setattr__(self, "w_form", self.w_form / total)


# Result probabilities (home, draw, away) by the pair of predicted labels of the
# home and away side; any other pair falls back to DEFAULT_PROBABILITIES.
OUTCOME_PROBABILITIES = {
    ("w", "l"): (0.60, 0.23, 0.17),
    ("l", "w"): (0.17, 0.23, 0.60),
    ("d", "d"): (0.30, 0.40, 0.30),
}
DEFAULT_PROBABILITIES = (0.33, 0.34, 0.33)

# Fixed finishing zones: name, first position, last position (None = bottom).
DEFAULT_ZONES = (
    ("title", 1, 1),
    ("top4", 1, 4),
    ("top6", 1, 6),
    ("secondary_cup", 7, 12),
    ("relegation", 17, None),
)


@dataclass(frozen=True)
class ScenarioParams:
    """Parameters of the season simulation.

    Draws come from a hash of (seed, competition, match, scenario), so the same
    seed gives the same draws on any cluster layout. ``hash_method`` is
    ``"xxhash64"`` (fast) or ``"md5"`` (portable to other SQL engines).
    ``draws_per_task`` bounds the scenario-by-fixture draws one task generates;
    big competitions get their scenarios split over more tasks.
    """

    n_scenarios: int = 10_000
    seed: int = 42
    hash_method: str = "xxhash64"
    draws_per_task: int = 128_000_000
    zones: tuple = field(default=DEFAULT_ZONES)

    def __post_init__(self) -> None:
        if self.n_scenarios < 1:
            raise ValueError("n_scenarios must be >= 1")
        if self.hash_method not in ("xxhash64", "md5"):
            raise ValueError("hash_method must be 'xxhash64' or 'md5'")
        if self.draws_per_task < 1:
            raise ValueError("draws_per_task must be >= 1")


def as_of_or_today(as_of: dt.date | str | None) -> dt.date | None:
    """Normalise an ``as_of`` argument; None means the run date."""
    if as_of is None or isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(as_of)
