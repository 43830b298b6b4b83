"""Job parameters and the two behaviour presets.

``classic`` computes the established feature rules value for value, including
their order-dependent single-row picks, the inner join on the loser's seed and
the missing ``Team1_PF`` on loser views.  ``corrected`` keeps every game,
averages instead of picking single rows and scales prediction rows with the
training bounds.  Both presets attach matchup seeds by
(season, team), return P(Team1 wins) and yield NULL for a zero denominator.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Options:
    # Season being predicted; scoring mode when equal to ``competition_year``.
    competition_year: int = 2018
    predict_year: int = 2018
    # Earliest season of history that feeds any feature.
    first_year: int = 2003
    # Training covers target seasons predict_year - 1 - train_offset .. predict_year - 1.
    train_offset: int = 10
    # Seed given to an unseeded regular-season team.
    default_seed: int = 8
    # Head-to-head value for pairs that never met.
    prior: float = 0.5
    # A ranking system is "full" when its largest rank ever equals this.
    full_rank: int = 351
    # Box-score metrics profiled per team.
    metrics: tuple[str, ...] = ("Pts", "PIE")
    # Min-max scaling guard against a zero range.
    eps: float = 1e-14
    # Cross-validation folds and the penalty grid (log-spaced C values).
    folds: int = 5
    c_grid_size: int = 10
    c_min_exp: float = -4.0
    c_max_exp: float = 4.0
    # "classic" or "corrected".
    preset: str = "classic"
    # Solver settings for MLlib's L-BFGS.
    max_iter: int = 100
    tol: float = 1e-9
    parallelism: int = 8
    extra: dict = field(default_factory=dict)

    @property
    def corrected(self) -> bool:
        return self.preset == "corrected"

    @property
    def is_validation(self) -> bool:
        return self.predict_year != self.competition_year

    @property
    def train_seasons(self) -> tuple[int, int]:
        last = self.predict_year - 1
        return last - self.train_offset, last

    def c_values(self) -> list[float]:
        n = self.c_grid_size
        if n == 1:
            return [10.0 ** self.c_min_exp]
        step = (self.c_max_exp - self.c_min_exp) / (n - 1)
        return [10.0 ** (self.c_min_exp + i * step) for i in range(n)]

    def with_(self, **kw) -> "Options":
        return replace(self, **kw)


CLASSIC = Options()
CORRECTED = Options(preset="corrected")
