"""Column expressions: everything here stays inside whole-stage codegen."""

from bracketeer.functions.codes import (
    clean_venue,
    matchup_id_parts,
    seed_number,
    seed_parts,
)
from bracketeer.functions.metrics import METRICS, add_box_score_metrics, metric_columns

__all__ = [
    "seed_parts", "seed_number", "matchup_id_parts", "clean_venue",
    "METRICS", "add_box_score_metrics", "metric_columns",
]
