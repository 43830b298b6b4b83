"""Table-generic DataFrame operators; column names are arguments."""

from bracketeer.operators.asof import asof_join
from bracketeer.operators.folds import positional_index, stratified_folds
from bracketeer.operators.groups import (
    fill_with_group_mean,
    first_by_order,
    keep_groups,
    latest_version,
)

__all__ = [
    "latest_version", "first_by_order", "keep_groups", "fill_with_group_mean",
     "positional_index", "stratified_folds",
    "asof_join",
]
