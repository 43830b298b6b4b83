"""bracketeer: tournament matchup analytics on Spark.

From game results, tournament seeds and published rankings, the package
cleans the raw feeds, builds a labelled two-view game history, derives
head-to-head records, team box-score profiles and consensus ranks for every
target season in one plan, fits a cross-validated logistic regression with
MLlib and scores or backtests tournament matchups.

Modules:

* ``sources``    fixed-schema readers and CSV/Parquet sinks
* ``functions``  column expressions (seed and matchup-ID parsing, venue codes,
                 box-score efficiency metrics)
* ``operators``  table-generic DataFrame operators (latest version per key,
                 first row by order, group filters, grouped imputation,
                 min-max scaling, positional index, stratified folds, as-of join)
* ``plans``      the jobs: ingest, history, features, model, reports
* ``streaming``  Structured Streaming jobs that keep tables current
"""

from bracketeer.options import Options

__all__ = ["Options"]
