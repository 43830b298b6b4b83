"""The jobs: each takes DataFrames (or a folder of input tables) and returns a DataFrame."""
