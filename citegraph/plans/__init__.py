"""Whole jobs: each takes the Spark session and a table folder and returns a DataFrame."""
