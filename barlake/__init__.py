"""barlake: a Spark-native warehouse for daily price bars.

Landed vendor bars become a bronze layer (as delivered, per fetch run), a
silver layer (clean, adjusted, one bar per symbol and day, with returns) and
two gold tables (rolling indicators per day, and monthly bars).  Reports,
dashboard datasets, data-quality checks, sketches and streaming jobs are all
plain functions from DataFrames to DataFrames built from Spark's own
expressions, so Catalyst plans every step and nothing runs row by row in
Python.
"""

__version__ = "0.1.0"
