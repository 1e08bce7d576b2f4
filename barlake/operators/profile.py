"""Profiles of landed columns that can be stored per run and combined over any runs.

Distinct values and medians are kept as sketches.  Merging the sketches of
several runs gives what one sketch over all their rows would, so a profile of
months of deliveries reads none of the rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake import schemas

#: Standard error of distinct counts: 1.04 / sqrt(2 ** 14), below 1%.
DISTINCT_BITS = 14
#: Medians lie within about 0.5% of all ranks from the middle.
QUANTILE_SIZE = 800

MEASURED = ("open", "high", "low", "close", "adj_close", "volume")

PROFILES = (
    "column_name string, n_rows long, n_null long, n_nan long, distinct_values binary, value_ranks binary, run_id long"
)


def _column_profile(name: str, kind: str) -> Column:
    value = F.col(name)
    nan = F.isnan(value) if kind == "double" else F.lit(False)
    number = F.when(~nan, value.cast("double")) if name in MEASURED else F.lit(None).cast("double")
    plain = value + F.lit(0.0) if kind == "double" else value  # one zero, whatever its sign
    return F.struct(
        F.lit(name).alias("column_name"), F.count("*").alias("n_rows"), F.count_if(value.isNull()).alias("n_null"),
        F.count_if(nan).alias("n_nan"),
        F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(plain)), F.lit(DISTINCT_BITS)).alias("distinct_values"),
        F.kll_sketch_agg_double(number, F.lit(QUANTILE_SIZE)).alias("value_ranks"),
    )


def run_profiles(landed: DataFrame) -> DataFrame:
    """One row per fetch run and landed column, with sketches of its values."""
    kinds = [(field.name, field.dataType.simpleString()) for field in schemas.LANDED.fields]
    rows = landed.withColumn("run", F.col("run_id")).groupBy("run").agg(F.array(*(_column_profile(*kind) for kind in kinds)).alias("columns"))
    return rows.select(F.inline("columns"), F.col("run").alias("run_id"))


def combined_profile(profiles: DataFrame, scope: str | Column) -> DataFrame:
    """What the given profiles say together, per ``scope`` and column."""
    scope = F.lit(scope) if isinstance(scope, str) else scope
    merged = profiles.groupBy(scope.alias("scope"), "column_name").agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "n_null", "n_nan")),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_values")).alias("approx_distinct"),
        F.kll_merge_agg_double("value_ranks").alias("ranks"),
    )
    median = F.when(F.kll_sketch_get_n_double("ranks") > 0, F.kll_sketch_get_quantile_double("ranks", F.lit(0.5)))
    return merged.select("scope", "column_name", "n_rows", "n_null", "n_nan", "approx_distinct", median.alias("approx_median"))
