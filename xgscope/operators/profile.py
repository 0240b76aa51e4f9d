"""Profiling of raw feeds and warehouse tables.

Each profile is one aggregation pass over its input. Per-column profiles are
computed as one wide ``agg`` and turned into rows with ``inline``, instead of
one job per column; value profiles unpivot the chosen columns and group.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xgscope.functions.numeric import round_float
from xgscope.functions.pydict import parse_pydict, parses


def _inline_rows(df: DataFrame, rows: list[Column]) -> DataFrame:
    return df.agg(F.array(*rows).alias("_r")).select(F.inline("_r"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: its Spark type, the table's row count (repeats included) and its NULL count.

    Blank text and NaN are values, not NULL.
    """
    total = F.count(F.lit(1))
    rows = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            total.alias("rows"),
            F.count_if(F.col(f"`{f.name}`").isNull()).alias("nulls"),
        )
        for f in df.schema.fields
    ]
    return _inline_rows(df, rows)


def _as_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """Unpivot columns to (column, value) with the value as text ('true'/'false' for booleans)."""
    return df.select(
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols
        ]))
    )


def profile_distinct_values(datasets: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Distinct values (NULL included, as written) of categorical columns, per dataset."""
    parts = [
        _as_text(df, cols).distinct().select(F.lit(name).alias("dataset"), "column", "value")
        for name, df, cols in datasets
    ]
    return reduce(DataFrame.unionByName, parts)


def profile_value_counts(datasets: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Frequency of each non-NULL value of categorical columns, per dataset."""
    parts = [
        _as_text(df, cols).filter(F.col("value").isNotNull())
        .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("dataset"), "column", "value", "rows")
        for name, df, cols in datasets
    ]
    return reduce(DataFrame.unionByName, parts)


def profile_ranges(datasets: list[tuple[str, DataFrame, str]], places: int = 4) -> DataFrame:
    """Smallest and largest value of a column per dataset, rounded like NumPy; NULL when none."""
    parts = [
        df.agg(
            round_float(F.min(col), places).alias("min_xg"), round_float(F.max(col), places).alias("max_xg")
        ).select(F.lit(name).alias("dataset"), "min_xg", "max_xg")
        for name, df, col in datasets
    ]
    return reduce(DataFrame.unionByName, parts)


def multi_team_players(raw_players: DataFrame) -> DataFrame:
    """Player rows whose team text names more than one club (contains a comma)."""
    return raw_players.filter(F.col("team_title").contains(",")).select("player_name", "team_title", "position")


def profile_dict_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keys of dict-text columns with the number of rows holding each, plus parse failures.

    The failure row of each column has a NULL key and counts NULL or
    unparseable values (0 included).
    """
    unpivoted = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in cols]))
    )
    parsed = unpivoted.select("column", parse_pydict("text").alias("m"), parses("text").alias("ok"))
    keys = (
        parsed.select("column", F.explode(F.map_keys("m")).alias("key"))
        .groupBy("column", "key").agg(F.count(F.lit(1)).alias("rows"))
    )
    failures = parsed.groupBy("column").agg(F.count_if(~F.col("ok")).alias("rows")).select(
        "column", F.lit(None).cast("string").alias("key"), "rows"
    )
    return keys.unionByName(failures)


def profile_sample(df: DataFrame, order_by: list[str], n: int = 3) -> DataFrame:
    """The first ``n`` rows under a stated order, completed by the remaining columns."""
    rest = [c for c in df.columns if c not in order_by]
    return df.orderBy(*order_by, *rest).limit(n)


def approx_column_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: exact row and NULL counts and a HyperLogLog++ distinct-value estimate.

    ``rsd`` is the estimator's relative standard deviation; 0.01 keeps the
    estimate well inside 5% of the true count. The table is unpivoted to
    (column, 64-bit hash of the value) so that each column gets one sketch of
    a few kilobytes, merged map-side, instead of one aggregate holding every
    column's sketch at once; a NULL value stays NULL.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(
            F.lit(f.name).alias("column"),
            F.when(F.col(f"`{f.name}`").isNotNull(), F.xxhash64(F.col(f"`{f.name}`"))).alias("value"),
        )
        for f in df.schema.fields
    ])))
    return long.groupBy("column").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.approx_count_distinct("value", rsd).alias("approx_distinct"),
    )


def approx_quantiles(
    df: DataFrame, keys: list[str], col: str, probabilities: tuple[float, ...] = (0.25, 0.5, 0.75),
    accuracy: int = 10000,
) -> DataFrame:
    """Exact group counts and approximate quantiles of ``col`` per group.

    ``percentile_approx`` with ``accuracy`` A keeps the rank error within
    1/A of the group size, with bounded, mergeable state per group.
    """
    q = F.percentile_approx(F.col(col).cast("double"), list(probabilities), accuracy)
    names = [f"q{int(round(p * 100))}" for p in probabilities]
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("shots"), q.alias("_q"))
    return grouped.select(*keys, "shots", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def write_side_output(df: DataFrame, folder: str, name: str) -> None:
    """Write one profiling side output as Parquet, replacing an earlier copy."""
    df.write.mode("overwrite").parquet(os.path.join(folder, name))
