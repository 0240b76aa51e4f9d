"""Spark-native football shot and expected-goals (xG) analytics.

Raw provider feeds are flattened, profiled and cleaned, merged into a
validated Parquet warehouse, and analysed in five layers: team, player,
match, shot situation and rolling form. Every step is a DataFrame function.
"""

__version__ = "0.1.0"
