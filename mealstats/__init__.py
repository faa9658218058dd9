"""mealstats: restaurant loyalty and delivery analytics on Spark DataFrames."""

__version__ = "0.1.0"
