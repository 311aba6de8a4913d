"""Keyed weekly price panels and forecasts on Spark.

The library turns raw, dirty price feeds into weekly series, aligns a covariate
feed with a target feed into a gap-free panel, derives lag and rolling
features, fits one pooled elastic-net model and publishes recursive forecasts.
Every step is a DataFrame transformation, so the same code serves five series
or fifty thousand.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
