"""Building heat-loss and renovation analytics on Spark DataFrames.

The package turns a building register and three landed JSON feeds (hourly
weather, day-ahead electricity prices, national grid load) into daily heat-loss
tables, renovation rankings, model-validation statistics and data-quality
reports.  Every operator is a plain function over DataFrames, so Catalyst sees
one declarative plan per job.
"""

from heatledger.config import HeatConfig, DEFAULT_CONFIG

__all__ = ["HeatConfig", "DEFAULT_CONFIG"]
