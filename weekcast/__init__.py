"""weekcast: weekly retail demand forecasting on Spark.

From a daily sales feed, a fiscal calendar and a product hierarchy, weekcast
builds gap-filled weekly units-per-store series at any hierarchy level, cleans
them, fits a bounded-trend model with yearly seasonality and holiday effects to
every series in parallel, scores each model on a holdout and writes a 52-week
forecast report together with the request lines it could not forecast.

Every step is a DataFrame-to-DataFrame function; the ``plans`` package wires
them into jobs that read a folder of Parquet tables.
"""

from weekcast.config import ForecastConfig

__all__ = ["ForecastConfig"]
