"""closecast: daily market-price ingest, forecasting and publishing on Spark.

The library turns landed quote downloads into a clean price table, fits
per-symbol forecasters over many series at once and publishes actual closes
together with forecasts.  Every step is a DataFrame transformation; only the
jobs in :mod:`closecast.plans` read or write storage.
"""

__version__ = "0.1.0"
