"""brisa: daily electricity-generation and weather analytics on Apache Spark.

The library turns a raw lake of daily balance files and weather-station
records into typed facts and dimensions, keeps them current with idempotent
upserts over a lookback window, and builds a daily mart that sets renewable
output beside wind, sunshine and temperature, with data-quality checks.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst can prune, push down and plan it.
"""

__all__ = ["api"]
