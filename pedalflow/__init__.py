"""Spark-native analytics for city bike-share demand data.

The package turns raw rental, station, facility, road, population and rain
feeds into hourly and daily facts, spatial features and dashboard datasets.
Every job is a DataFrame-to-DataFrame function on built-in Spark SQL, so the
same code runs on a laptop and on a large cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
