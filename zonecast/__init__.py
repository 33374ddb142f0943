"""zonecast: located, timestamped incident analytics on Spark.

The package assigns incidents to census zones with a distributed
point-in-polygon join, derives local-time calendar fields, counts incidents by
zone, hour and month, explains those counts with MLlib random forests,
forecasts a seasonal monthly profile and publishes the results as fully
refreshed tables.  Every operator takes and returns Spark DataFrames.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
