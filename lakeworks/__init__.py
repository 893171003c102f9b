"""lakeworks: bronze/silver/gold cleaning and analysis of city weather and road traffic on Spark.

Everything is expressed with native Spark DataFrame operations so that Catalyst can prune,
push down and plan the work; see the README for the layout of the package.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
