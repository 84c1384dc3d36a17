"""Room-occupancy analytics on Spark.

Readings from environmental sensors (temperature, humidity, light, CO2 and
humidity ratio) arrive as JSON messages on topics and as landed CSV history
files. This package decodes them against one fixed schema, profiles and cleans
them, trains and compares occupancy classifiers, scores live streams with saved
logistic models and writes the results to tables, all as DataFrame, SQL,
Structured Streaming and MLlib jobs.

Importing the package starts no Spark session and no query.
"""

__all__ = ["schema"]
