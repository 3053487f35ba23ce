"""fleetlake: fleet telemetry on Spark.

Vehicle, GPS and weather feeds arrive as keyed JSON messages on a broker.
fleetlake decodes them with Structured Streaming, lands them as Parquet,
loads raw tables, publishes cleaned staging views and joins them into the
``fact_trip`` mart, and offers table operators over the landed feeds:
tracks rebuilt from odometry, arrival detection, driving segments, weather
lookups by place and time, and feed-health reports.

Every operator is a function from DataFrames to a DataFrame, built from
Spark's own expressions, joins, aggregates and windows, so Catalyst plans
the work and it scales with the cluster.
"""

__version__ = "0.1.0"
