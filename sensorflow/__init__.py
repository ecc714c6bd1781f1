"""sensorflow: sensor-telemetry pipelines on Spark DataFrames.

Readings flow from a message topic into an operational table, are captured
as change events, landed raw, refined into bronze, silver and gold layers,
checked, served to a dashboard and exported as time-series records.  Every
stage is a DataFrame -> DataFrame function so that batch jobs, streams and
tests share one Catalyst plan per stage.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
