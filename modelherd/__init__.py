"""Train, score and monitor many linear regression models with Spark.

Every operator takes and returns DataFrames, so a chain of them is one Catalyst
plan. Fits run as one partial-aggregated pass of moments per model plus a tiny
per-model solve; scoring, drift, registry decisions and serving are joins and
aggregations over ordinary tables; streams are Structured Streaming queries.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
