"""tablier: restaurant operations data on Spark.

Turns point-of-sale lines, stock postings, payroll sheets and landed report
responses into daily revenue, discount, hourly-load, CRM, delivery, stock,
batch-balance and reconciliation tables, and keeps those tables current with
keyed upserts, range refreshes, chunked backfills and streams.

Every job is a function from DataFrames to a DataFrame; reading and writing
happen at the edges (``tablier.sources`` and ``tablier.sinks``).
"""

__version__ = "0.1.0"
