"""tickerlake: daily market-data analytics on Spark.

Loads landed vendor bars into stored tables without duplicating them on a
rerun, audits the stored bars against quality rules and key contracts,
cleans them, joins them to instrument metadata and computes moving
averages, daily returns, rolling volatility and per-ticker summaries to
exactly four decimal places. Every operator is a DataFrame function, so a
job is a composition that Catalyst plans as a whole.
"""

__version__ = "0.1.0"
