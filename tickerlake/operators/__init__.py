"""DataFrame -> DataFrame operators: staging, indicators, joins, summaries,
quality rules, key contracts and feed normalisation."""
