"""Reusable DataFrame operators: type-2 history, point-in-time joins, dedup,
quantiles and metric-series reduction."""
