"""Query plans: warehouse models, incremental refresh, reports and metric panels."""
