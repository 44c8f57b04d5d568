"""Reference SQL for the warehouse models and reports, runnable on DuckDB.

Each query's SQL lives in its own ``.sql`` file beside this module and reads
the tables by name; :func:`reference_sql` prefixes the models it depends on
as common table expressions.  Statements that read the user, song, artist or
location dimension expect these tables beside the raw ones.  Tests compare the DataFrame plans with these statements.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_MODELS = ["dim_datetime", "fact_streams", "wide_streams"]
_NEEDS = {
    "fact_streams": _MODELS[:1],
    "wide_streams": _MODELS[:2],
    "unmatched_fact_keys": _MODELS[:2],
}
for _panel in ("metric_series_latest", "consumer_lag_by_topic", "consumer_lag_by_partition",
               "running_jobs", "ingest_rate_total", "ingest_rate_by_source",
               "records_total_by_source", "ingest_rate_by_worker", "records_total_by_worker",
               "cpu_load_by_process", "memory_by_process", "memory_breakdown"):
    _NEEDS[_panel] = ["series_latest"]
for _timing in ("ingest_latency", "late_arrivals_by_hour"):
    _NEEDS[_timing] = ["latencies"]
for _report in ("top_artists", "plays_per_hour", "plays_by_state", "tier_breakdown",
                "active_users_over_time"):
    _NEEDS[_report] = _MODELS


def sql_file(name: str) -> str:
    for folder in (_HERE, _HERE.parent / "sources"):
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(f"no reference SQL named {name}")


def reference_sql(name: str) -> str:
    """The full statement for ``name`` over the raw tables."""
    needs = _NEEDS.get(name, [])
    ctes = [f"{m} AS (\n{sql_file(m)}\n)" for m in needs if m != name]
    body = sql_file(name)
    return ("WITH " + ",\n".join(ctes) + "\n" + body) if ctes else body
