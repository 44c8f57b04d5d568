"""Column expressions shared by the models, ingest and reports."""

from encore.functions.columns import (
    NULL_KEY_TOKEN,
    calendar_parts,
    clean_name,
    date_key,
    double_text,
    epoch_millis_to_timestamp,
    surrogate_key,
    time_parts,
)
from encore.functions.text_repair import repair_string, repair_text, repair_text_column

__all__ = [
    "NULL_KEY_TOKEN", "calendar_parts", "clean_name", "date_key", "double_text",
    "epoch_millis_to_timestamp", "surrogate_key", "time_parts", "repair_text",
    "repair_text_column", "repair_string",
]
