"""Inputs and outputs: table readers, topic parsing and landing, lookups, JDBC."""
