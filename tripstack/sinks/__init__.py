"""Sinks: catalog tables, the relational datamart, CSV export and raw-object landing."""
