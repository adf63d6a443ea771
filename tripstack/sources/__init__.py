"""Sources: batch scans of raw files and catalog tables, manifest expansion, CSV drops, inventory."""

from tripstack.sources.files import scan_csv, scan_parquet, scan_table, table_path

__all__ = ["scan_csv", "scan_parquet", "scan_table", "table_path"]
