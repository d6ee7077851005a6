"""Reading the staging import and the stored catalog, and writing the catalog safely."""

from herbarium.sources.tables import read_catalog_tables, read_staging, read_table, table_path

__all__ = ["read_catalog_tables", "read_staging", "read_table", "table_path"]
