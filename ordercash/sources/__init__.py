"""Input tables: declared schemas, loading, ingest and sinks."""

from ordercash.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
