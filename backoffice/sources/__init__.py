"""Table schemas, conformed loading, stores and sinks."""

from backoffice.sources.tables import (
    SCHEMAS, TABLES, SchemaMismatch, Sources, conform, read_raw, read_table,
)
