"""Sources and sinks: Parquet tables, SQL databases, the paginated feed and JSON documents."""
