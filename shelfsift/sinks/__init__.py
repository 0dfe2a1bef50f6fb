"""Output sinks: Parquet tables, SQL databases and image folders."""
