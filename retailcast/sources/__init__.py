"""Data I/O: input schemas, CSV exports, job outputs and tables with upsert support."""
