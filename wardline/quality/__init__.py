"""Data quality audits of source files, raw rows and published metrics."""
