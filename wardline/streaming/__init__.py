"""Streaming jobs that incrementally update tables from the bronze layer."""
