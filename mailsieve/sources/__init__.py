"""Data sources and sinks: tables, raw files, streams and saved models."""
