"""Structured Streaming versions of the ingest, candle, range, word and log jobs."""
