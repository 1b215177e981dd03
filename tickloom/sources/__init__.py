"""Readers and writers: stored tables, raw trade lines, candle files and text reports."""
