"""Structured Streaming jobs over landed delivery reports: validation, daily figures, quality score and delay alerts."""
