"""Structured Streaming jobs that keep fold metrics and timing summaries up to
date while the exported logs keep arriving."""
