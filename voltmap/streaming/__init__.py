"""Incremental versions of the air-quality and registry summaries (Structured Streaming)."""
