"""Structured Streaming: snapshot queries, the three-way pipeline, upserts."""
