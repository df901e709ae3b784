"""Change-data decoding and Structured Streaming jobs."""
