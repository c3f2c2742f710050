"""Structured Streaming versions of the batch loads. Late data is always accepted, so there are no watermarks."""
