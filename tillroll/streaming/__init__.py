"""Structured Streaming jobs that update tables as files, order lines and change events arrive."""
