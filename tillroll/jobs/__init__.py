"""Batch jobs that read input, persist results and are safe to rerun after an interruption."""
