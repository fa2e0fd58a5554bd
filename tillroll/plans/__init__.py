"""Distributed building blocks: ranking, quantiles, skew-resistant joins and checkpointing."""
