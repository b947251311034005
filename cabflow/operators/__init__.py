"""Reusable DataFrame operators: joins, sinks, checks, ranking and sketches."""
