"""Approximate aggregations using fixed-size sketches. Only sketches are shuffled, never input rows."""
