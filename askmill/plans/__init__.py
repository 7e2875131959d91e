"""Batch reports. Each takes its input tables as arguments, leaves them unchanged and returns a DataFrame."""
