"""Incremental table maintenance from later exports. Every step is safe to rerun after a failure."""
