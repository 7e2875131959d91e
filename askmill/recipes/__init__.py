"""Individual steps of the core reports, each runnable on its own against a folder of tables.

Use them to inspect intermediate results when debugging a report, or as starting points for new reports.
"""
