"""Reports maintained incrementally with Structured Streaming.

Each module has a ``start`` function, which takes input streams and an output directory and returns
the running query, and a ``result`` function, which reads that directory. Restarting with the same
directory resumes from the last checkpoint with exactly-once semantics.
"""
