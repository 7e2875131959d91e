"""Analytics for question-and-answer sites on Apache Spark."""

__version__ = "0.1.0"
