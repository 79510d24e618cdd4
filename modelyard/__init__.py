"""Feature building, classifier training, scoring and run tracking on Apache Spark."""

__version__ = "0.1.0"
