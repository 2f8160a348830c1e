"""Loading, archiving and analysis of a course platform's event log on Spark."""

__version__ = "0.1.0"
