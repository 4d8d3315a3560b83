"""feedstar: a news feed's raw captures turned into a star-schema warehouse and dashboard reports, on Spark."""

__version__ = "0.1.0"
