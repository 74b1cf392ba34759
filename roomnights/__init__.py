"""Room-night analytics on Spark: from document exports to an audited monthly occupancy mart."""

__version__ = "0.1.0"
