"""Order-log and web-log analytics for an online shop, as Spark batch and streaming jobs."""

__version__ = "0.2.0"
