"""Search-ranking analytics on Spark: preparation, features, position bias, labels, ranking and evaluation."""

__version__ = "0.1.0"
