"""Retail purchase analytics on Spark.

From a table of invoice lines the library types and cleans the data, profiles it,
computes sales aggregates, builds recency / frequency / monetary (RFM) features,
segments customers with k-means, scores new customers against a saved model and
recommends products by item-to-item cosine similarity. Every step is a function
from DataFrames to DataFrames, so Catalyst plans the whole chain.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
