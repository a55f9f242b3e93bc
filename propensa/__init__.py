"""Conversion-propensity pipeline on Spark.

Builds per-user features from nested web-analytics sessions, trains and
stores a random forest, keeps each user's latest score, answers score
lookups and measures stored scores against later outcomes.  Every step is a
DataFrame or MLlib job; see the README for the module map.
"""

__all__ = ["config"]
