"""postpulse: Spark DataFrame operators for short social posts about one asset.

The library labels posts with a language and a lexicon sentiment, removes
reposts and re-crawled copies, builds daily sentiment series, compares the
engagement of positive and negative posts, and relates daily sentiment change
to the asset's price return. Every operator is a lazy DataFrame-in,
DataFrame-out function built from Spark SQL expressions.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
