"""giftlens: donor analytics on Spark.

Builds model-ready donation features from a gift ledger, summarises each
donor's giving in a profile, fills in missing demographics with distributed
classifiers, and keeps the resulting tables current from batches and streams.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
