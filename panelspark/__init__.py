"""panelspark: panel-ratings analytics on Apache Spark.

Several raters score the same items (books), a meeting log says which items a
club discussed and when, and a sparse manual sheet fills gaps.  The package
ingests and repairs the raw exports, matches items to meetings, merges the
sheet and answers ranking, rater, correlation, trend and text questions for
every club and item at once, as Spark DataFrame plans.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
