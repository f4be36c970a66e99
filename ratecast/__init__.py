"""ratecast: rating prediction and recommendation analytics on Spark.

From a table of user-business ratings and side tables about users and
businesses, ratecast builds feature tables, computes item-to-item Pearson
similarity, predicts ratings with neighbourhood collaborative filtering and
gradient-boosted trees, blends the two, and reports accuracy and data
diagnostics.  Every step is a DataFrame (or MLlib) operator, so the work is
planned by Catalyst and runs distributed.

Packages:

* ``ratecast.sources``   readers for the exports and records, and the CSV sink
* ``ratecast.functions`` column expressions (parsing, counting, clamping)
* ``ratecast.operators`` DataFrame -> DataFrame operators (CF, features, model)
* ``ratecast.plans``     named analyses and batch jobs over a data folder
* ``ratecast.streaming`` Structured Streaming jobs over the review feed
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
