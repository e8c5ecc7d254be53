"""Churn and retention analytics for daily per-account game activity, on Spark.

The package turns a game's warehouse tables (daily account activity, account
snapshots with trailing counters, raw text exports and exported labelled
samples) into cohorts, window features and future-activity labels, fits and
applies logistic-regression, nearest-neighbour and k-means classifiers, and
reports confusion matrices, recall, precision and AUC.

Every operator is a plain ``DataFrame -> DataFrame`` function with keyword
parameters; the ``plans`` modules bind them to the stored tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
