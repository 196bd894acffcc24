"""tagflow: batch and streaming analytics of social-media posts on Spark.

The library answers three families of questions about a post corpus:

* hashtags: which tags are popular, which popular tags appear together, and
  how the resulting co-occurrence graph is shaped;
* accounts: how many posts each account wrote and how its follower count
  moved between its first and last post;
* trends: how many distinct accounts mention a term per day, smoothed by a
  rolling mean over the days present.

Every operator is a function from DataFrames (or Columns) to DataFrames built
from Spark built-ins, so Catalyst plans, prunes and partitions the work.
``tagflow.plans`` holds ready-made jobs that read the standard tables from a
folder; ``tagflow.streaming`` keeps the same results current as records
arrive.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session", "schemas"]
