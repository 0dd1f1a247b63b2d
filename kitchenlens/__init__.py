"""kitchenlens: kitchen performance reporting for restaurant branches on Apache Spark.

Reads landed pages of the paged orders API (or the typed till table), sets
malformed orders aside, measures preparation times on the local wall clock and
writes per-branch daily reports. See the README for the jobs and how to run them.
"""

__version__ = "0.1.0"
