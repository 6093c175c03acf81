"""fragline: player performance statistics on Spark.

Batch and streaming jobs that decode stat messages and CSV exports, clean
their numbers, derive per-record metrics, merge each player's records into a
current profile and report dashboard figures, all as Spark DataFrame plans.

Subpackages:
    functions  column expressions (rounding, number cleaning, JSON decoding)
    sources    readers for topics, CSV exports and stored tables
    operators  DataFrame -> DataFrame steps (quarantine, metrics, merge, reports)
    streaming  Structured Streaming jobs and their keyed sinks
    plans      named end-to-end jobs over a folder of tables
"""

__version__ = "0.1.0"
