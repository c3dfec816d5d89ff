"""tidemark: keyed event streams turned into queryable Type-2 history on Spark.

The package loads bike-status events (or any keyed, timestamped events) from
landed JSON files, object-store notifications or a keyed record stream, and
merges them into a slowly changing dimension that answers "what state was
every key in at instant T".  Every operator is a DataFrame-in, DataFrame-out
function built on Spark's public DataFrame and Structured Streaming APIs.
"""

from tidemark.spec import HistorySpec, SENTINEL_TEXT, sentinel

__all__ = ["HistorySpec", "SENTINEL_TEXT", "sentinel"]
