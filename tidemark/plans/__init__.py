"""Named jobs: each reads the tables under a root folder and returns its result.

Every function takes ``(spark, root)`` where ``root`` holds one Parquet
folder per table (``<root>/bike_events.parquet`` and so on).  Jobs that
write (snapshots, manifests, quarantine) do so under the session's shared
work folder and return what they wrote.
"""
