"""The warehouse's Structured Streaming jobs.

Trips arrive months late and some have dates that are off by decades, but none may be dropped, so no job uses a
watermark. The state store is not used either: state is kept in Parquet tables partitioned by day, and each micro-batch
reads and writes only the affected partitions.

Each ``start_...`` function takes a stream and an output path and returns the running query. By default the query
processes the available data and stops; restarted on the same path, it resumes from its checkpoint. Given a trigger
interval ``every``, such as ``"5 minutes"``, it runs indefinitely, as does the corresponding entry point.
"""
