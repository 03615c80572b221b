"""Restartable Structured Streaming queries that process all available data, then stop.

Events can arrive weeks late and must still be counted, so no stream here uses an event-time
watermark. Without one, Spark's state store could never evict anything. State is kept in
partitioned tables instead, where old partitions are only processed when late data affects them.
"""
