"""Jobs: compositions of operators over stored tables and landed feeds.

``snapshot`` runs the read-only queries over a folder of Parquet tables;
``ingestion``, ``quality``, ``publish``, ``pipeline``, ``incremental`` and
``layout`` are the jobs that write. ``snapshot_sql`` states the results of
the snapshot queries as plain SQL, for checking them with another engine.
"""
