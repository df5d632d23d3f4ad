"""Runnable jobs. Each takes a session and the folder of stored tables.

The folder holds one Parquet dataset per table: ``movie_catalog``,
``rating_log`` and ``tag_log`` as the last load left them, and the raw feeds
``movie_feed``, ``rating_feed`` and ``tag_feed`` (one row per incoming line).
Jobs that write take their output location from the session's shared
checkpoint folder (see :mod:`reelrank.sources.workspace`).
"""
