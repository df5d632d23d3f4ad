"""Structured Streaming jobs over incoming rating files.

A source folder receives one Parquet file per delivered feed file, holding its
lines as (file, line_no, line, received_at). Every job checkpoints its progress
(and state) under its output folder, so a stopped job resumes where it left
off without losing or repeating a line.
"""
