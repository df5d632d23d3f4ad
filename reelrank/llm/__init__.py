"""Preparation of text for language-model training, on Spark.

Quality, toxicity and URL filters, secret scans, near-duplicate detection of
texts and vectors, source mixing, byte-level BPE encoding and language-model
scoring. Every operator takes and returns DataFrames; :mod:`.queries` applies
each one to the tables of a data folder.
"""
