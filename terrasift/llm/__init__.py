"""Preparing text corpora for language-model training: filtering, deduplication, mixing, tokenising.

Each module holds one operator with a general DataFrame interface, and the job of
(spark, root) that applies it to the whole `documents` table under `root`.
"""
