"""Prepare text corpora for training: filter, deduplicate, mix, tokenize, shard and search.

Text operators take a DataFrame with a `text` column (most also need `doc_id`) and return every
input row with result columns added. Other columns pass through unchanged, unless a result column
of the same name overwrites them. Nothing else in the library depends on this package.
"""
