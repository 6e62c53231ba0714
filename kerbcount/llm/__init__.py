"""Prepare text for training language models: filter, deduplicate, mix and tokenize a corpus.

Each operator takes a DataFrame with `doc_id` and `text`. It either adds columns, overwriting any
with the same name, or returns one narrow row per input row. Ids may be null or duplicated.
Nothing else in the library depends on this package.
"""
