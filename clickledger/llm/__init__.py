"""Operators that prepare text, embeddings and conversations as training data.

Document operators read the `doc_id` and `text` columns and return narrow DataFrames that include
`doc_id`. They select their input columns first to avoid column name collisions.
"""
