"""Operators that prepare a text corpus for training a language model.

The document operators accept any DataFrame with ``doc_id`` and ``text`` columns. They return one
row per input row, preserving the input columns and adding new ones; an added column replaces an
input column of the same name. Rows with the same ID and text are treated as one document and get
the same result. IDs may be null or duplicated, null text is treated as an empty string, and empty
input produces empty output. Most operators scan their input more than once, so it should be a
materialized table that returns the same rows in the same order on every read.

Nothing else in the library depends on this package.
"""
