"""Operators that turn a corpus of documents into training data for language models.

A document table has an integer `doc_id` and a `text` column; some operators also read `lang` or `source`.
Every operator processes the full text, treats null text as empty, and accepts an empty table. Other
columns are never read, regardless of their names. Whitening and vector quantisation take a numeric array column.
Nothing else in the library depends on this package.
"""
