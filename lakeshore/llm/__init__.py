"""Operators that prepare text for training language models.

Every operator takes and returns DataFrames with the columns of ``documents``
(``doc_id, text, lang, source, n_chars``) or of its own table; further columns
are ignored or passed through.  Nothing outside this package imports it.
"""
