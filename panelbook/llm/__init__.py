"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text`` columns; some operators also read ``lang`` and
``source``. Every operator processes full texts of any length, accepts duplicate rows and nulls in
any column, and returns an empty result for empty input. Extra columns pass through unchanged,
unless the operator adds a column of the same name, which overwrites the input column.

Nothing else in the library depends on this package.
"""
