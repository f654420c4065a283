"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing.

A *document* is a row with an integer ``doc_id`` and a ``text``. Every operator processes texts
without truncation and returns no rows for empty input. Operators that return documents preserve
all other columns, but overwrite any with the same name as an output column. Nothing else in the
library depends on this package.
"""
