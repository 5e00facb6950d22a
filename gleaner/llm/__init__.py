"""Operators that prepare a corpus for training language models.

Each takes ``docs``, any DataFrame with an integer ``doc_id`` and a ``text`` column, and follows
these conventions:

* Every row is a document, even if its ID is null or not unique. Identical rows are duplicates.
* Null text is treated as empty. Text is never truncated.
* Reports have one row per input row and ignore all other columns, regardless of their names.
* ``drop_*`` and ``redact_*`` preserve the input columns.
* Empty input produces an empty result with the usual schema.
"""
