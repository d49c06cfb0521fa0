"""Operators that turn a text corpus into training data for language models.

Text operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Vector operators
take one with ``vec_id`` and ``embedding`` columns. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* null ids are treated like any other id, and each duplicate row gets its own result;
* empty input produces an empty result with the usual schema;
* extra columns are ignored, regardless of name. Operators that filter or rewrite documents pass
  them through unchanged, and reporting operators drop them.

Work is partitioned by id and content, so rows sharing a text, source or vector do not cause skew.
Only rows that also share an id have to be processed by the same task.
"""
