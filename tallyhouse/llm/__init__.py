"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with a bigint ``doc_id`` and a string ``text``. Unless documented otherwise,
all operators follow these conventions:

- The output has one row per input row, with the input columns plus the operator's output columns.
  An input column with the same name as an output column is replaced; others pass through unchanged.
- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- Duplicate rows and rows with duplicate or null ids are processed normally. Where the earlier
  document takes precedence, equal ids tie (neither row is earlier) and null ids sort last.
- An empty corpus produces an empty result with the usual schema.
"""
