"""Text corpus preprocessing for language model training.

The operators work on *documents*: DataFrames with an integer ``doc_id`` and a ``text`` column.
Unless an operator documents otherwise:

- Null text is treated as empty, and text is never truncated.
- Null and duplicate ``doc_id`` values are allowed. Each row gets its own result, and null ids sort
  last when one of several rows is selected by id.
- Other columns pass through unchanged regardless of name, except that an output column replaces
  an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""
