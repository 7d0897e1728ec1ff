"""Text corpus preprocessing for language model training.

The operators take documents with an integer `doc_id` and a `text` column. Unless documented
otherwise, they all handle edge cases as follows:

- Null text is treated as an empty string, and text is never truncated.
- Rows with the same id and text are treated as one document and get the same result. A row with
  a null id is identified by its text alone and sorts after rows with an id.
- Other columns pass through regardless of name or value, except that an output column overwrites
  an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""
