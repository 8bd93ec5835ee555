"""Operators that prepare a text corpus for training language models.

They take a table of documents with an integer ``doc_id`` and a string ``text``, and handle edge cases consistently:

- A null text is treated as empty. Texts are never truncated, regardless of length.
- A null ``doc_id`` sorts last.
- Rows with the same ``doc_id`` and ``text`` are one document, and each row gets that document's result.
  Rows that share only the id are distinct documents, in an arbitrary but deterministic order.
- Other columns are never read. Operators that return their input rows pass these columns through, except that an
  output column overwrites an input column of the same name.
- An empty input produces an empty result with the usual schema.
"""
