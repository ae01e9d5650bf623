"""Text corpus preprocessing for language model training.

A *document* is a row with an integer ``doc_id`` and a ``text``. All operators handle edge cases
consistently:

- Null text is treated as empty, and an empty input produces an empty result.
- Text is never truncated, regardless of length.
- Extra columns may have any name. Operators that return full rows pass them through, overwriting
  only those whose names collide with an output column.
- Operators that compare documents identify them by id. Rows that share an id are treated as one
  document, and rows with a null id are excluded from comparisons.

Words, n-grams, spans and lines are compared by 64-bit hashes. Nothing else in the library depends
on this package.
"""
