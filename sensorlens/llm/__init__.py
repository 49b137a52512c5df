"""Text corpus preparation for language models: filtering, deduplication, scoring, mixing and tokenisation.

Document operators read the ``doc_id`` and ``text`` columns and share these conventions:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- A word is a sequence of characters other than ASCII whitespace.
- Documents are ordered by ``doc_id``, nulls last. Ties on ``doc_id`` are broken by a hash of the text.
- Other columns are passed through, unless the operator's docstring lists its full output schema. An output
  column overwrites an input column of the same name.
- Empty input produces an empty result with the same output schema.
"""
