"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization and sharding.

Documents are rows with ``doc_id`` (integer) and ``text``. All operators follow these conventions:

- Null text is treated as an empty string, and an empty input produces an empty result.
- Texts are processed whole, so task memory is proportional to the longest text in the task.
- Documents are ordered by ``doc_id``, nulls last, with ties broken by the SHA-256 of the text. Rows with
  the same id and text are treated as one document, and each receives that document's result.
- Other columns may have any name. Filters pass all columns through unchanged. Operators that add result
  columns drop ``text``, overwrite columns with the same name and preserve the rest.
"""
