"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame of documents with a ``text`` column, and most also use an integer ``doc_id``.
Unless documented otherwise:

- null texts are treated as empty, and texts are never truncated;
- ``doc_id`` may be null or non-unique, and each duplicate row gets its own result;
- other columns pass through, unless overwritten by an output column with the same name;
- empty input produces an empty result with the usual schema.
"""
