"""Operators that prepare text corpora for language-model training.

Every operator takes a ``documents`` table with the columns ``doc_id`` and ``text``
(others are ignored or passed through, as each docstring says). Shared conventions:

- a null text is an empty text;
- a row without a ``doc_id`` cannot be referred to and takes no part;
- ``doc_id`` identifies a text: exact copies of a row count as one document.
"""
