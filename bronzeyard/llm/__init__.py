"""Operators that prepare a text corpus for training language models. See README.md for a list.

Documents are rows with ``doc_id`` and ``text``; embeddings are rows with ``vec_id`` and
``embedding``. Operators use only their documented columns, and other input columns never conflict
with internal ones. Columns added by an operator overwrite input columns of the same name.
"""
