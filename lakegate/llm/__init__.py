"""Operators that turn a table of raw documents into language-model training data.

Every operator takes a DataFrame with at least ``doc_id`` and ``text`` and works
on whole texts.  Functions ending in ``_report`` apply one operator, with its
production parameters, to a folder of tables.
"""
