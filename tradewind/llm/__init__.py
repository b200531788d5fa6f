"""Operators for preparing language-model training text: filtering, deduplication, scoring, mixing and storage.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and, where it
says so, ``source`` or ``lang``), reads only those columns, and returns its own
columns, so further columns of the input never clash with its results.
"""
