"""Operators that prepare a text corpus for training a language model.

They filter, deduplicate, mix, tokenize, pack and shard documents. This package uses the shared
``orderloom`` helpers, and nothing else in the library depends on it.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Every operator treats null text
as empty, returns an empty result for empty input, and tolerates extra columns.
"""
