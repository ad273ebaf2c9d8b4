"""Preparing text corpora for language-model training: removal of copies,
filtering, tokenizing, packing and sharding.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any
other columns) or of embeddings; ``queries`` applies each one to a folder of
tables.
"""
