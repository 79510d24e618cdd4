"""Text preprocessing for LLM training: filtering, deduplication, scrubbing and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Nothing
else in the library depends on this package.
"""
