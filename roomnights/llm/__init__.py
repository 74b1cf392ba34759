"""Prepare a text corpus for training a language model: filter, deduplicate, redact, tokenise, pack and shard.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Ids may be null or duplicated,
and null text is treated as empty. Nothing else in the library depends on this package.
"""
