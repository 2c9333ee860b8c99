"""Prepare text for language-model training: filter, deduplicate, decontaminate, tokenize and shard.

Nothing else in the library depends on this package.
"""
