"""Text preprocessing for LLM training: filtering, deduplication, scoring and tokenization.

Nothing else in the library depends on this package. See README.md in this directory for a guide.
"""
