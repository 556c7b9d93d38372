"""Text corpus preprocessing for language-model training: filtering, deduplication, tokenization and packing.

Nothing else in the library depends on this subpackage.
"""
