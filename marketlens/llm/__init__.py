"""Text preprocessing for language model training: filtering, deduplication, decontamination and tokenization.

See README.md in this directory for a guide. Nothing else in the library depends on this subpackage.
"""
