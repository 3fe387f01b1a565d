"""Corpus preparation for language-model training: filtering, dedup, redaction, tokens, archives."""
