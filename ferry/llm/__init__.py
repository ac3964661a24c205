"""Preparation of language-model training data: clean, de-duplicate, redact, mix, pack, archive, format."""
