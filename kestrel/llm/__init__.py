"""Preparation of language-model training data: archives, language and quality
filters, personal data, near duplicates, mixing, tokens and fingerprints."""
