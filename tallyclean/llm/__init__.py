"""Operators for preparing language-model training text: repeated passages, source mixing,
quality and toxicity classifiers, personal data, near-duplicates, fingerprints, scoring
and tokenization. Nothing else in the library depends on this subpackage.
"""
