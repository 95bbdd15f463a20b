"""Corpus preparation for language-model training data.

Each module holds one operator: quality rules, near-duplicate detection,
benchmark decontamination, repeated-passage removal, a site-aware quality
classifier, personal-data detection, source mixing, sharding and URL filters.
``queries`` applies them to a folder of corpus tables.
"""
