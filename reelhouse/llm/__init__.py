"""Operators that prepare text for training language models: near-duplicate detection,
decontamination, toxicity and quality filters, personal-data search, source mixing, sharding,
line deduplication, licence scans and web archives."""
