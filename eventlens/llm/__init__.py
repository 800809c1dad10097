"""Training-data preparation: fingerprints, deduplication, scoring, tokens, packing and sharding of documents."""
