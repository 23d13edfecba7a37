"""Text preprocessing for language model training: filtering, deduplication, mixing and encoding.

==================== ==========================================================================
``language``         Language identification with calibrated rejection
``urls``             Allowlist and blocklist rules that follow redirects and canonical links
``warc``             Content-addressed storage for WARC records
``jaccard``          Near-duplicate clustering using an exact Jaccard join on word shingles
``substrings``       Substring deduplication that removes repeated passages
``embeddings``       Near-duplicate clustering using an exact cosine similarity join on vectors
``decontamination``  Fuzzy detection of benchmark items in documents
``scoring``          N-gram language model scoring backed by a Bloom filter
``mixing``           Resampling of sources to target weights
``tokens``           Token IDs in compressed, checksummed shard files
==================== ==========================================================================

The rest of daymark does not depend on this package.
"""
