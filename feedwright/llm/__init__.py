"""Text corpus preparation for language model training: classification, deduplication, mixing and tokenization."""
