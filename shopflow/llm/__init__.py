"""Text-corpus jobs for language-model training data: filters, extraction, deduplication, packing."""
