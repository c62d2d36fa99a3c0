"""Text corpus preprocessing for language models: filtering, deduplication, scoring, mixing and tokenization."""
