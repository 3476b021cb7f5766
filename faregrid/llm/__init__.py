"""Training-data preparation for language models: cleaning, deduplication, mixing, formatting."""
