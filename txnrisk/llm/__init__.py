"""Text-corpus jobs: cleaning, deduplicating, mixing, counting and packing training documents."""
