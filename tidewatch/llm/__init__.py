"""Training-corpus operators: cleaning, deduplication, mixing, tokenizing and packing of documents."""
