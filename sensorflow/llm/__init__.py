"""Jobs that prepare text corpora for training language models: cleaning, deduplication, search, encoding and packing."""
