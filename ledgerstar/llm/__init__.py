"""Training-data preparation: cleaning, deduplicating, scoring and mixing text corpora."""
