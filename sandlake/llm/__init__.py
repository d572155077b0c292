"""Text-corpus operators: cleaning, judging, joining and packing documents for training data."""
