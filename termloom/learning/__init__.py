"""Models trained on the vocabulary and on user-built code sets."""
