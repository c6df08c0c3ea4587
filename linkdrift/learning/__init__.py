"""Models trained on the wiki. Results are deterministic for a given input."""
