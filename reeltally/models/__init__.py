"""Models trained on the ratings, along with their evaluation splits."""
