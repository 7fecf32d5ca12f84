"""Models trained on the feeds and the stored history."""
