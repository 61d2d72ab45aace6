"""Models trained on historical exports, each reporting its metrics on held-out data."""
