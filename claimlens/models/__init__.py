"""Training, persistence, registry lookup and scoring for claim classifiers."""
