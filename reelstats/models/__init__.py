"""Models trained on ratings, each evaluated against a baseline on a holdout set."""
