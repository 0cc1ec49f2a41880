"""Training, persistence, scoring and explanation of gradient-boosted trees."""
