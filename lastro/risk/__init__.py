"""Credit risk: point-in-time features, outcomes, a neural classifier and its evaluation."""
