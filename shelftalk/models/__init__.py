"""Models trained on reviews: predictors, clusters, topics and term vectors."""
