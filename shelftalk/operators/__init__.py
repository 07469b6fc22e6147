"""DataFrame operators for sampling, preprocessing, TF-IDF scoring and related reports."""
