"""DataFrame operators: cohorts, windows, labels, models, neighbours, clusters, evaluation."""
