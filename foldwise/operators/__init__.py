"""Building blocks: preparation of the wide table, folds, running sums, metrics,
naive Bayes statistics, MLlib estimator specs, log resolution and profiles."""
