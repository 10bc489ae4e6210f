"""foldwise: compare binary classifiers by repeated stratified cross-validation on Spark.

Every step is a DataFrame transformation or a Spark ML fit, and every result a
table, so neither the input nor the predictions ever have to fit on one machine.

Subpackages
-----------
sources    reading the wide labelled table and the logged experiment tables,
           writing and reading the comparison report
functions  column expressions shared by the operators (seeded hashes, ratios,
           sortable scores, wide projections)
operators  the building blocks: label encoding, feature subsets, folds,
           metrics, naive Bayes statistics, MLlib fits, log resolution
plans      compositions of operators: cross-validation, the feature sweep,
           reports, and one job per named query
streaming  incremental maintenance of fold metrics and timing summaries
"""

__version__ = "0.1.0"
