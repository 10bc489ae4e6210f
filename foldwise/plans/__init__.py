"""Compositions of operators: cross-validation, the feature sweep, reports and
one job per question (:mod:`foldwise.plans.jobs`)."""
