"""One job per question the library answers, each ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds one Parquet dataset per table:

* ``spectra``: the wide labelled table (``sample_id`` key, raw label
  ``diagnosis``, every other column a feature);
* ``holdout_scores`` and ``fit_times``: the exported held-out predictions
  and the timing log of past cross-validation runs;
* ``profiles`` and ``outcomes``: array-form expression profiles and their
  separately recorded clinical outcomes.

The jobs return lazy DataFrames; the caller decides when to run them.  Jobs
that fit models (or must fail on bad input) do their checks and fits when
called and return the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import comparison as CP
from foldwise.operators import folds as FO
from foldwise.operators import logs as L
from foldwise.operators import metrics as M
from foldwise.operators import models as MD
from foldwise.operators import naive_bayes as NB
from foldwise.operators import prepare as P
from foldwise.operators import profiles as PR
from foldwise.plans import report as RP
from foldwise.plans.cross_validation import cross_validate as run_cv
from foldwise.plans.cross_validation import fold_table
from foldwise.plans.sweep import run_sweep
from foldwise.session import checkpoint_root, scratch_dir, write_scratch
from foldwise.sources.tables import read_table

SEED = 42
K = 5
COUNTS = P.DEFAULT_COUNTS


# ---------------------------------------------------------------- spectra


def spectra_table(spark: SparkSession, data_dir: str) -> P.WideTable:
    """The wide table: key ``sample_id``, raw label ``diagnosis``, every other
    column a feature in table order."""
    return P.WideTable.from_frame(read_table(spark, data_dir, "spectra"), "sample_id", "diagnosis")


def spectra_labels(spark: SparkSession, data_dir: str) -> tuple[P.WideTable, P.LabelEncoding, DataFrame]:
    """The table, its label encoding and the narrow ``(row_id, label)`` rows."""
    table = spectra_table(spark, data_dir)
    enc, _ = P.fit_label_encoding(table.df, table.id_col, table.label_col)
    labels = table.df.select(
        F.col(table.id_col).cast("bigint").alias("row_id"),
        enc.column(F.col(table.label_col)).cast("double").alias("label"),
    )
    return table, enc, labels


def label_feature_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features of the wide table in table order: ``(position, feature)``."""
    _, names = P.label_feature_split(spark, spectra_table(spark, data_dir))
    return names


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label map: the class of the lowest key is 0.0, the other 1.0."""
    table = spectra_table(spark, data_dir)
    _, label_map = P.fit_label_encoding(table.df, table.id_col, table.label_col)
    return label_map


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw class and the number of non-null classes."""
    return P.class_counts(read_table(spark, data_dir, "spectra"), "diagnosis")


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, missing cells and class count before any fitting."""
    return P.dataset_profile(spark, spectra_table(spark, data_dir))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 rows with the lowest key, features packed, for a smoke-sized run."""
    return P.head_rows(spectra_table(spark, data_dir), 25)


def feature_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: missing, negative and zero cells, range, naive Bayes readiness."""
    return P.feature_value_check(spark, spectra_table(spark, data_dir))


def packed_spectra(spark: SparkSession, data_dir: str, require_non_negative: bool = False):
    """The wide table packed once into ``(row_id, raw_label, label, x)``,
    materialised and validated before any fitting."""
    table, enc, _ = spectra_labels(spark, data_dir)
    packed = P.packed_table(spark, table, enc)
    P.validate_packed(packed, require_non_negative, "NaiveBayes")
    return table, packed


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated ``(row_id, label, x)`` with every feature in table order."""
    _, packed = packed_spectra(spark, data_dir)
    return packed.select("row_id", "label", "x")


def class_filter(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Rows of encoded class ``c``."""
    _, _, labels = spectra_labels(spark, data_dir)
    return P.class_filter(labels, c)


def feature_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded subsets for every feature count of the sweep."""
    return P.feature_subsets(spark, spectra_table(spark, data_dir).features, COUNTS, SEED)


def feature_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's ``'(n) a, b, c'`` text of every subset."""
    return P.feature_manifest(feature_subset(spark, data_dir))


def subset_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row projected onto every subset, in drawn order."""
    table, enc, _ = spectra_labels(spark, data_dir)
    packed = P.packed_table(spark, table, enc)
    drawn = P.subset_indices(P.feature_subsets(spark, table.features, COUNTS, SEED))
    out = None
    for n in COUNTS:
        part = P.project_subset(packed, drawn[n][0]).select(
            F.lit(n).cast("int").alias("n_features"), "row_id", "label", "x"
        )
        out = part if out is None else out.unionByName(part)
    return out


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact stratified folds (seed 42, repeat 0, K = 5)."""
    _, _, labels = spectra_labels(spark, data_dir)
    return FO.stratified_folds(labels, K, SEED, 0)


def random_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash-split folds (seed 42, repeat 0, K = 5), equal only on average."""
    _, _, labels = spectra_labels(spark, data_dir)
    return FO.random_folds(labels, K, SEED, 0)


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation roles of every row for every held-out fold."""
    return FO.train_validation_split(stratified_folds(spark, data_dir), K)


def _folded_spectra(spark: SparkSession, data_dir: str, repeat: int = 0, require_non_negative: bool = False):
    table, packed = packed_spectra(spark, data_dir, require_non_negative)
    labels = packed.select("row_id", "label")
    folds = FO.stratified_folds(labels, K, SEED, repeat).select("row_id", "fold")
    frame = packed.select("row_id", "label", "x").join(folds, "row_id")
    return table, frame


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes (smoothing 1) on every row: priors and feature log-probabilities."""
    return param_grid(spark, data_dir, (1.0,)).drop("param_index", "smoothing")


def param_grid(spark: SparkSession, data_dir: str, smoothing=(0.5, 1.0, 2.0)) -> DataFrame:
    """One naive Bayes model per smoothing value on every row, in one pass."""
    table, packed = packed_spectra(spark, data_dir, require_non_negative=True)
    frame = packed.select("row_id", "label", "x").withColumn("fold", F.lit(0))
    d = len(table.features)
    models = NB.models_from_sums(NB.training_sums(NB.class_fold_sums(frame), [NB.ALL_ROWS], d), list(smoothing), d)
    names = P.feature_names_frame(spark, table.features)
    return NB.model_table(models, names, NB.ALL_ROWS)


def _finish(res, result: DataFrame) -> DataFrame:
    """Write a job's (small) result to the checkpoint folder, then release
    everything the cross-validation persisted: cached data left behind makes
    every later query of the session slower to plan."""
    out = write_scratch(res.predictions.sparkSession, result, "result")
    res.release()
    return out


def _single_estimator_predictions(spark, data_dir, spec: MD.EstimatorSpec, with_probability: bool = True) -> DataFrame:
    checkpoint_root(spark)
    table, frame = _folded_spectra(spark, data_dir)
    res = run_cv(frame, [spec], len(table.features), K, refit=False)
    cols = [
        F.col("sample_id").alias("row_id"), "fold", "label", "prediction",
        F.col("raw_score").alias("score"),
    ]
    if with_probability:
        cols.append("probability")
    return _finish(res, res.predictions.where(F.col("param_index") == 0).select(*cols))


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out naive Bayes predictions of every row."""
    return _single_estimator_predictions(spark, data_dir, MD.naive_bayes())


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a seeded 20-tree forest."""
    return _single_estimator_predictions(spark, data_dir, MD.random_forest())


def linear_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a default linear SVM (score = margin)."""
    return _single_estimator_predictions(spark, data_dir, MD.linear_svc(), with_probability=False)


def mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a perceptron with layers [n, 5, 4, 2]."""
    return _single_estimator_predictions(spark, data_dir, MD.mlp())


def _smoothing_cv(spark, data_dir, smoothing=(0.1, 1.0, 10.0)):
    checkpoint_root(spark)
    table, frame = _folded_spectra(spark, data_dir)
    spec = MD.naive_bayes("NaiveBayes", smoothing)
    return spec, run_cv(frame, [spec], len(table.features), K)


def naive_bayes_smoothing_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes over smoothing 0.1, 1 and 10: fold means and the winner per metric."""
    spec, res = _smoothing_cv(spark, data_dir)
    marked = M.mark_best(res.cv_means, res.best, ["run_id", "estimator", "n_features", "repeat"])
    smoothing = F.element_at(F.array(*[F.lit(p["smoothing"]) for p in spec.grid]), F.col("param_index") + 1)
    return _finish(res, marked.select("param_index", "metric", smoothing.alias("smoothing"), "value", "best"))


def refit_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct winning smoothing refitted once on every row."""
    spec, res = _smoothing_cv(spark, data_dir)
    rows = [
        (i, float(spec.grid[i]["smoothing"]), metrics, res.n_fits[spec.name, i])
        for i, metrics in sorted(res.refit_metrics[spec.name].items())
    ]
    res.release()
    return spark.createDataFrame(rows, "param_index INT, smoothing DOUBLE, metrics ARRAY<STRING>, n_fits INT")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named estimators with their own grids on one set of folds."""
    checkpoint_root(spark)
    table, frame = _folded_spectra(spark, data_dir)
    specs = [
        MD.naive_bayes("nb", (0.5, 1.0, 2.0)),
        MD.naive_bayes("nb_one", (1.0,)),
        MD.linear_svc("svc", grid=[{"regParam": 0.0}, {"regParam": 0.01}]),
    ]
    res = run_cv(frame, specs, len(table.features), K)
    marked = M.mark_best(res.cv_means, res.best, ["run_id", "estimator", "n_features", "repeat"])
    return _finish(res, marked.select("estimator", "param_index", "metric", "value", "best"))


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four classifiers under six metrics on shared folds, winners refitted.

    The seconds of each estimator's fit per fold are kept as a table ``fit-seconds-...``
    in the checkpoint folder.
    """
    checkpoint_root(spark)
    table, frame = _folded_spectra(spark, data_dir)
    res = run_cv(frame, MD.default_estimators(), len(table.features), K, time_fits=True)
    seconds = spark.createDataFrame(res.timings, "estimator string, fold int, seconds double")
    write_scratch(spark, seconds, "fit-seconds")
    return _finish(res, res.best.select("estimator", "metric", "param_index", "value"))


def _repeated(spark: SparkSession, data_dir: str, counts, specs, repeats: int = 2, subsets: bool = True) -> DataFrame:
    """Best-map fold means per count, repeat, estimator and report metric.

    With ``subsets`` each count uses its seeded subset; otherwise every
    feature in table order.  Each repeat's small result is written to the
    shared folder before its persisted frames are released.
    """
    checkpoint_root(spark)
    table, packed = packed_spectra(spark, data_dir, any(s.kind == MD.NAIVE_BAYES for s in specs))
    folds = P.materialize(fold_table(packed.select("row_id", "label"), K, SEED, range(repeats)))
    parts = []
    try:
        for n in counts:
            if subsets:
                idx, names = P.subset_indices(P.feature_subsets(spark, table.features, [n], SEED))[n]
                base = P.project_subset(packed, idx)
            else:
                names = list(table.features)
                base = packed
            frame = P.materialize(base.select("row_id", "label", "x").join(folds, "row_id"))
            for r in range(repeats):
                folded = frame.select("row_id", "label", "x", F.col(f"fold_{r}").alias("fold"))
                res = run_cv(folded, specs, len(names), K, repeat=r, refit=False, validated=True)
                name, value = M.report_metric(F.col("metric"), F.col("value"))
                part = res.best.select(
                    F.lit(int(len(names))).cast("int").alias("n_features"),
                    F.lit(r).cast("int").alias("repeat"),
                    "estimator",
                    name.alias("metric"),
                    value.alias("value"),
                )
                parts.append(write_scratch(spark, part, "repeat-result"))
                res.release()
            frame.unpersist()
    finally:
        folds.unpersist()
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four classifiers, two repeats with fresh folds, every feature: per-repeat lists."""
    per_repeat = _repeated(spark, data_dir, [None], MD.default_estimators(), 2, subsets=False)
    ordered = F.array_sort(F.collect_list(F.struct("repeat", "value")))
    return per_repeat.groupBy("estimator", "metric").agg(F.transform(ordered, lambda s: s["value"]).alias("values"))


def feature_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated cross-validation of the four classifiers for every feature count."""
    return _repeated(spark, data_dir, COUNTS, MD.default_estimators(), 2, subsets=True)


def _sweep(spark: SparkSession, data_dir: str, specs) -> DataFrame:
    out_dir = scratch_dir(spark, "reports")
    _, report = run_sweep(spark, spectra_table(spark, data_dir), out_dir, COUNTS, 2, K, SEED, specs)
    return report


def classifier_sweep_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole experiment: every count, four classifiers, two repeats; the
    report is saved after each count in a folder named after the start time."""
    return _sweep(spark, data_dir, MD.default_estimators())


def naive_bayes_sweep_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sweep report for naive Bayes alone (metric lists fully determined)."""
    return _sweep(spark, data_dir, [MD.naive_bayes()])


def report_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the naive Bayes sweep report as CSV and read it back."""
    return naive_bayes_sweep_report(spark, data_dir)


# ---------------------------------------------------------------- logged runs


def _scores(spark, data_dir):
    return read_table(spark, data_dir, "holdout_scores")


def _counts(spark, data_dir, score_col: str = "raw_score", extra=()):
    """Score counts of the logged predictions, computed once and written to
    the checkpoint folder: every metric branch (confusion counts, running
    sums of the ROC area, bucket offsets) reads this compact table instead
    of deduplicating the raw rows again."""
    checkpoint_root(spark)
    counts = M.score_counts(M.scored_rows(_scores(spark, data_dir), extra), score_col=score_col)
    return write_scratch(spark, counts, "score-counts")


def fold_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct samples per logged run, repeat, fold and label; spread; conflicts."""
    return FO.logged_fold_sizes(_scores(spark, data_dir), K)


def holdout_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated exports, failed scorings and late arrivals per run."""
    return L.holdout_export_audit(_scores(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows per true and predicted label in every logged fold."""
    return M.confusion_counts(_counts(spark, data_dir))


def _metric(spark, data_dir, col: str, name: str) -> DataFrame:
    m = M.count_metrics(_counts(spark, data_dir))
    return m.select(*M.GROUP_KEYS, F.col(col).alias(name))


def metric_fpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """False-positive rate per fold, label 0 as the positive class."""
    return _metric(spark, data_dir, "fpr", "fpr")


def metric_weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted precision per fold."""
    return _metric(spark, data_dir, "weighted_precision", "weighted_precision")


def metric_weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted recall per fold (equal to accuracy)."""
    return _metric(spark, data_dir, "weighted_recall", "weighted_recall")


def metric_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per fold."""
    return _metric(spark, data_dir, "accuracy", "accuracy")


def metric_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted F1 per fold."""
    return _metric(spark, data_dir, "f1", "f1")


def metric_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area per fold, ranking by raw score."""
    return M.auc_exact(_counts(spark, data_dir))


def metric_auc_by_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area per fold ranking by probability; groups with any
    missing probability are left out."""
    checkpoint_root(spark)
    rows = M.scored_rows(_scores(spark, data_dir), ["probability"])
    counts = write_scratch(spark, M.score_counts(rows, score_col="probability"), "score-counts")
    incomplete = counts.where(F.col("score").isNull()).select(*M.GROUP_KEYS).distinct()
    return M.auc_exact(counts.join(incomplete, M.GROUP_KEYS, "left_anti"))


def metric_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area per fold from a curve of at most 1,000 score bins."""
    return M.auc_binned(_counts(spark, data_dir))


def fpr_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """False-positive rate of each metric label per fold."""
    return M.fpr_by_label(_counts(spark, data_dir))


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six metrics of every logged fold, long form."""
    return M.fold_metrics(_counts(spark, data_dir))


def cv_mean_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight fold means per logged parameter map."""
    return M.cv_mean_metrics(fold_metrics(spark, data_dir))


def metric_specificity(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 - fold-mean false-positive rate per logged cross-validation."""
    return M.specificity(cv_mean_metrics(spark, data_dir))


def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning parameter map per logged estimator and metric."""
    return M.best_params(cv_mean_metrics(spark, data_dir))


def repeat_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best value of every repeat, in repeat order, per estimator and metric."""
    return M.repeat_value_lists(best_params(spark, data_dir))


def _resolved(spark, data_dir):
    return L.resolve_fit_times(read_table(spark, data_dir, "fit_times"))


def resolved_fit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """One timing record per stage of work."""
    return _resolved(spark, data_dir)


def timing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """T4: mean fold-fit seconds per run, estimator, count and repeat."""
    return L.timing_mean(_resolved(spark, data_dir))


def timing_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """T5: mean and population deviation of T4 over repeats, with its text."""
    return L.timing_spread(timing_mean(spark, data_dir))


def stage_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """T1, T2 and the total fold-fit seconds per run and feature count."""
    return L.stage_timings(_resolved(spark, data_dir))


def comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of every logged run (one row per run, feature count and
    estimator present in the held-out predictions)."""
    keys = _scores(spark, data_dir).select("run_id", "n_features", "estimator").distinct()
    folds = M.fold_metrics(_counts(spark, data_dir))
    return RP.report_from_fold_metrics(keys, folds, read_table(spark, data_dir, "fit_times"))


def classifier_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which classifiers of a logged run differ by more than chance, per metric."""
    folds = write_scratch(spark, fold_metrics(spark, data_dir), "fold-metrics")
    return CP.classifier_significance(folds, M.best_params(M.cv_mean_metrics(folds)), K)


def mean_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ROC curve of every logged cross-validation, averaged over its folds; rows are
    ranked by probability where an estimator has one for every row."""
    checkpoint_root(spark)
    rows = write_scratch(spark, M.scored_rows(_scores(spark, data_dir), ["probability"]), "scored-rows")
    complete = rows.groupBy(*M.RUN_KEYS).agg((F.count("probability") == F.count(F.lit(1))).alias("complete"))
    score = F.when(F.col("complete"), F.col("probability")).otherwise(F.col("raw_score"))
    counts = M.score_counts(rows.join(complete, M.RUN_KEYS).withColumn("score", score), score_col="score")
    return CP.mean_roc_curve(write_scratch(spark, counts, "score-counts"))


def training_time_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The power of the feature count that each classifier's training time grows with."""
    return L.training_time_growth(timing_mean(spark, data_dir))


# ---------------------------------------------------------------- profiles


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ids that occur more than once, and their distinct rows."""
    return PR.duplicate_ids(read_table(spark, data_dir, "profiles"))


def profiles_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, null and NaN checks of every distinct profile."""
    return PR.profiles_validation(read_table(spark, data_dir, "profiles"))


def latest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current outcome of every profile in the outcome table."""
    return PR.latest_outcomes(read_table(spark, data_dir, "outcomes"))


def _attached(spark, data_dir):
    profiles = read_table(spark, data_dir, "profiles")
    current = PR.latest_outcomes(read_table(spark, data_dir, "outcomes"))
    return PR.encode_attached(PR.attach_outcomes(profiles, current))


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles labelled with their current outcome (inner join by key)."""
    _, out = _attached(spark, data_dir)
    return out


def profiles_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest, SVM and perceptron compared on valid labelled profiles."""
    checkpoint_root(spark)
    _, labelled = _attached(spark, data_dir)
    reason = PR.invalid_reason(PR.EXPECTED_LENGTH)
    valid = labelled.where(reason.isNull()).select("row_id", "label", "x")
    folds = FO.stratified_folds(valid.select("row_id", "label"), K, SEED, 0).select("row_id", "fold")
    frame = valid.join(folds, "row_id")
    specs = [MD.random_forest(), MD.linear_svc(), MD.mlp()]
    res = run_cv(frame, specs, PR.EXPECTED_LENGTH, K, refit=False)
    name, value = M.report_metric(F.col("metric"), F.col("value"))
    return _finish(res, res.best.select("estimator", name.alias("metric"), value.alias("value")))


def set_aside_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled profiles that cannot be fitted, with the reason."""
    _, labelled = _attached(spark, data_dir)
    reason = PR.invalid_reason(PR.EXPECTED_LENGTH)
    return labelled.select("row_id", "raw_label", reason.alias("reason")).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- any labelled frame


def labelled_cv_summary(
    spark: SparkSession, labelled: DataFrame, n_features: int, specs, k: int = K, seed: int = SEED
) -> DataFrame:
    """Cross-validate ``specs`` on any ``(row_id, label, x)`` frame with
    stratified folds: ``(estimator, metric, value)`` under the report's metric
    names (specificity = 1 - false-positive rate of label 0)."""
    checkpoint_root(spark)
    folds = FO.stratified_folds(labelled.select("row_id", "label"), k, seed, 0).select("row_id", "fold")
    res = run_cv(labelled.join(folds, "row_id"), specs, n_features, k, refit=False)
    name, value = M.report_metric(F.col("metric"), F.col("value"))
    out = write_scratch(spark, res.best.select("estimator", name.alias("metric"), value.alias("value")), "result")
    res.release()
    return out


def wide_csv_rows(spark: SparkSession, path: str, id_col: str, label_col: str = "Class") -> DataFrame:
    """Read a wide CSV (header row, one label column, every other column a
    numeric feature), encode the label and pack the features:
    ``(row_id, raw_label, label, x)``, validated before any fitting.

    The header is read first and a schema declared from it (key BIGINT, label
    STRING, features DOUBLE), so the file is parsed once without inference.
    """
    from foldwise.functions.exprs import quote_ident
    from foldwise.sources.tables import read_wide_csv

    # Without inference, the header alone gives the column names.
    header = spark.read.option("header", True).option("maxColumns", 100_000).csv(path).columns
    ddl = ", ".join(
        f"{quote_ident(c)} {'BIGINT' if c == id_col else 'STRING' if c == label_col else 'DOUBLE'}" for c in header
    )
    df = read_wide_csv(spark, path, schema=ddl)
    table = P.WideTable.from_frame(df, id_col, label_col)
    enc, _ = P.fit_label_encoding(df, id_col, label_col)
    packed = P.packed_table(spark, table, enc)
    P.validate_packed(packed)
    return packed
