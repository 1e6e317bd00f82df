"""Jobs: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the extract tables as ``<name>.parquet``
(plan_lines, enrolment_lines, mark_rows, mark_codes, outcome_scores). Each job
returns a DataFrame. Jobs whose purpose is to produce a table (ingest, the
cohort history, exports) also write it, as a new version below the output root
(see ``cohortlab.sources.store``), and return the written rows.
Parameters default to the values of the original study: cohort 2011,
engineering programmes, early-graduation window 3, minimum duration 4.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.plans import class_count, cohort, early_warning, evaluation, explore, ingest, latent, matrix, network, outcomes, panel, profiling, progress
from cohortlab.plans.catalogue import FAMILIES
from cohortlab.plans.context import Extracts, FileExtracts, drop_cohort
from cohortlab.sources import store, tables

COHORT = cohort.DEFAULT_COHORT
ALL_COHORTS = cohort.ALL_COHORTS


# ---------------------------------------------------------------- ingest


def ingest_plan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the plan catalogue; write parsed rows and quarantined lines."""
    good, bad = ingest.parse_plan_lines(tables.read_table(spark, data_dir, tables.PLAN_LINES))
    return store.write_with_quarantine(good, bad, "plans")


def ingest_enrolment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse enrolment lines; write parsed rows and quarantined lines."""
    good, bad = ingest.parse_enrolment_lines(tables.read_table(spark, data_dir, tables.ENROLMENT_LINES))
    return store.write_with_quarantine(good, bad, "enrolments")


def ingest_mark_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type mark rows, one per file line; write parsed and quarantined rows."""
    good, bad = ingest.parse_mark_rows(tables.read_table(spark, data_dir, tables.MARK_ROWS))
    return store.write_with_quarantine(good, bad, "marks")


def ingest_outcome_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate exported class probabilities; write accepted and quarantined rows."""
    good, bad = ingest.parse_outcome_scores(tables.read_table(spark, data_dir, tables.OUTCOME_SCORES))
    return store.write_with_quarantine(good, bad, "outcome_scores")


# ---------------------------------------------------------------- catalogue and panel


def plan_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows of the cohort's programmes (BEng, excluding Engage, minimum duration above 2)."""
    return Extracts(spark, data_dir).catalogue


def plan_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Programme name per code from the latest catalogue file that lists it."""
    return Extracts(spark, data_dir).lookup


def merge_enrolment_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One enrolment per student and year, the earliest commenced.

    Merges the main extract files into a table, then the supplements that follow them.
    """
    lines = Extracts(spark, data_dir).enrolments
    table = panel.panel_table(spark, store.new_version_path(spark, "enrolment_panel"))
    supplement = F.col("file_name").contains("/supplement_")
    table.upsert(lines.where(~supplement))
    table.upsert(lines.where(supplement))
    return panel.finish_panel(table.read())


# ---------------------------------------------------------------- cohort


def select_cohort(spark: SparkSession, data_dir: str, cohort_year: int = COHORT) -> DataFrame:
    """History of the 2011 engineering intake, early graduates removed; written as a table."""
    history = Extracts(spark, data_dir).chain(cohort_year).history
    return store.write_table(drop_cohort(history), "cohort_history")


def early_graduates(spark: SparkSession, data_dir: str, cohort_year: int = COHORT) -> DataFrame:
    """Cohort-year registrants of a selected programme who graduate that year or the next."""
    x = Extracts(spark, data_dir)
    return drop_cohort(cohort.early_graduates(x.panel, x.codes, cohort_year))


def select_all_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member histories of every intake year 2011-2017 in one plan."""
    return Extracts(spark, data_dir).chain(ALL_COHORTS).history


def entrants_per_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-year entrants and remaining members per intake year and programme."""
    x = Extracts(spark, data_dir)
    return cohort.entrants_per_plan(x.panel, x.codes, x.lookup, ALL_COHORTS)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of every intake year still enrolled, transferred, interrupted, graduated or gone, by year."""
    x = Extracts(spark, data_dir)
    return progress.cohort_retention(x.chain(ALL_COHORTS).history, x.codes, x.panel)


# ---------------------------------------------------------------- marks


def cohort_marks(spark: SparkSession, data_dir: str, cohort_year: int = COHORT) -> DataFrame:
    """Parsed marks of cohort members, advanced entrants removed."""
    return drop_cohort(Extracts(spark, data_dir).chain(cohort_year).cohort_marks)


def advanced_entrants(spark: SparkSession, data_dir: str, cohort_year: int = COHORT) -> DataFrame:
    """Members with a module above first-year level in the earliest marked term."""
    return drop_cohort(Extracts(spark, data_dir).chain(cohort_year).advanced)


def clean_marks(spark: SparkSession, data_dir: str, cohort_year: int = COHORT) -> DataFrame:
    """Cleaned, repeat-flagged and labelled attempts; unknown sessions are quarantined."""
    chain = Extracts(spark, data_dir).chain(cohort_year)
    store.write_table(drop_cohort(chain.unknown_sessions), "clean_marks_quarantine")
    return drop_cohort(chain.clean)


# ---------------------------------------------------------------- outcomes


def label_outcomes(spark: SparkSession, data_dir: str, cohort_year: int = COHORT) -> DataFrame:
    """Multiclass study outcome per cohort member with marks."""
    return drop_cohort(Extracts(spark, data_dir).chain(cohort_year).labels)


def label_outcomes_binary(spark: SparkSession, data_dir: str, cohort_year: int = COHORT) -> DataFrame:
    """Graduated / Not Graduated per cohort member with marks."""
    return drop_cohort(Extracts(spark, data_dir).chain(cohort_year).binary_labels)


def merge_outcome_states(spark: SparkSession, data_dir: str, cohort_year: int = COHORT) -> DataFrame:
    """Multiclass outcome with the name of its graduated / not-graduated group."""
    labels = Extracts(spark, data_dir).chain(cohort_year).labels
    return drop_cohort(outcomes.merge_outcome_states(labels))


def outcome_by_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome distribution per intake year, each cohort labelled on its own."""
    labels = Extracts(spark, data_dir).chain(ALL_COHORTS).labels
    return outcomes.outcome_distribution(labels)


def outcomes_by_programme_family(spark: SparkSession, data_dir: str, cohort_year: int = COHORT) -> DataFrame:
    """How the students of seven programme families end up, each family a study of its own."""
    labels = Extracts(spark, data_dir).chain(cohort_year, FAMILIES).labels
    return drop_cohort(outcomes.outcome_distribution(labels)).withColumnRenamed("population", "family")


def cohort_funnel(spark: SparkSession, data_dir: str, cohort_year: int = COHORT) -> DataFrame:
    """Plans, students and mark rows surviving each stage, and students per outcome.

    All counts are aggregates over the lazy chain, unioned into one small table.
    """
    x = Extracts(spark, data_dir)
    chain = x.chain(cohort_year)

    def stage(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("stage"), "n")

    ent = cohort.entrants(x.panel, x.codes, cohort_year)
    parts = [
        stage("plans", x.codes),
        stage("panel_rows", x.panel),
        stage("entrants", ent),
        stage("members", chain.history.select("student_id").distinct()),
        stage("advanced_entrants", chain.advanced),
        stage("students_with_marks", chain.clean.select("student_id").distinct()),
        stage("mark_rows", chain.clean),
        stage("repeat_rows", chain.clean.where(F.col("is_repeat"))),
    ]
    labels = chain.labels.groupBy("target").agg(F.count(F.lit(1)).alias("n"))
    parts.append(labels.select(F.concat(F.lit("outcome:"), F.col("target")).alias("stage"), "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- matrix


def best_mark_cells(spark: SparkSession, data_dir: str, cohort_year: int = COHORT) -> DataFrame:
    """Best final mark per cohort student and module label, long form."""
    return drop_cohort(Extracts(spark, data_dir).chain(cohort_year).cells)


def _matrix(spark, data_dir, cohort_year=COHORT, keep_discontinued=False, binary=False, report=False):
    m, unlabelled = Extracts(spark, data_dir).chain(cohort_year).matrix(keep_discontinued, binary)
    if report:
        store.write_table(unlabelled, "unlabelled_students")
    return m


def build_feature_matrix(spark: SparkSession, data_dir: str, keep_discontinued: bool = False) -> DataFrame:
    """Best marks with the multiclass outcome, discontinued students removed; long form.

    Students with marks but no outcome are written to a report table.
    """
    return drop_cohort(_matrix(spark, data_dir, keep_discontinued=keep_discontinued, report=True))


def study_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The matrix of ``build_feature_matrix``, from the extract files in ``folder``.

    Reads all of its folders ``plans``, ``students`` and ``marks``. Lines that cannot be
    parsed and students without an outcome are written to report tables.
    """
    x = FileExtracts(spark, folder)
    store.write_table(x.rejected(), "rejected_lines")
    found, unlabelled = x.chain().matrix()
    store.write_table(unlabelled, "unlabelled_students")
    return drop_cohort(found)


def build_binary_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best marks with the binary graduated outcome; long form, unlabelled students reported."""
    return drop_cohort(_matrix(spark, data_dir, binary=True, report=True))


def build_banded_matrix(spark: SparkSession, data_dir: str, keep_discontinued: bool = False) -> DataFrame:
    """The feature matrix with each mark replaced by its band."""
    return drop_cohort(matrix.banded_matrix(_matrix(spark, data_dir, keep_discontinued=keep_discontinued)))


def prune_sparse_features(spark: SparkSession, data_dir: str, threshold: int = 10) -> DataFrame:
    """Matrix cells of modules taken by at least ``threshold`` matrix students."""
    return drop_cohort(matrix.prune_sparse_features(_matrix(spark, data_dir), threshold))


def threshold_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students and modules kept at each support threshold."""
    return drop_cohort(matrix.threshold_shapes(_matrix(spark, data_dir)))


def wide_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per matrix student with their cells as a map."""
    return drop_cohort(matrix.wide_feature_matrix(_matrix(spark, data_dir)))


def multi_cohort_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled matrix of every intake year 2011-2017 in one job."""
    m, _ = Extracts(spark, data_dir).chain(ALL_COHORTS).matrix()
    return m


def export_threshold_family(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sixteen semicolon datasets (raw and banded per threshold); return the manifest."""
    target = out_dir or store.new_version_path(spark, "matrix_exports")
    manifest = matrix.export_threshold_family(_matrix(spark, data_dir), target)
    return manifest.drop("path")


def export_study_setups(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sixteen datasets with discontinued students kept, and with the binary outcome.

    The manifest is counted from the files as written.
    """
    target = (out_dir or store.new_version_path(spark, "setup_exports")).rstrip("/")
    chain = Extracts(spark, data_dir).chain()
    setups = {"with_discontinued": {"keep_discontinued": True}, "binary": {"binary": True}}
    manifests = []
    for setup, options in setups.items():
        written = matrix.export_threshold_family(chain.matrix(**options)[0], f"{target}/{setup}")
        counted = matrix.exported_sizes(spark, f"{target}/{setup}")
        manifest = written.select("dataset", "threshold", "banded").join(counted, "dataset")
        manifests.append(manifest.select(F.lit(setup).alias("setup"), "*"))
    return manifests[0].unionByName(manifests[1])


# ---------------------------------------------------------------- exploration of marks


def repeat_distribution(spark: SparkSession, data_dir: str, cohort_year: int = COHORT) -> DataFrame:
    """Student-module pairs per number of attempts, over the cleaned cohort marks."""
    return drop_cohort(explore.repeat_distribution(Extracts(spark, data_dir).chain(cohort_year).clean))


def repeat_rate_per_module(spark: SparkSession, data_dir: str, cohort_year: int = COHORT) -> DataFrame:
    """Attempts, repeats and students per course code of the cleaned cohort marks."""
    return drop_cohort(explore.repeat_rate_per_module(Extracts(spark, data_dir).chain(cohort_year).clean))


def mark_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status codes found in the final-mark column, with description and counts."""
    x = Extracts(spark, data_dir)
    return explore.mark_code_audit(x.marks, x.mark_codes)


def recode_bursary_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final marks recoded under the bursary policy of the status-code table."""
    x = Extracts(spark, data_dir)
    return explore.recode_bursary_marks(x.marks, x.mark_codes)


def term_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last term of the parsed marks and of the enrolment panel."""
    x = Extracts(spark, data_dir, materialize=False)
    return explore.term_bounds(x.marks, x.panel)


def session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked frequencies of session descriptions and course codes."""
    return explore.session_counts(Extracts(spark, data_dir).marks)


def frequent_courses_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course codes with more than 10, 30 and 50 rows in a term."""
    return explore.frequent_courses_per_term(Extracts(spark, data_dir).marks)


def mark_run_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of rows with a mark of at least 10, in file order."""
    return explore.mark_run_segments(Extracts(spark, data_dir).marks)


def module_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the result in one module bears on passing a later one, over all students."""
    return progress.module_progression(ingest.type_mark_rows(tables.read_table(spark, data_dir, tables.MARK_ROWS)))


def approx_module_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct students and exact rows per term and course code."""
    return explore.approx_module_support(Extracts(spark, data_dir).marks)


def extract_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts per extract file; written as a table."""
    x = Extracts(spark, data_dir)
    report = explore.extract_quality_report(x.raw(tables.ENROLMENT_LINES), x.raw(tables.MARK_ROWS))
    return store.write_table(report, "extract_quality")


def class_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean best mark per well-supported module and outcome class."""
    return drop_cohort(profiling.class_feature_means(_matrix(spark, data_dir, keep_discontinued=True)))


# ---------------------------------------------------------------- profiling


def _state_model(
    spark: SparkSession, data_dir: str, support: int = profiling.STATE_SUPPORT, names: dict[str, str] | None = None
) -> profiling.StateModel:
    x = Extracts(spark, data_dir, names=names)
    m, _ = x.chain().matrix(keep_discontinued=True)
    model = profiling.module_states(m, support)
    states = x.stage(model.states, "module_states")
    population = x.stage(model.population, "state_population")
    return profiling.StateModel(states, population)


def module_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed band of each well-supported module per labelled student (``*`` implied)."""
    return _state_model(spark, data_dir).states


def state_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contingency counts of module state by outcome class, with shares."""
    return profiling.state_distributions(_state_model(spark, data_dir))


def _profile(spark, data_dir):
    model = _state_model(spark, data_dir)
    dist = Extracts(spark, data_dir).stage(profiling.state_distributions(model), "state_distributions")
    return model, dist


def mutual_information_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modules ranked by mutual information of their state with the outcome."""
    model, dist = _profile(spark, data_dir)
    return profiling.mutual_information_ranking(dist, model.n_students(), len(model.class_list()))


def g_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood-ratio test of independence of module state and outcome."""
    model, dist = _profile(spark, data_dir)
    k = len(model.class_list())
    ranking = profiling.mutual_information_ranking(dist, model.n_students(), k)
    return profiling.g_test(ranking, dist, model.n_students(), k)


def binary_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual information of module state with each class against the rest."""
    model, dist = _profile(spark, data_dir)
    return profiling.binary_mutual_information(dist, model.n_students(), model.class_list())


def class_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modal state, its share and Bayes factor per module and class."""
    return profiling.class_profiles(_profile(spark, data_dir)[1])


def max_variations(spark: SparkSession, data_dir: str) -> DataFrame:
    """States rising and falling most against the population per module and class."""
    return profiling.max_variations(_profile(spark, data_dir)[1])


def equal_width_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five equal-width right-closed bins of each module's marks."""
    return drop_cohort(profiling.equal_width_bins(_matrix(spark, data_dir, keep_discontinued=True)))


# ---------------------------------------------------------------- networks


def feature_pair_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual information of every pair of well-supported modules, ``*`` included."""
    return network.feature_pair_information(_state_model(spark, data_dir))


def dependency_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chow-Liu tree over modules rooted at the smallest module code."""
    model = _state_model(spark, data_dir)
    info = Extracts(spark, data_dir).stage(network.feature_pair_information(model), "pair_information")
    return network.dependency_tree(model, info)


def tan_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree-augmented naive Bayes structure around the outcome."""
    return network.tan_structure(_state_model(spark, data_dir))


def conditional_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed P(state | parent state) along the dependency tree."""
    model = _state_model(spark, data_dir)
    x = Extracts(spark, data_dir)
    info = x.stage(network.feature_pair_information(model), "pair_information")
    tree = x.stage(network.dependency_tree(model, info), "dependency_tree")
    return network.conditional_tables(model, tree)


def _tan(spark, data_dir):
    model = _state_model(spark, data_dir)
    x = Extracts(spark, data_dir)
    structure = x.stage(network.tan_structure(model), "tan_structure")
    return model, structure


def tan_conditional_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed P(state | class, parent state) of the tree-augmented network."""
    model, structure = _tan(spark, data_dir)
    return network.tan_conditional_tables(model, structure)


def predict_outcome_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes class probabilities and predicted class for every student."""
    return network.predict_naive_bayes(_state_model(spark, data_dir))


def predict_outcome_tan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree-augmented Bayes class probabilities and predicted class for every student."""
    model, structure = _tan(spark, data_dir)
    cpt = Extracts(spark, data_dir).stage(network.tan_conditional_tables(model, structure), "tan_tables")
    return network.predict_tan(model, structure, cpt)


def early_warning_scores(spark: SparkSession, data_dir: str, training_cohort: int = COHORT) -> DataFrame:
    """Chance to graduate of the first-year students of later intakes, from first-year marks alone."""
    chain = Extracts(spark, data_dir).chain(ALL_COHORTS)
    return early_warning.early_warning_scores(chain.clean, chain.binary_labels, training_cohort)


# ---------------------------------------------------------------- latent classes


def _clusters(spark, data_dir, names=None):
    model = _state_model(spark, data_dir, names=names)
    x = Extracts(spark, data_dir)
    info = x.stage(network.feature_pair_information(model), "pair_information")
    n = model.population.count()
    groups = x.stage(latent.variable_clusters(info, model.states, n), "variable_clusters")
    return model, groups


def variable_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disjoint groups (at most six) of mutually dependent modules."""
    return _clusters(spark, data_dir)[1]


def _latent(spark, data_dir, k: int = 3, trials: int = 10):
    model, groups = _clusters(spark, data_dir)
    x = Extracts(spark, data_dir)
    multi = groups.where(F.col("factor_size") > 1)
    students, counts, blanks = latent.factor_patterns(model, multi)
    counts = x.stage(counts, "factor_patterns")
    fits = x.stage(latent.latent_class_trials(counts, k=k, trials=trials), "latent_trials")
    return model, groups, students, counts, blanks, fits


def latent_class_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single EM fit (seed 31) of a three-class latent variable per module group:
    the pattern posteriors of each factor."""
    model, groups = _clusters(spark, data_dir)
    multi = groups.where(F.col("factor_size") > 1)
    _, counts, _ = latent.factor_patterns(model, multi)
    fits = latent.latent_class_trials(counts, k=3, trials=1)
    return fits.select("factor", "pattern", "n", "cluster", "posterior", "loglik", "n_params", "iterations", "converged", "accepted")


def latent_class_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten EM trials per module group under purity and size limits; the best trial per group."""
    fits = _latent(spark, data_dir)[5]
    return latent.select_trials(fits)


def cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most probable latent class per student and factor, and each class's share."""
    model, groups, students, counts, blanks, fits = _latent(spark, data_dir)
    factors = [r["factor"] for r in groups.where(F.col("factor_size") > 1).select("factor").distinct().collect()]
    return latent.cluster_assignments(students, blanks, latent.best_fit(fits), model.population, sorted(factors))


def cluster_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purity and neighbourhood of each latent class, and size-weighted average purity."""
    fits = _latent(spark, data_dir)[5]
    return latent.cluster_purity(latent.best_fit(fits))


def model_fit_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table fit, deviance and cells per state of each selected latent model."""
    _, _, _, counts, _, fits = _latent(spark, data_dir)
    return latent.model_fit_indices(latent.best_fit(fits), counts, 3)


def latent_factor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Module states with each module group replaced by its latent class."""
    model, groups, students, counts, blanks, fits = _latent(spark, data_dir)
    factors = [r["factor"] for r in groups.where(F.col("factor_size") > 1).select("factor").distinct().collect()]
    assigned = latent.cluster_assignments(students, blanks, latent.best_fit(fits), model.population, sorted(factors))
    return latent.latent_factor_features(model, groups, assigned)


def latent_class_select_by_bic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two to five latent classes for each module group of the large faculty, chosen by criterion."""
    model, groups = _clusters(spark, data_dir, tables.FACULTY)
    multi = groups.where(F.col("factor_size") > 1)
    return class_count.class_counts(latent.factor_patterns(model, multi)[1], multi)


# ---------------------------------------------------------------- evaluation


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.OUTCOME_SCORES)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against actual outcome per model run, with recall and precision shares."""
    return evaluation.confusion_matrix(_scores(spark, data_dir))


def roc_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and Gini indices of each class's probability per run."""
    return evaluation.roc_gini(_scores(spark, data_dir))


def lift_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cumulative lift, its perfect value and their ratio per run and class."""
    return evaluation.lift_index(_scores(spark, data_dir))


def calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed rate in ten probability bins, and the calibration index."""
    return evaluation.calibration(_scores(spark, data_dir))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary log-loss per class and overall log-loss per run."""
    return evaluation.log_loss(_scores(spark, data_dir))


def score_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation, R² and RMSE of each class's probability against the 0/1 outcome."""
    return evaluation.score_errors(_scores(spark, data_dir))


def evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-size-weighted and plain means of the per-class metrics per run."""
    return evaluation.evaluation_summary(_scores(spark, data_dir))


def train_and_evaluate_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes on module states, scored on the same students (written), then evaluated."""
    pred = network.predict_naive_bayes(_state_model(spark, data_dir))
    scores = pred.select(F.lit("naive_bayes").alias("run_id"), "student_id", "actual", "class_label", "p")
    written = store.write_table(scores, "naive_bayes_scores")
    return evaluation.evaluation_summary(written)


def holdout_outcome_evaluation(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Naive Bayes evaluated in-sample and on held-out students.

    One fifth of the students (by a hash of the student number) is held out;
    the model trained on the rest scores them. Run ``naive_bayes_in_sample``
    is trained and scored on everyone, run ``naive_bayes_holdout`` only on the
    held-out students, so the gap between the two shows how much the in-sample
    report overstates accuracy. Returns the evaluation summary of both runs.
    """
    model = _state_model(spark, data_dir)
    train, test = network.holdout_split(model, folds)
    base, delta, classes = network.naive_bayes_tables(train)
    held = network.score_naive_bayes(base, delta, classes, test.states, test.population)
    full = network.predict_naive_bayes(model)
    cols = ["run_id", "student_id", "actual", "class_label", "p"]
    scores = full.withColumn("run_id", F.lit("naive_bayes_in_sample")).select(*cols).unionByName(
        held.withColumn("run_id", F.lit("naive_bayes_holdout")).select(*cols)
    )
    return evaluation.evaluation_summary(Extracts(spark, data_dir).stage(scores, "holdout_scores"))
