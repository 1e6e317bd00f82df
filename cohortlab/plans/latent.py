"""Variable clusters and latent class models over module states.

A latent class model summarises a group of features by a hidden class with k
states (a categorical mixture, fitted by EM). Students are reduced by Spark to
distinct state patterns and their counts; a group has at most prod(states)
patterns however many students there are, so each (factor, trial) fit runs on
that bounded table in one ``applyInPandas`` task, and all trials of all
factors run in parallel. Posteriors return to students by a join on pattern.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.stats import chi2_sf
from cohortlab.plans.profiling import NOT_TAKEN, StateModel
from cohortlab.sources import store

MAX_GROUP = 6
MIN_SIGNIFICANCE = 0.01
MAX_DOUBLE = 1.7976931348623157e308
SEP = "|"


# ---------------------------------------------------------------- variable clusters


def _cut(df: DataFrame) -> DataFrame:
    """Write one merge round as a table and read it back, so rounds start from a fresh scan."""
    return store.write_table(df, "stages/cluster_rounds")


def variable_clusters(
    pair_info: DataFrame,
    states: DataFrame,
    n_students: int,
    max_size: int = MAX_GROUP,
    alpha: float = MIN_SIGNIFICANCE,
) -> DataFrame:
    """Disjoint groups of dependent features, at most ``max_size`` each.

    Two features are linked when the G-test of their pair rejects independence
    at level ``alpha``. In each round every group proposes the linked group
    with the largest MI whose union still fits, and groups that propose each
    other merge. Rounds repeat until no pair merges. Returns (feature, factor,
    factor_size); factor names are ``Factor_<n>`` by descending size, then name.
    """
    r = states.groupBy("feature").agg(F.countDistinct("state").alias("r"))
    # Distinct observed states plus the not-taken state.
    r = r.withColumn("r", F.col("r") + 1)
    edges = (
        pair_info.join(r.select(F.col("feature").alias("feature_a"), F.col("r").alias("ra")), "feature_a")
        .join(r.select(F.col("feature").alias("feature_b"), F.col("r").alias("rb")), "feature_b")
        .withColumn("g", 2 * F.lit(float(n_students)) * F.log(F.lit(2.0)) * F.col("mi"))
        .withColumn("df", ((F.col("ra") - 1) * (F.col("rb") - 1)).cast("int"))
        .withColumn("p", chi2_sf(F.col("g"), F.col("df")))
        .where(F.col("p") < alpha)
        .select(F.col("feature_a").alias("a"), F.col("feature_b").alias("b"), F.col("mi").alias("w"))
    )
    edges = _cut(edges)
    group = _cut(states.select("feature").distinct().withColumn("grp", F.col("feature")))
    while True:
        sizes = group.groupBy("grp").agg(F.count(F.lit(1)).alias("size"))
        ge = (
            edges.join(group.select(F.col("feature").alias("a"), F.col("grp").alias("ga")), "a")
            .join(group.select(F.col("feature").alias("b"), F.col("grp").alias("gb")), "b")
            .where(F.col("ga") != F.col("gb"))
            .groupBy("ga", "gb")
            .agg(F.max("w").alias("w"))
        )
        both = ge.unionByName(ge.select(F.col("gb").alias("ga"), F.col("ga").alias("gb"), "w"))
        both = (
            both.join(sizes.select(F.col("grp").alias("ga"), F.col("size").alias("sa")), "ga")
            .join(sizes.select(F.col("grp").alias("gb"), F.col("size").alias("sb")), "gb")
            .where(F.col("sa") + F.col("sb") <= max_size)
        )
        best = both.groupBy("ga").agg(F.min(F.struct((-F.col("w")).alias("nw"), F.col("gb"))).alias("m")).select(
            "ga", F.col("m.gb").alias("gb")
        )
        mutual = best.alias("x").join(best.alias("y"), (F.col("x.gb") == F.col("y.ga")) & (F.col("y.gb") == F.col("x.ga")))
        merge = _cut(mutual.select(F.col("x.ga").alias("grp"), F.least("x.ga", "x.gb").alias("new")))
        if merge.isEmpty():
            break
        group = _cut(
            group.join(merge, "grp", "left").select("feature", F.coalesce(F.col("new"), F.col("grp")).alias("grp"))
        )
    sizes = group.groupBy("grp").agg(F.count(F.lit(1)).alias("factor_size"))
    named = sizes.withColumn(
        "factor", F.concat(F.lit("Factor_"), F.row_number().over(Window.orderBy(F.desc("factor_size"), "grp")).cast("string"))
    )
    return group.join(named, "grp").select("feature", "factor", "factor_size")


# ---------------------------------------------------------------- patterns


def factor_patterns(model: StateModel, groups: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(student patterns, pattern counts) for every factor.

    Student patterns: (factor, student_id, pattern) for students with at least
    one observed state in the factor. Pattern counts: (factor, pattern, n)
    including the all-``*`` pattern of the remaining students. Blanks:
    (factor, blank), the all-``*`` pattern of each factor.
    """
    members = groups.groupBy("factor").agg(F.sort_array(F.collect_list("feature")).alias("features"))
    obs = model.states.join(F.broadcast(groups.select("feature", "factor")), "feature")
    per = obs.groupBy("factor", "student_id").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "state"))).alias("m")
    )
    per = per.join(F.broadcast(members), "factor")
    states = F.transform("features", lambda f: F.coalesce(F.element_at(F.col("m"), f), F.lit(NOT_TAKEN)))
    students = per.select("factor", "student_id", F.array_join(states, SEP).alias("pattern"))
    counts = students.groupBy("factor", "pattern").agg(F.count(F.lit(1)).alias("n"))
    n_total = model.population.agg(F.count(F.lit(1))).scalar()
    seen = students.groupBy("factor").agg(F.count(F.lit(1)).alias("seen"))
    blank = members.join(seen, "factor", "left").select(
        "factor",
        F.array_join(F.transform("features", lambda f: F.lit(NOT_TAKEN)), SEP).alias("pattern"),
        (n_total - F.coalesce(F.col("seen"), F.lit(0))).alias("n"),
    )
    all_counts = counts.unionByName(blank.where(F.col("n") > 0))
    return students, all_counts, blank.select("factor", F.col("pattern").alias("blank"))


# ---------------------------------------------------------------- EM


FIT_SCHEMA = (
    "factor string, trial int, pattern string, n long, cluster int, posterior double, "
    "loglik double, n_params int, purity_ok boolean, size_ok boolean, converged boolean, iterations int"
)


def _fit_trial(k: int, seed: int, max_iter: int, tol: float, min_purity: float, min_size: float):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        # Starts are drawn by position, so the order of the rows must not matter.
        pdf = pdf.sort_values("pattern")
        factor = str(pdf["factor"].iloc[0])
        trial = int(pdf["trial"].iloc[0])
        patterns = pdf["pattern"].tolist()
        counts = pdf["n"].to_numpy(dtype=np.float64)
        cols = list(zip(*[p.split(SEP) for p in patterns]))
        codes = []
        for col in cols:
            levels, inv = np.unique(np.array(col, dtype=object), return_inverse=True)
            codes.append((inv, len(levels)))
        rng = np.random.RandomState((seed * 1_000_003 + trial * 7919 + zlib.crc32(factor.encode())) % (2**32))
        n_pat = len(patterns)
        resp = rng.dirichlet(np.ones(k), size=n_pat)
        total = counts.sum()
        prev = -np.inf
        it = 0
        converged = False
        loglik = -np.inf
        for it in range(1, max_iter + 1):
            w = resp * counts[:, None]
            nk = w.sum(axis=0) + 1e-12
            log_pi = np.log(nk / total)
            log_lik = np.tile(log_pi, (n_pat, 1))
            for inv, r in codes:
                table = np.zeros((r, k))
                np.add.at(table, inv, w)
                theta = (table + 1e-9) / (nk + r * 1e-9)
                log_lik += np.log(theta[inv])
            m = log_lik.max(axis=1, keepdims=True)
            z = np.exp(log_lik - m)
            s = z.sum(axis=1, keepdims=True)
            resp = z / s
            loglik = float((counts * (m[:, 0] + np.log(s[:, 0]))).sum())
            if loglik - prev < tol * max(1.0, abs(loglik)):
                converged = True
                break
            prev = loglik
        assigned = resp.argmax(axis=1)
        purity_ok, size_ok = True, True
        for c in range(k):
            mask = assigned == c
            size = counts[mask].sum()
            if size / total < min_size:
                size_ok = False
            if size > 0 and (counts[mask] * resp[mask, c]).sum() / size < min_purity:
                purity_ok = False
        n_params = (k - 1) + k * sum(r - 1 for _, r in codes)
        rows = {
            "factor": np.repeat(factor, n_pat * k),
            "trial": np.repeat(trial, n_pat * k),
            "pattern": np.repeat(np.array(patterns, dtype=object), k),
            "n": np.repeat(counts.astype(np.int64), k),
            "cluster": np.tile(np.arange(1, k + 1), n_pat),
            "posterior": resp.reshape(-1),
            "loglik": loglik,
            "n_params": n_params,
            "purity_ok": purity_ok,
            "size_ok": size_ok,
            "converged": converged,
            "iterations": it,
        }
        return pd.DataFrame(rows)

    return fit


def latent_class_trials(
    counts: DataFrame,
    k: int = 3,
    trials: int = 10,
    seed: int = 31,
    max_iter: int = 500,
    tol: float = 1e-9,
    min_purity: float = 0.85,
    min_size: float = 0.05,
) -> DataFrame:
    """EM fits of every factor for ``trials`` seeds: pattern posteriors and trial scores.

    ``score`` is BIC (``-2 loglik + params ln N``); a trial that breaks the
    purity or size limits, or has not converged after ``max_iter`` steps, scores the
    largest double and is not accepted.
    """
    expanded = counts.select("factor", "pattern", "n", F.explode(F.sequence(F.lit(1), F.lit(trials))).alias("trial"))
    fitted = expanded.groupBy("factor", "trial").applyInPandas(
        _fit_trial(k, seed, max_iter, tol, min_purity, min_size), FIT_SCHEMA
    )
    n_total = F.sum("n").over(_per_trial_window()) / k
    scored = fitted.withColumn("_pop", n_total)
    bic = -2 * F.col("loglik") + F.col("n_params") * F.log(F.col("_pop"))
    accepted = F.col("purity_ok") & F.col("size_ok") & F.col("converged")
    return scored.withColumn("accepted", accepted).withColumn(
        "score", F.when(accepted, bic).otherwise(F.lit(MAX_DOUBLE))
    ).drop("_pop")


def _per_trial_window():
    return Window.partitionBy("factor", "trial")


def select_trials(fits: DataFrame) -> DataFrame:
    """Best trial per factor: lowest score, ties to the lower trial number."""
    per_trial = fits.groupBy("factor", "trial").agg(
        F.first("score").alias("score"), F.first("accepted").alias("accepted"),
        F.first("loglik").alias("loglik"), F.first("n_params").alias("n_params"),
        F.first("iterations").alias("iterations"),
    )
    best = per_trial.groupBy("factor").agg(F.min(F.struct("score", "trial")).alias("b"))
    chosen = per_trial.join(best.select("factor", F.col("b.trial").alias("trial")), ["factor", "trial"])
    return chosen


def best_fit(fits: DataFrame) -> DataFrame:
    """Pattern posteriors of the selected trial of each factor."""
    chosen = select_trials(fits).select("factor", "trial")
    return fits.join(chosen, ["factor", "trial"], "left_semi")


def cluster_assignments(
    students: DataFrame, blanks: DataFrame, fit: DataFrame, population: DataFrame, factors: list[str]
) -> DataFrame:
    """Most probable class per student and factor with its posterior, and the class's share.

    ``accepted`` is false where every trial of the factor broke a limit and the
    least bad one stands in.
    """
    best = fit.groupBy("factor", "pattern").agg(
        F.min(F.struct((-F.col("posterior")).alias("neg"), F.col("cluster"))).alias("b"), F.first("accepted").alias("accepted")
    ).select("factor", "pattern", F.col("b.cluster").alias("cluster"), (-F.col("b.neg")).alias("posterior"), "accepted")
    everyone = population.select("student_id", F.explode(F.array(*[F.lit(f) for f in factors])).alias("factor"))
    with_pattern = everyone.join(students, ["factor", "student_id"], "left").join(F.broadcast(blanks), "factor", "left")
    with_pattern = with_pattern.select("factor", "student_id", F.coalesce("pattern", "blank").alias("pattern"))
    assigned = with_pattern.join(best, ["factor", "pattern"])
    shares = assigned.groupBy("factor", "cluster").agg(F.count(F.lit(1)).alias("_n"))
    totals = assigned.groupBy("factor").agg(F.count(F.lit(1)).alias("_t"))
    shares = shares.join(totals, "factor").select("factor", "cluster", (F.col("_n") / F.col("_t")).alias("cluster_share"))
    return assigned.join(shares, ["factor", "cluster"]).select(
        "factor", "student_id", "cluster", "posterior", "cluster_share", "accepted"
    )


def cluster_purity(fit: DataFrame) -> DataFrame:
    """Mean posterior of each class among students assigned to each class.

    Rows with ``assigned = cluster`` give the purity; the others the
    neighbourhood. ``average_purity`` weights purities by class size.
    """
    best = fit.groupBy("factor", "pattern").agg(
        F.min(F.struct((-F.col("posterior")).alias("neg"), F.col("cluster"))).alias("b"), F.first("n").alias("n")
    ).select("factor", "pattern", "n", F.col("b.cluster").alias("assigned"))
    joined = fit.join(best.drop("n"), ["factor", "pattern"])
    per = joined.groupBy("factor", "assigned", "cluster").agg(
        F.sum("n").alias("size"), (F.sum(F.col("n") * F.col("posterior")) / F.sum("n")).alias("mean_posterior"),
        F.first("accepted").alias("accepted"),
    )
    pure = per.where(F.col("assigned") == F.col("cluster"))
    avg = pure.groupBy("factor").agg((F.sum(F.col("size") * F.col("mean_posterior")) / F.sum("size")).alias("average_purity"))
    return per.join(avg, "factor").select(
        "factor", "assigned", "cluster", F.col("size").cast("bigint").alias("n_students"), "mean_posterior", "average_purity", "accepted"
    )


def model_fit_indices(fit: DataFrame, counts: DataFrame, k: int) -> DataFrame:
    """Table fit ``(H_indep - H_model) / (H_indep - H_joint)``, deviance
    ``2 N ln2 (H_model - H_joint)`` and cells per state ``fit * prod(r) / k``.

    Entropies are in bits over the pattern distribution: H_joint of the observed
    patterns, H_indep the sum of the features' marginal entropies, H_model the
    cross-entropy of the patterns under the fitted mixture.
    """
    pat = counts.withColumn("states", F.split("pattern", r"\|"))
    totals = pat.groupBy("factor").agg(F.sum("n").alias("pop_size"))
    pj = pat.join(totals, "factor")
    h_joint = pj.groupBy("factor").agg((-F.sum(F.col("n") / F.col("pop_size") * F.log2(F.col("n") / F.col("pop_size")))).alias("h_joint"))
    cells = pj.select("factor", "n", "pop_size", F.posexplode("states").alias("pos", "state"))
    marg = cells.groupBy("factor", "pos", "state").agg(F.sum("n").alias("m"), F.first("pop_size").alias("pop_size"))
    h_indep = marg.groupBy("factor").agg((-F.sum(F.col("m") / F.col("pop_size") * F.log2(F.col("m") / F.col("pop_size")))).alias("h_indep"))
    r = marg.groupBy("factor", "pos").agg(F.count(F.lit(1)).alias("r")).groupBy("factor").agg(
        F.exp(F.sum(F.log("r"))).alias("prod_r")
    )
    # The fitted log-likelihood per student (natural log) is the cross-entropy of the patterns.
    ll = fit.groupBy("factor").agg(F.first("loglik").alias("loglik"), F.first("accepted").alias("accepted"))
    out = (
        h_joint.join(h_indep, "factor").join(r, "factor").join(ll, "factor").join(totals, "factor")
        .withColumn("h_model", -F.col("loglik") / F.col("pop_size") / F.log(F.lit(2.0)))
    )
    denom = F.col("h_indep") - F.col("h_joint")
    table_fit = F.when(denom != 0, (F.col("h_indep") - F.col("h_model")) / denom)
    out = out.withColumn("table_fit", table_fit)
    return out.select(
        "factor",
        F.lit(k).alias("k"),
        F.col("pop_size").cast("bigint").alias("n_students"),
        "h_joint",
        "h_indep",
        "h_model",
        "table_fit",
        (2 * F.col("pop_size") * F.log(F.lit(2.0)) * (F.col("h_model") - F.col("h_joint"))).alias("deviance"),
        (F.col("table_fit") * F.col("prod_r") / k).alias("cells_per_state"),
        "accepted",
    )


def latent_factor_features(model: StateModel, groups: DataFrame, assignments: DataFrame) -> DataFrame:
    """Module states with each multi-module group replaced by its latent class.

    Features in groups of one keep their own state; each group of two or more
    becomes one variable named after its factor, with state ``C<cluster>`` for
    every student of the population.
    """
    single = groups.where(F.col("factor_size") == 1).select("feature")
    kept = model.states.join(single, "feature", "left_semi")
    multi = groups.where(F.col("factor_size") > 1).select("factor").distinct()
    latent = assignments.join(multi, "factor", "left_semi").join(model.population, "student_id").select(
        "student_id", F.col("factor").alias("feature"), F.concat(F.lit("C"), F.col("cluster").cast("string")).alias("state"), "class"
    )
    return kept.select("student_id", "feature", "state", "class").unionByName(latent)
