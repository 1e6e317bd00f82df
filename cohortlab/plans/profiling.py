"""Categorical profiling of module states against the outcome class.

``states`` holds one row per (student, feature) with an observed band; every
other pair of the population is the not-taken state ``*``. Counts of ``*`` are
class sizes minus observed counts, so no students x features table is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import format_number
from cohortlab.functions.stats import chi2_sf, xlog2
from cohortlab.plans.matrix import banded_matrix, feature_support

NOT_TAKEN = "*"
ALL_CLASSES = "(all)"
STATE_SUPPORT = 200


class StateModel:
    """Module states of a population: ``states`` (student_id, feature, state, class)
    and ``population`` (student_id, class), one row per student."""

    def __init__(self, states: DataFrame, population: DataFrame):
        self.states = states
        self.population = population

    def class_sizes(self) -> DataFrame:
        return self.population.groupBy("class").agg(F.count(F.lit(1)).alias("size"))

    def class_list(self) -> list[str]:
        """The outcome classes, as labels only; their number does not grow with the students."""
        return sorted(r["class"] for r in self.class_sizes().select("class").collect())

    def n_students(self) -> F.Column:
        """Population size as a scalar subquery."""
        return self.population.agg(F.count(F.lit(1)).alias("pop_size")).scalar()


def module_states(matrix: DataFrame, support: int = STATE_SUPPORT) -> StateModel:
    """States of well-supported modules from a labelled matrix (discontinued kept).

    Features need ``support`` matrix students; the band is the state, and the
    bands ``NA`` or null count as not taken. The population is every student of
    the matrix, also those left without a kept feature.
    """
    kept = feature_support(matrix).where(F.col("support") >= support).select("cohort", "feature")
    banded = banded_matrix(matrix).join(kept, ["cohort", "feature"], "left_semi")
    states = banded.where(F.col("band").isNotNull() & (F.col("band") != "NA")).select(
        "student_id", "feature", F.col("band").alias("state"), F.col("target").alias("class")
    )
    population = matrix.groupBy("student_id").agg(F.first("target").alias("class"))
    return StateModel(states, population)


def state_distributions(model: StateModel) -> DataFrame:
    """Counts of state by class per feature, ``*`` included, with shares in the
    class and overall. Every class of the population appears for every state."""
    classes = model.class_list()
    sizes = model.class_sizes()
    observed = model.states.groupBy("feature", "class", "state").agg(F.count(F.lit(1)).alias("n"))
    feature_states = model.states.select("feature", "state").distinct().unionByName(
        model.states.select("feature").distinct().withColumn("state", F.lit(NOT_TAKEN))
    )
    grid = feature_states.select("feature", "state", F.explode(F.array(*[F.lit(c) for c in classes])).alias("class"))
    obs_per_class = observed.groupBy("feature", "class").agg(F.sum("n").alias("n_obs"))
    joined = (
        grid.join(observed, ["feature", "class", "state"], "left")
        .join(obs_per_class, ["feature", "class"], "left")
        .join(F.broadcast(sizes), "class")
    )
    n = F.when(
        F.col("state") == NOT_TAKEN, F.col("size") - F.coalesce(F.col("n_obs"), F.lit(0))
    ).otherwise(F.coalesce(F.col("n"), F.lit(0)))
    counted = joined.select("feature", "class", "state", n.cast("bigint").alias("n"), "size")
    total_n = model.n_students()
    state_total = counted.groupBy("feature", "state").agg(F.sum("n").alias("_state_n"))
    out = counted.join(state_total, ["feature", "state"]).withColumn("pop_size", total_n)
    return out.select(
        "feature",
        "class",
        "state",
        "n",
        (F.col("n") / F.col("size")).alias("class_share"),
        (F.col("_state_n") / F.col("pop_size")).alias("overall_share"),
    )


def _information(cells: DataFrame, key: list[str], cls: str = "class") -> DataFrame:
    """``I`` in bits and class entropy within observed rows, per key.

    ``cells``: key columns, ``cls``, ``state`` and count ``n`` of observed states only.
    """
    tot = cells.groupBy(*key).agg(F.sum("n").alias("_t"))
    ps = cells.groupBy(*key, "state").agg(F.sum("n").alias("_s"))
    pc = cells.groupBy(*key, cls).agg(F.sum("n").alias("_c"))
    j = cells.join(tot, key).join(ps, key + ["state"]).join(pc, key + [cls])
    term = xlog2(F.col("n") / F.col("_t"), (F.col("_s") / F.col("_t")) * (F.col("_c") / F.col("_t")))
    info = j.groupBy(*key).agg(F.sum(term).alias("I"), F.first("_t").alias("n_observed"))
    ent = pc.join(tot, key).groupBy(*key).agg((-F.sum(xlog2(F.col("_c") / F.col("_t")))).alias("H"))
    return info.join(ent, key)


def mutual_information_ranking(dist: DataFrame, n_total: F.Column, k: int) -> DataFrame:
    """MI of each feature's observed state with the class, scaled by the observed
    share; normalised by ``log2 k``, relative to the class entropy, as a share
    of the largest MI, and ranked."""
    observed = dist.where((F.col("state") != NOT_TAKEN) & (F.col("n") > 0))
    info = _information(observed, ["feature"])
    features = dist.select("feature").distinct()
    info = features.join(info, "feature", "left").withColumn("pop_size", n_total)
    mi = F.coalesce(F.col("n_observed") / F.col("pop_size") * F.col("I"), F.lit(0.0))
    out = info.select(
        "feature", F.coalesce(F.col("n_observed"), F.lit(0)).cast("bigint").alias("n_observed"), mi.alias("mi"), "H"
    )
    log2k = F.log2(F.lit(float(k))) if k > 0 else F.lit(None)
    out = out.withColumn("_top", out.agg(F.max("mi")).scalar())
    w = Window.orderBy(F.desc("mi"), F.asc("feature"))
    return out.select(
        "feature",
        "n_observed",
        "mi",
        F.when(log2k != 0, F.col("mi") / log2k).alias("mi_normalised"),
        F.when(F.col("H") != 0, F.col("mi") / F.col("H")).alias("mi_relative"),
        F.when(F.col("_top") != 0, F.col("mi") / F.col("_top")).alias("significance"),
        F.row_number().over(w).alias("rank"),
    )


def g_test(ranking: DataFrame, dist: DataFrame, n_total: F.Column, k: int) -> DataFrame:
    """G statistic ``2 N ln2 MI``, degrees of freedom ``(k-1)(r-1)`` with ``r`` the
    states that occur (``*`` included), and the chi-square tail p-value."""
    r = (
        dist.groupBy("feature", "state")
        .agg(F.sum("n").alias("t"))
        .where(F.col("t") > 0)
        .groupBy("feature")
        .agg(F.count(F.lit(1)).alias("r"))
    )
    out = ranking.select("feature", "mi").join(r, "feature").withColumn("pop_size", n_total)
    g = 2 * F.col("pop_size") * F.log(F.lit(2.0)) * F.col("mi")
    dfree = ((k - 1) * (F.col("r") - 1)).cast("int")
    out = out.select("feature", g.alias("g"), dfree.alias("df"))
    return out.withColumn("p_value", F.when(F.col("df") > 0, chi2_sf(F.col("g"), F.col("df"))))


def binary_mutual_information(dist: DataFrame, n_total: F.Column, classes: list[str]) -> DataFrame:
    """MI of each feature with each class against all the others (observed rows, bits)."""
    observed = dist.where((F.col("state") != NOT_TAKEN) & (F.col("n") > 0))
    per_target = observed.select(
        "feature", "state", "n", "class", F.explode(F.array(*[F.lit(c) for c in classes])).alias("target")
    )
    per_target = per_target.withColumn("side", F.col("class") == F.col("target"))
    cells = per_target.groupBy("feature", "target", "state", "side").agg(F.sum("n").alias("n"))
    info = _information(cells, ["feature", "target"], cls="side")
    grid = dist.select("feature").distinct().select(
        "feature", F.explode(F.array(*[F.lit(c) for c in classes])).alias("target")
    )
    out = grid.join(info, ["feature", "target"], "left").withColumn("pop_size", n_total)
    mi = F.coalesce(F.col("n_observed") / F.col("pop_size") * F.col("I"), F.lit(0.0))
    return out.select("feature", F.col("target").alias("class"), mi.alias("mi"))


def _with_all_class(dist: DataFrame) -> DataFrame:
    """Per-class shares plus the whole population as class ``(all)``."""
    per_class = dist.select("feature", "class", "state", "class_share", "overall_share")
    overall = dist.select("feature", "state", "overall_share").distinct().select(
        "feature", F.lit(ALL_CLASSES).alias("class"), "state", F.col("overall_share").alias("class_share"), "overall_share"
    )
    return per_class.unionByName(overall)


def class_profiles(dist: DataFrame) -> DataFrame:
    """Modal state per feature and class (ties to the smallest state), its share,
    and its Bayes factor ``log2(class share / overall share)``."""
    rows = _with_all_class(dist)
    best = rows.groupBy("feature", "class").agg(
        F.min(F.struct((-F.col("class_share")).alias("neg"), "state", "overall_share")).alias("b")
    )
    share = -F.col("b.neg")
    bf = (
        F.when(F.col("class") == ALL_CLASSES, F.lit(0.0))
        .when((share > 0) & (F.col("b.overall_share") > 0), F.log2(share / F.col("b.overall_share")))
    )
    return best.select(
        "feature", "class", F.col("b.state").alias("modal_state"), share.alias("modal_share"), bf.alias("bayes_factor")
    )


def max_variations(dist: DataFrame) -> DataFrame:
    """States whose class share rises and falls most against the overall share."""
    diff = F.col("class_share") - F.col("overall_share")
    per = dist.groupBy("feature", "class").agg(
        F.min(F.struct((-diff).alias("neg"), F.col("state"))).alias("up"),
        F.min(F.struct(diff.alias("d"), F.col("state"))).alias("down"),
    )
    return per.select(
        "feature",
        "class",
        F.col("up.state").alias("rise_state"),
        (-F.col("up.neg")).alias("rise"),
        F.col("down.state").alias("fall_state"),
        (-F.col("down.d")).alias("fall"),
    )


def equal_width_bins(matrix: DataFrame, bins: int = 5) -> DataFrame:
    """Five equal-width, right-closed bins per feature between its lowest and
    highest mark (marks 0-100 only), labelled like ``<=56.4 (3/5)``."""
    rows = matrix.where((F.col("value") >= 0) & (F.col("value") <= 100))
    bounds = rows.groupBy("cohort", "feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    joined = rows.join(bounds, ["cohort", "feature"])

    def edge(k: int) -> F.Column:
        return F.col("lo") + F.lit(k) * (F.col("hi") - F.col("lo")) / bins

    chosen = None
    for k in range(1, bins + 1):
        cond = F.col("value") <= edge(k)
        chosen = F.when(cond, F.lit(k)) if chosen is None else chosen.when(cond, F.lit(k))
    chosen = chosen.otherwise(F.lit(bins))
    out = joined.withColumn("bin", chosen)
    edge_of_bin = F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins
    label = F.concat(
        F.lit("<="), format_number(edge_of_bin, 3), F.lit(" ("), F.col("bin").cast("string"), F.lit(f"/{bins})")
    )
    return out.select("cohort", "student_id", "feature", "bin", label.alias("label"))


def class_feature_means(matrix: DataFrame, support: int = STATE_SUPPORT) -> DataFrame:
    """Mean best mark per well-supported feature and class, and over all classes."""
    kept = feature_support(matrix).where(F.col("support") >= support).select("cohort", "feature")
    rows = matrix.join(kept, ["cohort", "feature"], "left_semi").where(
        (F.col("value") >= 0) & (F.col("value") <= 100)
    )
    per = rows.groupBy("cohort", "feature", F.col("target").alias("class")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean_value")
    )
    overall = rows.groupBy("cohort", "feature").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean_value"))
    return per.unionByName(overall.withColumn("class", F.lit(ALL_CLASSES)))
