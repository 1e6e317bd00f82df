"""Bayesian network learning over module states: pairwise information,
Chow-Liu dependency trees, tree-augmented naive Bayes, conditional tables
and classifiers.

Every student has a state on every kept feature; ``*`` (not taken) is implied
by a missing row. Counts involving ``*`` come from marginals:
n(x, *) = n(x) - sum_y n(x, y), and so on, so only observed pairs are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.pairs import MOST_TASKS, index_states, pair_counts, pair_information
from cohortlab.operators.trees import maximum_spanning_forest, orient_tree
from cohortlab.plans.profiling import NOT_TAKEN, StateModel
from cohortlab.sources import store

TARGET_NODE = "Target"
ONE_CLASS = ""
#: Contingency tables, one for each feature pair and class, that a task adds up at a time.
TABLES_PER_TASK = 20_000


class PairTables:
    """Full contingency tables (``*`` included) of every kept feature pair,
    either over all students or within each class."""

    def __init__(self, model: StateModel, conditional: bool):
        self.model = model
        self.conditional = conditional
        states = model.states
        population = model.population
        if not conditional:
            states = states.withColumn("class", F.lit(ONE_CLASS))
            population = population.withColumn("class", F.lit(ONE_CLASS))
        self.states = states
        self.classes = sorted(model.class_list()) if conditional else [ONE_CLASS]
        self.sizes = population.groupBy("class").agg(F.count(F.lit(1)).alias("size"))
        self.features = model.states.select("feature").distinct()
        self._marginals = None
        self._cells = None

    def marginals(self) -> DataFrame:
        """(class, feature, state, n) for observed states and ``*``, per class (written once)."""
        if self._marginals is None:
            self._marginals = store.write_table(self._build_marginals(), "stages/pair_marginals")
        return self._marginals

    def cells(self) -> DataFrame:
        """(class, a, b, x, y, n, nx, ny): joint and marginal counts per pair, ``*``
        included (written once; every later use reads the written table)."""
        if self._cells is None:
            self._cells = store.write_table(self._build_cells(), "stages/pair_cells")
        return self._cells

    def _build_marginals(self) -> DataFrame:
        obs = self.states.groupBy("class", "feature", "state").agg(F.count(F.lit(1)).alias("n"))
        tot = obs.groupBy("class", "feature").agg(F.sum("n").alias("t"))
        grid = self.features.select(
            "feature", F.explode(F.array(*[F.lit(c) for c in self.classes])).alias("class")
        ).join(F.broadcast(self.sizes), "class")
        star = grid.join(tot, ["class", "feature"], "left").select(
            "class", "feature", F.lit(NOT_TAKEN).alias("state"), (F.col("size") - F.coalesce(F.col("t"), F.lit(0))).alias("n")
        )
        return obs.unionByName(star)

    def pairs(self) -> DataFrame:
        """All unordered kept feature pairs (a < b), made by an equi-join on ranks."""
        # The kept features are few (bounded by the support threshold); one ordered window ranks them.
        ranked = self.features.withColumn("r", F.row_number().over(Window.orderBy("feature")))
        n = ranked.count()
        left = ranked.where(F.col("r") < n).select(
            F.col("feature").alias("a"), F.explode(F.sequence(F.col("r") + 1, F.lit(n))).alias("r2")
        )
        right = ranked.select(F.col("feature").alias("b"), F.col("r").alias("r2"))
        return left.join(F.broadcast(right), "r2").select("a", "b")

    def _build_cells(self) -> DataFrame:
        """All cells from one shuffle by feature pair.

        A pair's cells start from its marginals, as if no student had a state on both
        features. Every count of two observed states then moves students there from the
        cells with ``*``. Marginals are few rows per feature, so they are broadcast.
        """
        states = self.states
        counts = pair_counts(states, index_states(states), self.classes, states.count())
        observed = counts.select(
            "class", F.col("feature_i").alias("a"), F.col("feature_j").alias("b"),
            F.col("state_i").alias("x"), F.col("state_j").alias("y"), "n",
        )
        marg = self.marginals()
        ma = marg.select("class", F.col("feature").alias("a"), F.col("state").alias("x"), F.col("n").alias("nx"))
        mb = marg.select("class", F.col("feature").alias("b"), F.col("state").alias("y"), F.col("n").alias("ny"))
        star = F.lit(NOT_TAKEN)
        # With no student on both features, n(*, *) = n(a = *) + n(b = *) - size; each side brings its part.
        from_a = ma.join(F.broadcast(self.sizes), "class").select(
            "class", "a", "x", star.alias("y"), (F.col("nx") - F.when(F.col("x") == star, F.col("size")).otherwise(0)).alias("n")
        )
        from_b = mb.select("class", "b", star.alias("x"), "y", F.col("ny").alias("n"))
        pairs = self.pairs().select("a", "b", F.explode(F.array(*[F.lit(c) for c in self.classes])).alias("class"))
        cols = ["class", "a", "b", "x", "y", "n"]
        parts = (
            observed.select(*cols)
            .unionByName(pairs.join(F.broadcast(from_a), ["class", "a"]).select(*cols))
            .unionByName(pairs.join(F.broadcast(from_b), ["class", "b"]).select(*cols))
        )
        tables = self.features.count() ** 2 * len(self.classes) // 2
        dealt = parts.repartition(min(MOST_TASKS, 1 + tables // TABLES_PER_TASK), "a", "b")

        def cell(x: F.Column, y: F.Column, n: F.Column) -> F.Column:
            return F.struct(x.alias("x"), y.alias("y"), n.alias("n"))

        x, y, n = F.col("x"), F.col("y"), F.col("n")
        moved = F.array(cell(x, y, n), cell(x, star, -n), cell(star, y, -n), cell(star, star, n))
        both = (x != star) & (y != star)
        changes = dealt.select("class", "a", "b", F.explode(F.when(both, moved).otherwise(F.array(cell(x, y, n)))).alias("cell"))
        cells = changes.select("class", "a", "b", "cell.*").groupBy("class", "a", "b", "x", "y").agg(F.sum("n").alias("n"))
        return cells.join(F.broadcast(ma), ["class", "a", "x"]).join(F.broadcast(mb), ["class", "b", "y"]).select(*cols, "nx", "ny")

    def information(self) -> DataFrame:
        """(a, b, mi, n_both): (conditional) mutual information in bits per pair."""
        return pair_information(self.states, {r["class"]: r["size"] for r in self.sizes.collect()})


def feature_pair_information(model: StateModel) -> DataFrame:
    """Mutual information (bits) between the states of every pair of kept features."""
    info = PairTables(model, conditional=False).information()
    return info.select(F.col("a").alias("feature_a"), F.col("b").alias("feature_b"), "mi", "n_both")


def _spanning_tree(model: StateModel, weights: DataFrame) -> DataFrame:
    """Maximum spanning tree of (a, b, w) rooted at the smallest feature: (parent, child, w)."""
    features = model.states.select(F.col("feature").alias("node")).distinct()
    forest = maximum_spanning_forest(features, weights)
    root = features.agg(F.min("node")).scalar()
    roots = features.withColumn("root", root)
    return orient_tree(forest, roots)


def dependency_tree(model: StateModel, pair_info: DataFrame | None = None) -> DataFrame:
    """Chow-Liu tree: maximum spanning tree of pairwise MI, directed from the smallest feature."""
    info = pair_info if pair_info is not None else feature_pair_information(model)
    edges = info.select(F.col("feature_a").alias("a"), F.col("feature_b").alias("b"), F.col("mi").alias("w"))
    tree = _spanning_tree(model, edges)
    return tree.select("parent", "child", F.col("w").alias("mi"))


def tan_structure(model: StateModel) -> DataFrame:
    """Tree-augmented naive Bayes: spanning tree of class-conditional MI plus an
    edge from ``Target`` to every feature."""
    info = PairTables(model, conditional=True).information()
    tree = _spanning_tree(model, info.select("a", "b", F.col("mi").alias("w")))
    target_edges = model.states.select("feature").distinct().select(
        F.lit(TARGET_NODE).alias("parent"), F.col("feature").alias("child"), F.lit(None).cast("double").alias("weight")
    )
    return tree.select("parent", "child", F.col("w").alias("weight")).unionByName(target_edges)


def _occurring_states(tables: PairTables) -> DataFrame:
    """(feature, state, r): states that occur among all students, and their number."""
    marg = PairTables(tables.model, conditional=False).marginals()
    occurring = marg.where(F.col("n") > 0).select("feature", "state")
    r = occurring.groupBy("feature").agg(F.count(F.lit(1)).alias("r"))
    return occurring.join(r, "feature")


def _edge_counts(tables: PairTables, edges: DataFrame) -> DataFrame:
    """Counts n(class, parent=g, child=x) for every state pair of every edge, zeros included."""
    # A feature has one parent, so each state of a student meets at most one other.
    star = F.lit(NOT_TAKEN)
    rows = tables.states.select("student_id", "class", F.col("feature").alias("child"), "state")
    others = tables.states.select("student_id", F.col("feature").alias("parent"), F.col("state").alias("parent_state"))
    key = ["class", "parent", "child", "parent_state"]
    seen = (
        rows.join(F.broadcast(edges.select("parent", "child")), "child")
        .join(others, ["student_id", "parent"], "left")
        .withColumn("parent_state", F.coalesce("parent_state", star))
        .groupBy(*key, "state").agg(F.count(F.lit(1)).alias("n"))
    )
    of_parent = tables.marginals().select(
        "class", F.col("feature").alias("parent"), F.col("state").alias("parent_state"), F.col("n").alias("all")
    )
    # Whoever has the parent's state but none seen on the child has not taken it.
    rest = (
        edges.select("parent", "child").join(of_parent, "parent")
        .join(seen.groupBy(*key).agg(F.sum("n").alias("taken")), key, "left")
        .select(*key, star.alias("state"), (F.col("all") - F.coalesce("taken", F.lit(0))).alias("n"))
    )
    both = seen.unionByName(rest)
    occ = _occurring_states(tables)
    grid = (
        edges.select("parent", "child")
        .join(occ.select(F.col("feature").alias("parent"), F.col("state").alias("parent_state")), "parent")
        .join(occ.select(F.col("feature").alias("child"), F.col("state"), F.col("r")), "child")
        .select("parent", "child", "parent_state", "state", "r",
                F.explode(F.array(*[F.lit(c) for c in tables.classes])).alias("class"))
    )
    return grid.join(both, ["class", "parent", "child", "parent_state", "state"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0))
    )


def _smoothed(counts: DataFrame, group: list[str]) -> DataFrame:
    totals = counts.groupBy(*group).agg(F.sum("n").alias("_g"))
    return counts.join(totals, group).withColumn("p", (F.col("n") + 1) / (F.col("_g") + F.col("r")))


def _root_table(tables: PairTables, root: F.Column) -> DataFrame:
    occ = _occurring_states(tables)
    marg = tables.marginals()
    rows = occ.where(F.col("feature") == root).select(
        "feature", "state", "r", F.explode(F.array(*[F.lit(c) for c in tables.classes])).alias("class")
    )
    rows = rows.join(marg, ["class", "feature", "state"], "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)))
    rows = rows.join(F.broadcast(tables.sizes), "class")
    return rows.select(
        "class", F.col("feature").alias("node"), F.lit(None).cast("string").alias("parent"),
        F.lit(None).cast("string").alias("parent_state"), "state",
        ((F.col("n") + 1) / (F.col("size") + F.col("r"))).alias("p"),
    )


def conditional_tables(model: StateModel, tree: DataFrame) -> DataFrame:
    """P(state | parent state) for every tree edge, and P(state) for the root,
    with add-one smoothing over the states that occur."""
    tables = PairTables(model, conditional=False)
    edges = tree.select("parent", "child")
    counts = _edge_counts(tables, edges)
    cpt = _smoothed(counts, ["class", "parent", "child", "parent_state"]).select(
        "class", F.col("child").alias("node"), "parent", "parent_state", "state", "p"
    )
    root = model.states.agg(F.min("feature")).scalar()
    out = cpt.unionByName(_root_table(tables, root))
    return out.drop("class")


def tan_conditional_tables(model: StateModel, structure: DataFrame) -> DataFrame:
    """P(state | class, parent state) for the tree edges, P(state | class) for the
    tree root, and the class prior as node ``Target``."""
    tables = PairTables(model, conditional=True)
    edges = structure.where(F.col("parent") != TARGET_NODE).select("parent", "child")
    counts = _edge_counts(tables, edges)
    cpt = _smoothed(counts, ["class", "parent", "child", "parent_state"]).select(
        F.col("child").alias("node"), "parent", "class", "parent_state", "state", "p"
    )
    root = model.states.agg(F.min("feature")).scalar()
    root_rows = _root_table(tables, root).select("node", "parent", "class", "parent_state", "state", "p")
    n_total = tables.sizes.agg(F.sum("size")).scalar()
    prior = tables.sizes.select(
        F.lit(TARGET_NODE).alias("node"), F.lit(None).cast("string").alias("parent"),
        F.lit(None).cast("string").alias("class"), F.lit(None).cast("string").alias("parent_state"),
        F.col("class").alias("state"), (F.col("size") / n_total).alias("p"),
    )
    return cpt.unionByName(root_rows).unionByName(prior)


def _student_classes(model: StateModel, classes: list[str]) -> DataFrame:
    """One row per student and outcome class."""
    return model.population.select("student_id", F.explode(F.array(*[F.lit(c) for c in classes])).alias("class"))


def _normalise(log_scores: DataFrame, population: DataFrame) -> DataFrame:
    """Softmax of (student_id, class_label, log_score) and the predicted class."""
    top = log_scores.groupBy("student_id").agg(
        F.max("log_score").alias("_m"),
        F.min(F.struct((-F.col("log_score")).alias("neg"), F.col("class_label"))).alias("_best"),
    )
    e = log_scores.join(top, "student_id").withColumn("_e", F.exp(F.col("log_score") - F.col("_m")))
    tot = e.groupBy("student_id").agg(F.sum("_e").alias("_z"))
    out = e.join(tot, "student_id").join(population.select("student_id", F.col("class").alias("actual")), "student_id")
    return out.select(
        "student_id", "class_label", (F.col("_e") / F.col("_z")).alias("p"),
        F.col("_best.class_label").alias("predicted"), "actual",
    )


def naive_bayes_tables(model: StateModel) -> tuple[DataFrame, DataFrame, list[str]]:
    """Naive Bayes trained on the students of ``model``: ``(base, delta, classes)``.

    q(x|c) = (n(x, c) + 1) / (size(c) + r). ``base`` (class, base) is the log
    prior plus the log q of the all-``*`` student; ``delta`` (class, feature,
    state, d) is the change of log q from ``*`` to an observed state. Both are
    per class and kept feature, so they are small and broadcast when scoring.
    """
    tables = PairTables(model, conditional=True)
    occ = _occurring_states(tables)
    marg = tables.marginals()
    # ``*`` gets a row even when every student took the feature: the scores
    # below are differences from it, and it must not drop the feature.
    r = occ.select("feature", "r").distinct()
    grid = occ.select("feature", "state", "r").unionByName(
        r.select("feature", F.lit(NOT_TAKEN).alias("state"), "r")
    ).distinct()
    q = (
        grid.select("feature", "state", "r", F.explode(F.array(*[F.lit(c) for c in tables.classes])).alias("class"))
        .join(marg, ["class", "feature", "state"], "left")
        .join(F.broadcast(tables.sizes), "class")
        .select("class", "feature", "state", F.log((F.coalesce(F.col("n"), F.lit(0)) + 1) / (F.col("size") + F.col("r"))).alias("lq"))
    )
    star = q.where(F.col("state") == NOT_TAKEN).select("class", "feature", F.col("lq").alias("lq_star"))
    n_total = tables.sizes.agg(F.sum("size")).scalar()
    star_sums = star.groupBy("class").agg(F.sum("lq_star").alias("s"))
    base = tables.sizes.join(star_sums, "class", "left").select(
        "class", (F.coalesce(F.col("s"), F.lit(0.0)) + F.log(F.col("size") / n_total)).alias("base")
    )
    delta = q.where(F.col("state") != NOT_TAKEN).join(star, ["class", "feature"]).select(
        "class", "feature", "state", (F.col("lq") - F.col("lq_star")).alias("d")
    )
    return base, delta, tables.classes


def score_naive_bayes(
    base: DataFrame, delta: DataFrame, classes: list[str], states: DataFrame, population: DataFrame
) -> DataFrame:
    """Class probabilities of the ``population`` students from trained tables.

    A state that did not occur in training has no ``delta`` row and scores as
    not taken.
    """
    per = states.select("student_id", "feature", "state").join(F.broadcast(delta), ["feature", "state"])
    sums = per.groupBy("student_id", "class").agg(F.sum("d").alias("d"))
    grid = population.select("student_id", F.explode(F.array(*[F.lit(c) for c in classes])).alias("class"))
    grid = grid.join(F.broadcast(base), "class")
    scores = grid.join(sums, ["student_id", "class"], "left").select(
        "student_id", F.col("class").alias("class_label"), (F.col("base") + F.coalesce(F.col("d"), F.lit(0.0))).alias("log_score")
    )
    return _normalise(scores, population)


def predict_naive_bayes(model: StateModel) -> DataFrame:
    """Naive Bayes class probabilities for every student, trained on all of them.

    A student's log score is the all-``*`` baseline of the class plus, for each
    observed state, the change from ``*`` to that state.
    """
    base, delta, classes = naive_bayes_tables(model)
    return score_naive_bayes(base, delta, classes, model.states, model.population)


def holdout_split(model: StateModel, folds: int = 5, fold: int = 0) -> tuple[StateModel, StateModel]:
    """(training, held-out) models: a student is held out when a hash of their id
    falls in ``fold`` of ``folds``, so the split is stable across runs and machines."""
    held = F.pmod(F.xxhash64("student_id"), F.lit(folds)) == fold
    test_ids = model.population.where(held).select("student_id")
    train = StateModel(
        model.states.join(test_ids, "student_id", "left_anti"), model.population.join(test_ids, "student_id", "left_anti")
    )
    test = StateModel(
        model.states.join(test_ids, "student_id", "left_semi"), model.population.join(test_ids, "student_id", "left_semi")
    )
    return train, test


def edge_changes(states: DataFrame, edges: DataFrame, delta: DataFrame) -> DataFrame:
    """Changes (student_id, class, d) of the students' log scores over all tree edges; they add up.

    ``delta`` has the change ``d`` of every edge, class and pair of states. A state
    first counts for all children of its module as if none of them was taken. Each
    child that was taken then corrects its own edge. So there are two rows per state
    and class, however many children a module has.
    """
    untaken = delta.where(F.col("state") == NOT_TAKEN)
    alone = untaken.groupBy(F.col("parent").alias("feature"), F.col("parent_state").alias("state"), "class").agg(F.sum("d").alias("d"))
    key = ["parent", "child", "class", "parent_state"]
    corrections = delta.where(F.col("state") != NOT_TAKEN).join(untaken.select(*key, F.col("d").alias("before")), key, "left").select(
        *key, "state", (F.col("d") - F.coalesce(F.col("before"), F.lit(0.0))).alias("d")
    )
    others = states.select("student_id", F.col("feature").alias("parent"), F.col("state").alias("parent_state"))
    taken = (
        states.withColumnRenamed("feature", "child")
        .join(F.broadcast(edges), "child")
        .join(others, ["student_id", "parent"], "left")
        .withColumn("parent_state", F.coalesce("parent_state", F.lit(NOT_TAKEN)))
        .join(F.broadcast(corrections), ["parent", "child", "parent_state", "state"])
    )
    cols = ["student_id", "class", "d"]
    return states.join(F.broadcast(alone), ["feature", "state"]).select(*cols).unionByName(taken.select(*cols))


def predict_tan(model: StateModel, structure: DataFrame, cpt: DataFrame) -> DataFrame:
    """Tree-augmented naive Bayes class probabilities for every student.

    A student's log score is the baseline of the class with no module taken, plus the
    changes that their states bring to the tree edges and to the root.
    """
    edges = structure.where(F.col("parent") != TARGET_NODE).select("parent", "child")
    st = model.states.select("student_id", "feature", "state")
    edge_cpt = cpt.where(F.col("parent").isNotNull() & (F.col("node") != TARGET_NODE)).select(
        F.col("node").alias("child"), "parent", "class", "parent_state", "state", F.log("p").alias("lp")
    )
    star = edge_cpt.where((F.col("parent_state") == NOT_TAKEN) & (F.col("state") == NOT_TAKEN)).select(
        "child", "parent", "class", F.col("lp").alias("lp_star")
    )
    # Where ``*``/``*`` never occurs every student has an explicit row for the
    # edge, so a missing baseline counts as 0 and the edge is still scored.
    delta = edge_cpt.join(star, ["child", "parent", "class"], "left").select(
        "child", "parent", "class", "parent_state", "state",
        (F.col("lp") - F.coalesce(F.col("lp_star"), F.lit(0.0))).alias("d"),
    )
    root_cpt = cpt.where(F.col("parent").isNull() & (F.col("node") != TARGET_NODE)).select(
        F.col("node").alias("feature"), "class", "state", F.log("p").alias("lp")
    )
    root_star = root_cpt.where(F.col("state") == NOT_TAKEN).select("feature", "class", F.col("lp").alias("lp_star"))
    root_delta = root_cpt.join(root_star, ["feature", "class"], "left").select(
        "feature", "class", "state", (F.col("lp") - F.coalesce(F.col("lp_star"), F.lit(0.0))).alias("d")
    )
    prior = cpt.where(F.col("node") == TARGET_NODE).select(F.col("state").alias("class"), F.log("p").alias("lp"))
    base = (
        prior.join(star.groupBy("class").agg(F.sum("lp_star").alias("s1")), "class", "left")
        .join(root_star.groupBy("class").agg(F.sum("lp_star").alias("s2")), "class", "left")
        .select("class", (F.col("lp") + F.coalesce(F.col("s1"), F.lit(0.0)) + F.coalesce(F.col("s2"), F.lit(0.0))).alias("base"))
    )
    d_edges = edge_changes(st, edges, delta).groupBy("student_id", "class").agg(F.sum("d").alias("d1"))
    d_root = st.join(F.broadcast(root_delta), ["feature", "state"]).groupBy("student_id", "class").agg(F.sum("d").alias("d2"))
    grid = _student_classes(model, model.class_list()).join(F.broadcast(base), "class")
    scores = (
        grid.join(d_edges, ["student_id", "class"], "left")
        .join(d_root, ["student_id", "class"], "left")
        .select(
            "student_id", F.col("class").alias("class_label"),
            (F.col("base") + F.coalesce(F.col("d1"), F.lit(0.0)) + F.coalesce(F.col("d2"), F.lit(0.0))).alias("log_score"),
        )
    )
    return _normalise(scores, model.population)
