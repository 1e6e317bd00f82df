"""Choosing how many latent classes a module group has.

For every group of modules and every number of classes, a mixture is fitted by EM
from many starts, and the Bayesian information criterion picks the number. Starts are
independent fits, so all groups run side by side: a small group in one task with all of
its starts, a large one in several tasks. Half of the starts are random, and the others
split a class of the best fit with one class less. One of those splits it into equal
halves, which fits as well as before, so the likelihood never falls as classes are added.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.plans.latent import SEP
from cohortlab.sources.store import write_table

CLASS_COUNTS = (2, 3, 4, 5)
STARTS = 32
MAX_STEPS = 2000
#: EM stops when a step gains less than this part of the log-likelihood.
TOLERANCE = 1e-9

#: Patterns times starts that are fitted at once; a group with more patterns has each start fitted alone.
PATTERNS_AT_ONCE = 4096
#: Tasks for the fits of all groups, at most. The rows are small and only the fits take time.
MOST_TASKS = 200

FIT_SCHEMA = "factor string, start int, log_likelihood double, model array<double>"


class Mixture:
    """Mixtures over the distinct state patterns of one group, weighted by their students.

    Within a class the features are independent. A model has one row per class: the
    share of the class, then its chance of every state of every feature. Several starts
    are fitted at once, so models (start, class, chance) and class probabilities (start,
    class, pattern) have the start as first axis.
    """

    def __init__(self, patterns: Iterable[str], students: Iterable[int]):
        states = np.array([pattern.split(SEP) for pattern in patterns], object)
        shown = [column[:, None] == np.unique(column)[None] for column in states.T]
        # Every pattern shows its class, so the first column stands for the share.
        self.shown = np.hstack([np.ones((len(states), 1)), *shown])
        self.students = np.asarray(students, np.float64)

    def expect(self, models: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class probabilities of every pattern, and the log-likelihood of all students."""
        # States that a class never shows get a chance too small to matter instead of 0.
        logs = np.log(np.maximum(models, 1e-200))
        weights = (logs.reshape(-1, logs.shape[2]) @ self.shown.T).reshape(*logs.shape[:2], -1)
        top = weights.max(axis=1)
        weights -= top[:, None]
        np.exp(weights, out=weights)
        total = weights.sum(axis=1)
        weights /= total[:, None]
        return weights, (top + np.log(total)) @ self.students

    def maximise(self, classes: np.ndarray) -> np.ndarray:
        weights = classes * self.students
        models = (weights.reshape(-1, weights.shape[2]) @ self.shown).reshape(*weights.shape[:2], -1)
        size = models[:, :, :1].copy()
        models /= np.maximum(size, 1e-200)
        models[:, :, :1] = size / self.students.sum()
        return models

    def fit(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihoods and models that EM reaches from some class probabilities.

        Each start stops by itself, and the others go on without it.
        """
        models = self.maximise(classes)
        reached, found = np.full(len(models), -np.inf), models.copy()
        running = np.arange(len(models))
        for _ in range(MAX_STEPS):
            classes, likelihood = self.expect(models)
            going = likelihood - reached[running] > TOLERANCE * np.abs(likelihood)
            reached[running], found[running] = likelihood, models
            if not going.all():
                running, classes = running[going], classes[going]
                if not len(running):
                    break
            models = self.maximise(classes)
        return reached, found

    def start(self, number: int, classes: int, model: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Class probabilities to start from, given the best model with one class less."""
        if classes == 1:
            return np.ones((1, len(self.students)))
        if number >= STARTS // 2:
            return rng.dirichlet(np.full(classes, 0.3), len(self.students)).T
        before = self.expect(model[None])[0][0]
        split = before[number % (classes - 1)]
        half = rng.random(len(split)) if number else np.full(len(split), 0.5)
        return np.vstack([np.delete(before, number % (classes - 1), axis=0), split * half, split * (1 - half)])


def _fit_starts(classes: int):
    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                mixture = Mixture(row.patterns, row.students)
                before = np.reshape(row.model, (max(1, classes - 1), -1))
                begin = [
                    mixture.start(start, classes, before, np.random.default_rng([zlib.crc32(row.factor.encode()), classes, start]))
                    for start in row.starts
                ]
                reached, models = mixture.fit(np.stack(begin))
                yield pd.DataFrame({
                    "factor": row.factor, "start": row.starts, "log_likelihood": reached, "model": list(models.reshape(len(models), -1)),
                })

    return fit


def class_counts(patterns: DataFrame, groups: DataFrame, numbers: Iterable[int] = CLASS_COUNTS) -> DataFrame:
    """Fit and criterion of every group of modules for each number of classes.

    Takes (factor, pattern, n), the students of each distinct state pattern, and
    (factor, feature). Returns (factor, k, features, log_likelihood, n_parameters, bic,
    chosen); ``chosen`` marks a group's smallest criterion, ties to fewer classes.
    A group has at most as many patterns as its states allow, however many students
    there are, so one row holds them all. The order of rows changes nothing.
    """
    features = groups.groupBy("factor").agg(F.sort_array(F.collect_list("feature")).alias("features"))
    ordered = patterns.groupBy("factor").agg(F.sort_array(F.collect_list(F.struct("pattern", "n"))).alias("rows"))
    problems = write_table(
        ordered.select("factor", F.col("rows.pattern").alias("patterns"), F.col("rows.n").alias("students")),
        "stages/class_count_patterns",
    )
    each = problems.select("factor", F.explode("patterns").alias("pattern"))
    shown = each.select("factor", F.posexplode(F.split("pattern", "\\" + SEP)).alias("place", "state")).distinct()
    free = shown.groupBy("factor").agg((F.count(F.lit(1)) - F.countDistinct("place")).alias("free"))
    best = problems.select("factor", F.array().cast("array<double>").alias("model"))
    at_once = F.greatest(F.lit(1), F.floor(F.lit(PATTERNS_AT_ONCE) / F.size("patterns"))).cast("int")
    n_tasks = min(MOST_TASKS, problems.agg(F.sum(F.ceil(F.lit(STARTS) / at_once))).first()[0] or 1)
    reached = []
    for classes in range(1, max(numbers) + 1):
        last = F.lit(STARTS - 1 if classes > 1 else 0)
        first = F.explode(F.sequence(F.lit(0), last, at_once)).alias("first")
        tasks = problems.join(best, "factor").select("*", at_once.alias("at_once"), first)
        tasks = tasks.withColumn("starts", F.sequence("first", F.least(last, F.col("first") + F.col("at_once") - 1)))
        dealt = tasks.repartition(n_tasks, "factor", "first")
        fits = write_table(dealt.mapInPandas(_fit_starts(classes), FIT_SCHEMA), "stages/class_count_fits")
        order = F.struct("log_likelihood", -F.col("start"))
        best = fits.groupBy("factor").agg(F.max_by(F.struct("log_likelihood", "model"), order).alias("best")).select("factor", "best.*")
        if classes in numbers:
            reached.append(best.select("factor", F.lit(classes).alias("k"), "log_likelihood"))
        best = best.drop("log_likelihood")
    rows = reached[0]
    for more in reached[1:]:
        rows = rows.unionByName(more)

    students = problems.select("factor", F.aggregate("students", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    n_parameters = F.col("k") - 1 + F.col("k") * F.col("free")
    scored = (
        rows.join(free, "factor").join(students, "factor").join(features, "factor")
        .withColumn("n_parameters", n_parameters.cast("bigint"))
        .withColumn("bic", F.col("n_parameters") * F.log("n") - 2 * F.col("log_likelihood"))
    )
    scored = write_table(scored, "stages/class_count_scores")
    chosen = scored.groupBy("factor").agg(F.min(F.struct("bic", "k"))["k"].alias("_k"))
    return scored.join(chosen, "factor").select(
        "factor", "k", "features", "log_likelihood", "n_parameters", "bic", (F.col("k") == F.col("_k")).alias("chosen")
    )
