"""Co-occurrence counts and mutual information of every pair of features.

Each student has at most one observed state per feature. Counting pairs by a
self-join would emit every pair of a student's rows; instead each Spark task
builds one-hot matrices X (students x states) for its students and adds up
X^T X per class, one tile of states by states at a time. The caller adds up the
counts of the tasks with an ordinary aggregate.

Mutual information needs each pair's whole table at once but not afterwards. So
``pair_information`` deals the students' states out by blocks of features, and a
task turns the tables of two blocks into one number per pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.sources import store

CHUNK_STUDENTS = 4096
#: States on each side of a tile of counts.
TILE = 1024
ROWS_PER_TASK = 1_000_000

PAIR_SCHEMA = "c int, i int, j int, n long"

#: Counts of two blocks of features that a task holds, and features of a block, at most.
BLOCK_COUNTS = 4_000_000
BLOCK_FEATURES = 128
ROWS_PER_PART = 1_000_000
#: Up to so many partitions Spark writes a shuffle without sorting its rows in memory.
MOST_TASKS = 200

INFORMATION_SCHEMA = "a int, b int, mi double, n_both long"


def index_states(states: DataFrame) -> DataFrame:
    """Dense ids 0..S-1 for the distinct (feature, state) pairs.

    The table has one row per observed state of a kept feature, so ordering it
    in one window is cheap.
    """
    distinct = states.select("feature", "state").distinct()
    return distinct.withColumn("state_id", (F.row_number().over(Window.orderBy("feature", "state")) - 1).cast("int"))


def _one_hot(student: np.ndarray, state: np.ndarray, n_students: int, first: int) -> np.ndarray:
    """Students x the ``TILE`` states from ``first`` on; 1 where a student has the state."""
    x = np.zeros((n_students, TILE), dtype=np.float32)
    inside = (state >= first) & (state < first + TILE)
    x[student[inside], state[inside] - first] = 1.0
    return x


def _count_tile(student: np.ndarray, state: np.ndarray, i: int, j: int) -> np.ndarray:
    """Students with both states, for every pair of tile ``i`` and tile ``j``; ``student`` ascends from 0."""
    total = np.zeros((TILE, TILE), dtype=np.int64)
    n_students = student[-1] + 1
    for start in range(0, n_students, CHUNK_STUDENTS):
        lo, hi = np.searchsorted(student, [start, start + CHUNK_STUDENTS])
        chunk = student[lo:hi] - start, state[lo:hi], min(CHUNK_STUDENTS, n_students - start)
        left = _one_hot(*chunk, i)
        right = left if i == j else _one_hot(*chunk, j)
        total += np.rint(left.T @ right).astype(np.int64)
    return np.triu(total, k=1) if i == j else total


def _count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = pd.concat([pd.DataFrame({"sid": [], "state_id": [], "class_id": []}, dtype=np.int64), *batches])
    for klass, of_class in rows.groupby("class_id"):
        student = np.unique(of_class["sid"], return_inverse=True)[1]
        order = np.argsort(student, kind="stable")
        student, state = student[order], of_class["state_id"].to_numpy()[order]
        tiles = (np.unique(state // TILE) * TILE).tolist()
        for i, j in combinations_with_replacement(tiles, 2):
            counts = _count_tile(student, state, i, j)
            left, right = np.nonzero(counts)
            yield pd.DataFrame({"c": klass, "i": left + i, "j": right + j, "n": counts[left, right]})


def pair_counts(
    states: DataFrame,
    state_ids: DataFrame,
    classes: list[str],
    n_state_rows: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Students per class with state i on one feature and state j on another.

    Returns (class, feature_i, state_i, feature_j, state_j, n) with i < j in ``state_ids``
    order and n > 0, from each task for its own students; the rows of a pair add up.
    ``states``: (student_id, feature, state, class). ``classes`` indexes the classes.
    The number of tasks grows with the rows. A task holds its own rows and one
    tile of counts at a time, however many states and classes there are.
    """
    spark = states.sparkSession
    class_ids = spark.createDataFrame([(c, i) for i, c in enumerate(classes)], "class string, class_id int")
    indexed = (
        states.join(F.broadcast(state_ids), ["feature", "state"])
        .join(F.broadcast(class_ids), "class")
        .select(F.col("student_id").alias("sid"), "state_id", "class_id")
    )
    tasks = max(1, -(-n_state_rows // rows_per_task))
    grouped = indexed.repartition(tasks, "sid")
    counts = grouped.mapInPandas(_count_pairs, PAIR_SCHEMA)
    si = state_ids.select(F.col("state_id").alias("i"), F.col("feature").alias("feature_i"), F.col("state").alias("state_i"))
    sj = state_ids.select(F.col("state_id").alias("j"), F.col("feature").alias("feature_j"), F.col("state").alias("state_j"))
    named = counts.join(F.broadcast(class_ids.withColumnRenamed("class_id", "c")), "c")
    return named.join(F.broadcast(si), "i").join(F.broadcast(sj), "j").select(
        "class", "feature_i", "state_i", "feature_j", "state_j", "n"
    )


def _add_pairs(counts: np.ndarray, classes: int, width: int, left: tuple, right: tuple) -> None:
    """Add the students' pairs of a left and a right code; a code is state * classes + class."""
    order = np.argsort(right[0], kind="stable")
    students, states = right[0][order], right[1][order] // classes
    first = np.searchsorted(students, left[0], "left")
    n = np.searchsorted(students, left[0], "right") - first
    partner = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
    counts += np.bincount(np.repeat(left[1], n) * width + states[partner], minlength=len(counts))


def _information(joint: np.ndarray, left: np.ndarray, right: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bits of information, students with both) of each left and right feature.

    ``joint``: (feature, state, class, feature, state), the others (feature, state,
    class). State 0 is the one of students without an observed state.
    """
    bits, both = 0.0, 0
    for c, size in enumerate(sizes):
        n, nx, ny = joint[:, :, c].copy(), left[:, :, c].copy(), right[:, :, c].copy()
        both = both + n.sum(axis=(1, 3))
        nx[:, 0] = size - nx.sum(axis=1)
        ny[:, 0] = size - ny.sum(axis=1)
        n[:, :, :, 0] = nx[:, :, None] - n.sum(axis=3)
        n[:, 0] = ny[None] - n[:, 1:].sum(axis=1)
        expected = nx[:, :, None, None] * (ny / size)[None, None]
        bits = bits + (n * np.log2(np.where(n > 0, n, 1) / np.where(n > 0, expected, 1))).sum(axis=(1, 3))
    return bits / sizes.sum(), both


def _block_information(features: int, states: int, sizes: np.ndarray) -> Callable:
    """Information of the pairs of two blocks, whose parts arrive one after the other."""
    classes, width = len(sizes), features * states
    shape = (features, states, classes)

    def finish(i: int, j: int, joint: np.ndarray, left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
        tables = joint.reshape(*shape, features, states)
        bits, both = _information(tables, left.reshape(shape), right.reshape(shape), sizes)
        a, b = np.indices(bits.shape).reshape(2, -1)
        found = pd.DataFrame({"a": a + i * features, "b": b + j * features, "mi": bits.ravel(), "n_both": both.ravel()})
        return found[found["a"] < found["b"]]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, sums = None, ()
        for frame in frames:
            for row in frame.itertuples():
                if at != (row.i, row.j):
                    if at:
                        yield finish(*at, *sums)
                    at = row.i, row.j
                    sums = [np.zeros(n, np.int64) for n in (width * classes * width, width * classes, width * classes)]
                left = np.asarray(row.students_i), np.asarray(row.codes_i, np.int64)
                right = np.asarray(row.students_j), np.asarray(row.codes_j, np.int64)
                if len(left[0]) and len(right[0]):
                    _add_pairs(sums[0], classes, width, left, right)
                sums[1] += np.bincount(left[1], minlength=width * classes)
                sums[2] += np.bincount(right[1], minlength=width * classes)
        if at:
            yield finish(*at, *sums)

    return run


def pair_information(states: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """Mutual information of every pair of features within the classes, in bits.

    Returns (a, b, mi, n_both) with a < b; ``n_both`` counts the students with an
    observed state on both. ``states``: (student_id, feature, state, class); a student
    without a row for a feature has one more state there. ``sizes``: students per class.
    Each student's row is sent once per block of features, and a task holds the tables
    of two blocks, so its memory grows neither with the students nor with the features.
    """
    spark = states.sparkSession
    distinct = states.select("feature", "state").distinct()
    # One row per observed state of a kept feature: few enough to number in one window.
    numbered = distinct.withColumn("f", F.dense_rank().over(Window.orderBy("feature")) - 1).withColumn(
        "s", F.row_number().over(Window.partitionBy("feature").orderBy("state"))
    )
    numbered = store.write_table(numbered, "stages/pair_states")
    n_features, most_states = numbered.agg(F.coalesce(F.max("f") + 1, F.lit(0)), F.coalesce(F.max("s") + 1, F.lit(1))).first()
    classes = sorted(sizes)
    features = max(1, min(BLOCK_FEATURES, n_features, int(math.sqrt(BLOCK_COUNTS / max(1, len(classes))) / most_states)))
    blocks, parts = -(-n_features // features), 1 + states.count() // ROWS_PER_PART
    class_ids = spark.createDataFrame([(c, i) for i, c in enumerate(classes)], "class string, c int")
    rows = states.join(F.broadcast(numbered), ["feature", "state"]).join(F.broadcast(class_ids), "class").select(
        F.pmod(F.xxhash64("student_id"), F.lit(parts)).alias("part"),
        F.floor(F.col("f") / features).cast("int").alias("block"),
        "student_id",
        (((F.col("f") % features) * most_states + F.col("s")) * len(classes) + F.col("c")).cast("int").alias("code"),
    )
    # Every part has every block, if only as an empty list.
    every = spark.range(parts * blocks).select(
        (F.col("id") % parts).alias("part"), F.floor(F.col("id") / parts).cast("int").alias("block"),
        F.lit(None).cast(states.schema["student_id"].dataType).alias("student_id"), F.lit(None).cast("int").alias("code"),
    )
    packed = rows.unionByName(every).groupBy("part", "block").agg(
        F.collect_list("student_id").alias("students"), F.collect_list("code").alias("codes")
    )
    packed = store.write_table(packed, "stages/pair_parts")
    left, right = (packed.select("part", *(F.col(c).alias(n) for c, n in zip(packed.columns[1:], names))) for names in (
        ("i", "students_i", "codes_i"), ("j", "students_j", "codes_j")
    ))
    dealt = left.join(right, "part").where("i <= j").repartition(max(1, min(MOST_TASKS, blocks * (blocks + 1) // 2)), "i", "j")
    found = dealt.sortWithinPartitions("i", "j").mapInPandas(
        _block_information(features, most_states, np.array([sizes[c] for c in classes])), INFORMATION_SCHEMA
    )
    names = numbered.select("feature", "f").distinct()
    a, b = (names.select(F.col("f").alias(x), F.col("feature").alias(f"feature_{x}")) for x in "ab")
    return found.join(F.broadcast(a), "a").join(F.broadcast(b), "b").select(
        F.col("feature_a").alias("a"), F.col("feature_b").alias("b"), "mi", "n_both"
    )
