"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its five-word shingles, and documents with equal sets
form a class at once. Several independent trees branch the classes: in each node
they part by the minwise hash at a chosen position.

First everyone in a node is compared with its two leaders, which joins most large
groups at a cost that grows with their size only. Then all pairs from different
groups are compared in every node that has few members outside its largest group.
The other nodes branch again until they are like that, and what is left after
``DEPTH`` levels is compared in blocks, so that no node is ever dropped. Signatures
select the pairs, and the full sets confirm them.

Two documents at the threshold share the first node of a tree in three quarters of
cases, so ``TREES`` trees miss one such pair in a million. If those nodes are large, a
pair also has to stay together below them, which about half do six levels deeper; then
up to one pair in a hundred is missed.

A text without words has an empty set and no links; one of fewer than five words
is a single shingle. Rows without an id or with a shared id take part like all
others; a group is named after the smallest id in it. Other columns are dropped
by ``near_duplicate_groups`` and kept by ``keep_one_of_each_group``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.rows import number_rows
from cohortlab.llm.text import split_words, text_slices
from cohortlab.sources.store import write_table

SHINGLE = 5
#: Linked pairs share this part, in percent, of the shingles that either has.
THRESHOLD = 75
#: Minwise positions per signature, one byte each.
POSITIONS = 128
TREES = 10
#: A node compares its pairs once it has no more members than this outside its largest group.
SMALL_NODE = 512
#: Members of the largest group that one task compares the others with at a time.
BLOCK = 512
DEPTH = 16
#: Keys with more than one in this many rows are joined by broadcast; there are no more of them than this.
HEAVY_KEYS = 1000
MIX = np.uint64(0x9E3779B97F4A7C15)
SKETCH_SCHEMA = "doc_id long, n_shingles long, class long, signature binary, paths array<long>"


def scramble(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z taken as a-z."""
    words = split_words(pc.ascii_lower(texts))
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words.vocabulary.to_pylist()), dtype=np.uint64, count=len(words.vocabulary))
    flat = hashes[words.ids]
    mixed = np.zeros(max(len(flat) - SHINGLE + 1, 0), dtype=np.uint64)
    for k in range(SHINGLE):
        mixed = scramble(mixed + MIX + flat[k : k + len(mixed)])
    for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
        if end - start >= SHINGLE:
            yield np.unique(mixed[start : end - SHINGLE + 1])
        elif end > start:
            yield np.array([xxhash.xxh64_intdigest(flat[start:end].tobytes())], dtype=np.uint64)
        else:
            yield mixed[:0]


def minwise(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash at every position.

    One hash deals each shingle to a position; an empty position takes the value of
    the next filled one.
    """
    mixed = scramble(shingles ^ MIX)
    place = (mixed % np.uint64(POSITIONS)).astype(np.int64)
    lowest = np.full(POSITIONS, np.iinfo(np.uint64).max, dtype=np.uint64)
    np.minimum.at(lowest, place, mixed)
    filled = np.flatnonzero(np.bincount(place, minlength=POSITIONS))
    following = filled[np.searchsorted(filled, np.arange(POSITIONS)) % len(filled)]
    return scramble(lowest[following])


def class_of(shingles: np.ndarray) -> int | None:
    """A hash that names the whole set; none for an empty one."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())))) if len(shingles) else None


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Set size, class, signature and tree paths of every document."""
    roots = np.arange(TREES) * (POSITIONS // TREES)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sizes, classes, signatures, paths = [], [], [], []
            for shingles in shingle_sets(part.column("text")):
                lowest = minwise(shingles) if len(shingles) else None
                sizes.append(len(shingles))
                classes.append(class_of(shingles))
                signatures.append(None if lowest is None else (lowest & np.uint64(0xFF)).astype(np.uint8).tobytes())
                paths.append(None if lowest is None else lowest[roots].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(classes, pa.int64()),
                    pa.array(signatures, pa.binary()),
                    pa.array(paths, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "class", "signature", "paths"],
            )

    return docs.select("doc_id", "text").mapInArrow(sketch, SKETCH_SCHEMA)


def join_evenly(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with one row of ``facts`` a key, where a key may hold a large share of the rows.

    ``size`` in ``facts`` is the number of rows with the key. Both are read several
    times, so they should be written tables.
    """
    few = facts.where(F.col("size") > rows.count() / HEAVY_KEYS)
    others = rows.join(F.broadcast(few.select(key)), key, "left_anti")
    return rows.join(F.broadcast(few), key).unionByName(others.join(facts, key))


def likely_similar(sizes: tuple[np.ndarray, np.ndarray], signatures: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Whether pairs can reach the threshold by their sizes and, with a wide margin, their signatures."""
    smaller, larger = np.minimum(*sizes), np.maximum(*sizes)
    share = THRESHOLD / 100
    # Four standard deviations below the threshold; small sets vary more.
    least = share - 4 * np.sqrt(share * (1 - share) / np.minimum(smaller, POSITIONS))
    return (100 * smaller >= THRESHOLD * larger) & ((signatures[0] == signatures[1]).mean(axis=1) >= least)


def signature_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, POSITIONS)


def shared_nodes(classes: DataFrame) -> DataFrame:
    """Members of the trees' first nodes, with the node's lowest and highest class; lone members are left out."""
    nodes = classes.select("class", F.posexplode("paths")).select("class", F.xxhash64("pos", "col").alias("node"))
    nodes = write_table(nodes, "near_dup_nodes")
    about = nodes.groupBy("node").agg(F.count("*").alias("size"), F.min("class").alias("first"), F.max("class").alias("last"))
    return write_table(join_evenly(nodes, write_table(about.where("size > 1"), "near_dup_leaders"), "node"), "near_dup_nodes")


def pairs_with_leaders(nodes: DataFrame, classes: DataFrame) -> DataFrame:
    """Likely similar pairs of a node's members and its leaders.

    Leaders are chosen by one order in all trees, so that a large group gets few of them.
    """
    led = nodes.select("class", F.explode(F.array("first", "last")).alias("leader")).where("class != leader").distinct()
    own = write_table(led.join(classes.select("class", "n_shingles", "signature"), "class"), "near_dup_led")
    sketches = classes.select(F.col("class").alias("leader"), F.col("n_shingles").alias("n_leader"), F.col("signature").alias("s_leader"))
    leaders = write_table(own.groupBy("leader").agg(F.count("*").alias("size")).join(sketches, "leader"), "near_dup_leaders")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = tuple(batch.column(c).to_numpy() for c in ("n_shingles", "n_leader"))
            likely = likely_similar(sizes, tuple(signature_rows(batch.column(c)) for c in ("signature", "s_leader")))
            yield batch.select(["class", "leader"]).filter(pa.array(likely))

    pairs = join_evenly(own, leaders, "leader").mapInArrow(compare, "class long, leader long")
    return pairs.select(F.least("class", "leader").alias("a"), F.greatest("class", "leader").alias("b")).distinct()


def branch(members: DataFrame, level: int) -> DataFrame:
    """Children of all nodes: those with equal signature bytes at a chosen position, or two in a third of the nodes.

    With 4/3 children on average, a pair at the threshold keeps one in common.
    """

    def child(k: int):
        position = F.pmod(F.xxhash64("node", F.lit(level), F.lit(k)), F.lit(POSITIONS)).cast("int")
        return F.xxhash64("node", F.lit(k), F.substring("signature", position + 1, F.lit(1)))

    two = F.pmod(F.xxhash64("node", F.lit(level)), F.lit(3)) == 0
    return members.select("class", "root", F.explode(F.when(two, F.array(child(0), child(1))).otherwise(F.array(child(0)))).alias("node"))


def blocks_of(nodes: DataFrame) -> DataFrame:
    """Deals nodes to blocks of bounded size in which all pairs from different groups meet.

    ``main`` is a node's largest group. Members outside it visit every part of the
    node; if they are many, they are parted too and everyone visits each of their parts.
    """
    outside = F.ceil(F.col("outside") / SMALL_NODE).cast("int")
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    drawn = F.xxhash64("class", "node")
    met = F.transform(F.sequence(F.lit(0), outside - 1), lambda k: F.struct(k.alias("o"), F.pmod(drawn, parts).cast("int").alias("p")))
    visited = F.transform(
        F.sequence(F.lit(0), parts - 1), lambda k: F.struct(F.pmod(F.shiftright(drawn, 20), outside).cast("int").alias("o"), k.alias("p"))
    )
    places = F.when(F.col("root") == F.col("main"), met).otherwise(F.array_union(met, visited))
    return nodes.select("class", "root", "node", F.explode(places).alias("at")).select(
        "class", "root", F.xxhash64("node", "at.o", "at.p").alias("block")
    )


def small_blocks(nodes: DataFrame, classes: DataFrame) -> DataFrame:
    """The blocks in which pairs from different groups meet, after branching: ``class``, ``root``, ``block``."""
    found = None
    for level in range(DEPTH + 1):
        groups = nodes.groupBy("node", "root").agg(F.count("*").alias("n"))
        about = groups.groupBy("node").agg(F.sum("n").alias("size"), F.max(F.struct("n", "root")).alias("most"))
        about = about.select("node", "size", F.col("most.root").alias("main"), (F.col("size") - F.col("most.n")).alias("outside"))
        nodes = write_table(join_evenly(nodes, write_table(about.where("outside > 0"), "near_dup_about"), "node"), "near_dup_nodes")
        small = F.lit(level == DEPTH) | (F.col("outside") <= SMALL_NODE)
        blocks = blocks_of(nodes.where(small))
        found = blocks if found is None else found.unionByName(blocks)
        large = nodes.where(~small)
        if large.isEmpty():
            break
        nodes = write_table(branch(large.join(classes.select("class", "signature"), "class"), level), "near_dup_nodes")
    return found


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts rows sorted by block so that every block lies in one batch."""
    held = None
    for batch in batches:
        if batch.num_rows:
            held = batch if held is None else pa.concat_batches([held, batch])
            blocks = held.column("block").to_numpy()
            start = int(np.searchsorted(blocks, blocks[-1]))
            if start:
                yield held.slice(0, start)
                held = held.slice(start)
    if held is not None:
        yield held


def pairs_in_blocks(blocks: DataFrame, classes: DataFrame) -> DataFrame:
    """Likely similar pairs from different groups that share a block."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_blocks(batches):
            member, root, block, size = (batch.column(c).to_numpy() for c in ("class", "root", "block", "n_shingles"))
            signature = signature_rows(batch.column("signature"))
            left, distance = np.arange(len(member)), 0
            while len(left):
                distance += 1
                left = left[left + distance < len(member)]
                left = left[block[left] == block[left + distance]]
                a = left[root[left] != root[left + distance]]
                b = a + distance
                likely = likely_similar((size[a], size[b]), (signature[a], signature[b]))
                pair = member[a[likely]], member[b[likely]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(*pair)), pa.array(np.maximum(*pair))], ["a", "b"])

    rows = blocks.join(classes.select("class", "n_shingles", "signature"), "class")
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long").distinct()


def sets_of_repeated(texts: pa.Array) -> Iterator[np.ndarray]:
    """The shingle set of each text, where many texts are equal: a large group pairs the same few again and again."""
    found = texts.dictionary_encode()
    sets = list(shingle_sets(found.dictionary))
    return (sets[k] for k in found.indices.to_pylist())


def texts_by_class(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """One text for each class of the documents named by ``first_id``: ``class``, ``text``."""

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = part.column("text")
            yield pa.RecordBatch.from_arrays([pa.array(map(class_of, shingle_sets(texts)), pa.int64()), texts], ["class", "text"])

    texts = docs.select("doc_id", "text").join(wanted, docs["doc_id"].eqNullSafe(wanted["first_id"]), "left_semi").select("text")
    return texts.mapInArrow(classify, "class long, text string").dropDuplicates(["class"])


def confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs, a written table, whose full sets reach the threshold."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    wanted = classes.join(ends, "class", "left_semi").select("first_id")
    texts = write_table(texts_by_class(docs, wanted), "near_dup_texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text_a"):
            shared = [
                (len(common := np.intersect1d(a, b, assume_unique=True)), len(a) + len(b) - len(common))
                for a, b in zip(sets_of_repeated(part.column("text_a")), sets_of_repeated(part.column("text_b")))
            ]
            linked = pa.array([100 * both >= THRESHOLD * either for both, either in shared], pa.bool_())
            yield part.select(["a", "b"]).filter(linked)

    sides = [texts.select(F.col("class").alias(c), F.col("text").alias(f"text_{c}")) for c in ("a", "b")]
    return write_table(
        pairs.join(sides[1], "b").join(sides[0], "a").mapInArrow(compare, "a long, b long"), "near_dup_confirmed"
    )


def connected(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``a`` and ``root``.

    Every step hangs the larger neighbours of a node, then the smaller ones, under
    the smallest; a few steps leave one star per group.
    """
    before = None
    while True:
        for larger in (True, False):
            both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            if larger:
                both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
            lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
            hung = both.join(lowest, "a").where("b > a" if larger else "b != low").select("b", "low")
            hung = hung if larger else hung.union(lowest.select("a", "low"))
            edges = write_table(hung.toDF("a", "b").where("a != b").distinct(), "near_dup_links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.withColumnRenamed("b", "root")
        before = state


def with_root(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Adds each class's group: its root, or the class itself while it has no links."""
    return members.join(roots.toDF("class", "root"), "class", "left").withColumn("root", F.coalesce("root", "class"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Set size, group and whether it is the one to keep, for every document.

    ``component_id`` is the smallest document id that can be reached over links.
    """
    sketches = write_table(sketch_documents(docs), "near_dup_sketches")
    of_class = F.struct("n_shingles", "signature", "paths")
    classes = write_table(
        sketches.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first_id"), F.any_value(of_class).alias("x"))
        .select("class", "first_id", "x.*"),
        "near_dup_classes",
    )
    nodes = shared_nodes(classes)
    led = write_table(pairs_with_leaders(nodes, classes), "near_dup_pairs")
    roots = connected(confirmed(led, classes, docs))
    blocks = small_blocks(write_table(with_root(nodes.select("class", "node"), roots), "near_dup_nodes"), classes)
    met = write_table(pairs_in_blocks(blocks, classes).join(led, ["a", "b"], "left_anti"), "near_dup_pairs")
    if not met.isEmpty():
        roots = connected(roots.toDF("a", "b").union(confirmed(met, classes, docs)))

    grouped = with_root(classes.select("class", "first_id"), roots)
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "root").select("class", "component_id")
    component = F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    return (
        sketches.select("doc_id", "n_shingles", "class")
        .join(named, "class", "left")
        .select("doc_id", "n_shingles", component)
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near copies of others, with all their columns.

    Of each group the row with the smallest id stays, and a single one of repeated rows.
    """
    rows = number_rows(docs)
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row")
    first = rows.select("row", order.alias("order")).join(groups, "row").groupBy("component_id").agg(F.min("order").alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")
