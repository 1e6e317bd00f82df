"""Removal of repeated passages by overlapping windows of three lines.

A line ends at a line break, at the end of a sentence, and after every word whose
last two bytes are of a certain kind. All of these depend on the passage alone, so
equal passages are cut alike wherever they stand. Every three consecutive lines are
hashed, windows that occur more than once anywhere are found, and of each the first
occurrence (smallest document id, then position) stays. Later occurrences are
merged into ranges of lines, and ranges of some length are cut out of their texts.

Texts of fewer than three lines stay as they are, as do null texts. Lines
compare without surrounding white space and with A-Z taken as a-z. A null document id
counts as the last one; rows that share an id count as one document and are not
compared with each other. Other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.sources.store import write_table

BLANK = r"[ \t-\r]"


def bytes_like(k: int) -> str:
    """A regular expression for a quarter of all bytes; large and small letters are in the same one."""
    return "[" + "".join(f"\\x{b:02X}" for b in range(k, 256, 4)) + "]"


#: About every fifth word ends in one of these pairs, in any script.
WORD_ENDS = "|".join(bytes_like(a) + bytes_like(b) for a, b in [(0, 0), (1, 1), (2, 0), (3, 3)])
#: Full stops, exclamation and question marks of Chinese and Japanese, and every 16th character of these scripts.
UNSPACED_ENDS = r"\xE3\x80\x82|\xEF\xBC[\x81\x9F]|[\xE3-\xE9][\x80-\xBF][\x84\x93\xA2\xB1]"
#: The places between two lines, in the bytes of a text; the white space after a line belongs to it.
CUT = rf"(?<={BLANK})(?<=(?:[.!?]|{WORD_ENDS}){BLANK}{{1,8}}|\n{BLANK}{{0,8}})(?!{BLANK}|\z)|(?<={UNSPACED_ENDS})(?!{BLANK}|\z)"
WINDOW = 3
#: Documents looked at to see which windows are frequent, and the share of them that makes a window so.
LOOK = 0.01
FREQUENT = 0.02
#: Parts that the occurrences of a frequent window are dealt to.
PARTS = 64


def lines_of(text: str) -> Column:
    """The lines of a text, each byte as one character; none for an empty text."""
    lines = F.split(F.decode(F.col(text).cast("binary"), "ISO-8859-1"), CUT)
    return F.when(F.col(text) == "", F.array().cast("array<string>")).otherwise(lines)


def as_text(line: Column) -> Column:
    return F.encode(line, "ISO-8859-1").cast("string")


def line_hashes(lines: Column) -> Column:
    return F.transform(lines, lambda line: F.xxhash64(F.lower(F.btrim(line, F.lit(" \t\r\n")))))


def window_hash(hashes: Column, position: Column) -> Column:
    return F.xxhash64(*(F.get(hashes, position + k) for k in range(WINDOW)))


def windows_in(docs: DataFrame) -> DataFrame:
    """Every window of every text: ``doc_id``, ``position``, ``hash``."""
    hashed = docs.select("doc_id", line_hashes(lines_of("text")).alias("hashes")).where(F.size("hashes") >= WINDOW)
    following = lambda k: F.slice("hashes", k + 1, F.size("hashes") - WINDOW + 1)
    return hashed.select("doc_id", F.posexplode(F.arrays_zip(*(following(k).alias(f"line_{k}") for k in range(WINDOW))))).select(
        "doc_id", F.col("pos").alias("position"), F.xxhash64(*(F.col("col")[f"line_{k}"] for k in range(WINDOW))).alias("hash")
    )


def frequent_windows(docs: DataFrame) -> DataFrame:
    """Windows that seem to occur in many places; at most the mean number of windows a text over ``FREQUENT``.

    They only decide how rows are dealt to tasks, so a missed one costs time and nothing else.
    """
    least = max(20.0, FREQUENT * LOOK * docs.count())
    looked_at = windows_in(docs.select("doc_id", "text").sample(LOOK, seed=1))
    return looked_at.groupBy("hash").agg(F.count("*").alias("n")).where(F.col("n") >= least).select("hash", F.lit(True).alias("frequent"))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Windows to remove: per document id the sorted (position, hash) of its later occurrences.

    All windows are shuffled once, by hash. Those of a frequent window are dealt to
    several parts, and the first ones of the parts are then compared with each other.
    """
    frequent = write_table(frequent_windows(docs), "frequent_windows")
    part = F.when(F.col("frequent"), F.pmod(F.xxhash64("doc_id", "position"), F.lit(PARTS))).otherwise(0)
    windows = windows_in(docs).join(F.broadcast(frequent), "hash", "left").withColumn("part", part.cast("int"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "position")
    seen = windows.withColumn("first", F.min(place).over(Window.partitionBy("hash", "part")))
    seen = write_table(seen.where(F.col("frequent") | (place != F.col("first"))), "repeated_windows")
    firsts = seen.where("frequent").groupBy("hash").agg(F.min("first").alias("first_of_all"))
    later = seen.join(F.broadcast(firsts), "hash", "left").where(F.col("first_of_all").isNull() | (place != F.col("first_of_all")))
    return later.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("position", "hash"))).alias("later"))


def ranges_of(positions: Column) -> Column:
    """(start, end) of the ranges of lines that overlapping windows at sorted positions cover."""
    first = F.filter(positions, lambda p, i: (i == 0) | (F.get(positions, i - 1) + WINDOW <= p))
    last = F.filter(positions, lambda p, i: (i == F.size(positions) - 1) | (F.get(positions, i + 1) >= p + WINDOW))
    return F.zip_with(first, last, lambda a, b: F.struct(a.alias("start"), (b + WINDOW).alias("end")))


def remove_repeated_lines(docs: DataFrame, min_bytes: int = 80) -> DataFrame:
    """The documents without later occurrences of repeated passages.

    Adds ``n_lines_removed``. Repeated ranges of fewer than ``min_bytes`` bytes
    are too common by chance and stay.
    """
    later = repeated_windows(docs).withColumnRenamed("doc_id", "later_doc_id")
    joined = docs.join(later, F.col("doc_id").eqNullSafe(F.col("later_doc_id")), "left")
    split = joined.withColumn("lines", F.when(F.col("later").isNotNull(), lines_of("text")))
    hashed = split.withColumn("hashes", line_hashes(F.col("lines")))
    # Rows that share an id can differ in text, so a window must be in this very text.
    own = F.filter("later", lambda w: window_hash(F.col("hashes"), w["position"]) == w["hash"])
    placed = hashed.withColumn("positions", F.transform(own, lambda w: w["position"]))

    def slice_of(start: Column, end: Column) -> Column:
        return F.when(end > start, F.slice("lines", start + 1, end - start)).otherwise(F.array().cast("array<string>"))

    long_enough = F.filter(ranges_of(F.col("positions")), lambda r: F.length(F.array_join(slice_of(r["start"], r["end"]), "")) >= min_bytes)
    placed = placed.withColumn("ranges", long_enough)
    kept = F.flatten(
        F.zip_with(
            F.concat(F.array(F.lit(0)), F.transform("ranges", lambda r: r["end"])),
            F.concat(F.transform("ranges", lambda r: r["start"]), F.array(F.size("lines"))),
            slice_of,
        )
    )
    result = placed.withColumn("kept_lines", kept)
    return result.select(
        *(
            F.when(F.col("later").isNull(), F.col("text")).otherwise(as_text(F.array_join("kept_lines", ""))).alias("text") if c == "text" else c
            for c in docs.columns
        ),
        F.coalesce(F.size("lines") - F.size("kept_lines"), F.lit(0)).alias("n_lines_removed"),
    )
