"""Removal of runs of lines that an earlier document, or an earlier place of the same one, already has.

Every position of a document begins a passage: the fewest whole lines that reach PASSAGE_WORDS.
Winnowing keeps the smallest passage hash of every WINDOW_WORDS words as a fingerprint, so any run
of lines that repeats with at least PASSAGE_WORDS + WINDOW_WORDS words shares one. Fingerprints are
joined with their first occurrence, matches are extended to whole runs of equal lines, and the later
run goes. All of it is DataFrame work; no Python runs on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genmart.llm.components import checkpointed

PASSAGE_WORDS, WINDOW_WORDS = 40, 10

#: A document and its text's hash: a doc_id on several texts stands for several documents.
_DOCUMENT = ["doc", "version"]


def _lines(documents: DataFrame) -> DataFrame:
    """One row per line: its document, number, hash, words, and the words before it."""
    text = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").alias("doc"), F.xxhash64("text").alias("version"), "text")
    lines = text.select(*_DOCUMENT, F.posexplode(F.split("text", "\n")).alias("line", "content"))
    spaces = F.length("content") - F.length(F.replace("content", F.lit(" "), F.lit("")))
    lines = lines.select(*_DOCUMENT, "line", F.xxhash64("content", F.lit(1)).alias("hash"), (spaces + 1).alias("words"))
    lines = lines.repartition(*_DOCUMENT).dropDuplicates([*_DOCUMENT, "line"])
    before = Window.partitionBy(*_DOCUMENT).orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    return lines.withColumn("at", F.coalesce(F.sum("words").over(before), F.lit(0)))


def repeated_runs(documents: DataFrame) -> DataFrame:
    """Lines that go, as (doc_id, version, line), with `version` the hash of the text."""
    lines = checkpointed(_lines(documents))
    by_words = Window.partitionBy(*_DOCUMENT).orderBy("at")
    passage = by_words.rangeBetween(0, PASSAGE_WORDS - 1)
    content = F.transform(F.array_sort(F.collect_list(F.struct("line", "hash")).over(passage)), lambda x: x["hash"])
    passages = lines.select("*", F.xxhash64(content).alias("passage"), F.sum("words").over(passage).alias("length"))
    # A passage cut off by the end of its document isn't one.
    valued = F.when(F.col("length") >= PASSAGE_WORDS, F.struct(F.col("passage"), F.col("line")))
    chosen = passages.select(*_DOCUMENT, F.min(valued).over(by_words.rangeBetween(0, WINDOW_WORDS - 1)).alias("least"))
    prints = checkpointed(chosen.where("least is not null").select(*_DOCUMENT, "least.*").distinct())

    place = F.struct(*_DOCUMENT, "line")
    first = prints.groupBy("passage").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last").drop("last")
    # Within a document each occurrence is held against the one before it, or else against the first of all.
    own = Window.partitionBy(*_DOCUMENT, "passage").orderBy("line")
    matches = prints.withColumn("previous", F.lag("line").over(own)).join(first, "passage").where(F.struct(*_DOCUMENT, "line") > F.col("first"))
    matches = matches.select(
        *_DOCUMENT,
        F.when(F.col("previous").isNull(), F.col("first.doc")).otherwise(F.col("doc")).alias("from_doc"),
        F.when(F.col("previous").isNull(), F.col("first.version")).otherwise(F.col("version")).alias("from_version"),
        (F.col("line") - F.coalesce("previous", "first.line")).alias("shift"),
    ).distinct()

    earlier = lines.select(F.col("doc").alias("from_doc"), F.col("version").alias("from_version"), F.col("line").alias("from_line"), "hash")
    same = (
        lines.select(*_DOCUMENT, "line", "hash", "words")
        .join(matches, _DOCUMENT)
        .withColumn("from_line", F.col("line") - F.col("shift"))
        .join(earlier, ["from_doc", "from_version", "from_line", "hash"])
    )
    alignment = [*_DOCUMENT, "from_doc", "from_version", "shift"]
    run = F.col("line") - F.row_number().over(Window.partitionBy(*alignment).orderBy("line"))
    runs = same.withColumn("run", run).withColumn("length", F.sum("words").over(Window.partitionBy(*alignment, "run")))
    gone = runs.where(F.col("length") >= PASSAGE_WORDS)
    return gone.select(F.col("doc").alias("doc_id"), "version", "line").distinct()


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """Documents without the runs of lines that stand in an earlier one, or earlier in themselves.

    `documents` needs `doc_id` (long) and `text`; earlier means a smaller doc_id. All rows and
    columns stay; `text` lacks the removed lines, and `removed_lines` (replaced if it exists) counts
    them. Runs of at least PASSAGE_WORDS + WINDOW_WORDS words are always found, shorter ones than
    PASSAGE_WORDS never removed; words are counted by spaces. Lines are equal only if all their
    characters are. A null text stays null, rows with a null doc_id stay as they are, and rows that
    repeat a document whole lose the same lines as it.
    """
    # Longer than any column of the documents, so none has this name.
    own = "_" * (1 + max(map(len, documents.columns)))
    doc, version, lines = (F.col(f"{own}{name}") for name in ("doc", "version", "lines"))
    gone = repeated_runs(documents).groupBy(F.col("doc_id").alias(f"{own}doc"), F.col("version").alias(f"{own}version"))
    gone = gone.agg(F.collect_set("line").alias(f"{own}lines"))
    joined = documents.join(gone, (F.col("doc_id") == doc) & (F.xxhash64("text") == version), "left")
    marked = F.transform(F.split("text", "\n"), lambda x, k: F.when(~F.array_contains(lines, k), x))
    text = F.when(lines.isNull(), F.col("text")).otherwise(F.array_join(marked, "\n"))
    removed = F.when(lines.isNull(), 0).otherwise(F.size(lines)).cast("long")
    return joined.withColumns({"text": text, "removed_lines": removed}).drop(f"{own}doc", f"{own}version", f"{own}lines")
