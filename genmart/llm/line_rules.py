"""Quality rules for documents: too short, too repetitive, or little left without their host's common lines.

Menus, notices and other lines that many documents of one host share tell nothing about any of
them. Hashes of normalised lines are counted over the distinct documents of each host, lines above
the limits go, and a document that loses most of its text that way is rejected. All of it is
DataFrame work; no Python runs on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genmart.llm.components import checkpointed

#: A line goes if more than this many documents of its host have it, and more than this share of them.
LINE_DOCUMENTS, LINE_PERCENT = 10, 5
#: A document is rejected if it loses more than this share of its characters.
LOST_PERCENT = 50
#: A document needs this many words, and no more than this share of them in repeated windows of eight words.
MIN_WORDS, REPEATED_PERCENT = 20, 30
#: A host's common line is looked up in so many places, so that one which most documents have isn't in one task.
SALTS = 16

_SPACES = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"


def _replaced(text: Column, characters: str, by: str) -> Column:
    """The text with another character for each of these; few texts have most of them, which makes this fast."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(by))
    return text


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(_SPACES))


def _line_hash(line: Column) -> Column:
    """A hash of a line in lower case, without spaces around it."""
    return F.xxhash64(F.lower(_trimmed(line)))


def _pairs(hashes: str, distance: int) -> Column:
    """A hash of every two values at this distance."""
    count = F.greatest(F.size(hashes) - distance, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, count), F.slice(hashes, distance + 1, count), lambda a, b: F.xxhash64(a, b))


def _next(values: str) -> Column:
    return F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0)))


def _described(documents: DataFrame, host: str) -> DataFrame:
    """The figures of each document that need no other one, and its lines with words as (own, line, length)."""
    rows = documents.select("doc_id", F.xxhash64(host).alias("host"), F.coalesce("text", F.lit("")).alias("text"))
    parts = F.transform(F.split(_replaced(F.col("text"), _SPACES[1:], " "), " "), lambda x: F.when(x != "", F.xxhash64(x)))
    lines = F.transform(F.split("text", "\n"), lambda x: F.when(_trimmed(x) != "", F.struct(F.xxhash64(x).alias("own"), _line_hash(x).alias("line"), F.length(x).alias("length"))))
    n_symbols = F.length("text") - F.length(_replaced(F.col("text"), _SYMBOLS, ""))
    rows = rows.select("doc_id", "host", F.xxhash64("text").alias("version"), F.length("text").alias("n_chars"), n_symbols.cast("long").alias("n_symbols"), lines.alias("lines"), parts.alias("parts"))
    rows = rows.withColumns({"lines": F.array_compact("lines"), "words": F.array_compact("parts"), "spaces": F.size("parts") - 1}).drop("parts")
    own = F.transform("lines", lambda x: x["own"])
    figures = {"n_words": F.size("words"), "word_chars": F.col("n_chars") - F.col("spaces"), "n_dup_lines": F.size("lines") - F.size(F.array_distinct(own))}
    rows = rows.withColumns({name: value.cast("long") for name, value in figures.items()} | {"windows": _pairs("words", 1)}).drop("words", "spaces")

    # Pairs of pairs are windows of four words. Where none repeats, none of eight does.
    rows = rows.withColumn("windows", _pairs("windows", 2))
    rows = rows.withColumn("windows", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.col("windows")))
    rows = rows.withColumn("windows", _pairs("windows", 4))
    rows = rows.withColumn("places", F.sort_array(F.transform("windows", lambda x, k: F.struct(x.alias("window"), k.alias("at")))))
    same = F.zip_with("places", _next("places"), lambda a, b: F.when(a["window"] == b["window"], F.array(a["at"], b["at"])))
    rows = rows.withColumn("at", F.sort_array(F.array_distinct(F.flatten(F.array_compact(same)))))
    # Each repeated window adds the words before the next one begins, the last one all of its own.
    steps = F.zip_with("at", _next("at"), lambda a, b: F.least(F.coalesce(b - a, F.lit(8)), F.lit(8)))
    repeated = F.coalesce(F.aggregate(steps, F.lit(0), lambda total, x: total + x), F.lit(0)).cast("long")
    return rows.withColumns({"n_repeat_words": repeated, "row": F.monotonically_increasing_id()}).drop("windows", "places", "at")


def _common_lines(lines: DataFrame, hosts: DataFrame) -> DataFrame:
    """Lines above the limits of their host, from rows of (host, version, line) and the documents of each host."""
    counts = lines.groupBy("host", "line").agg(F.count_distinct("version").alias("found"))
    counts = counts.where(F.col("found") > LINE_DOCUMENTS).join(hosts, "host")
    return counts.where(F.col("found") * 100 > F.col("documents") * LINE_PERCENT).select("host", "line")


def judged(documents: DataFrame, *, host: str = "source") -> DataFrame:
    """Judge every document by its own text and by the lines it shares with others of its host.

    `documents` needs `doc_id`, `text` and the column named by `host`; others don't matter. One row
    per row: `doc_id`, `version` (a hash of the text), `n_words`, `word_chars` (characters in
    words), `n_symbols` (of #*$%&|<>), `n_dup_lines` (lines equal to an earlier one),
    `n_repeat_words` (words in windows of eight that the text has twice or more), `base_failed`
    (fewer than MIN_WORDS words, or more than REPEATED_PERCENT of them in such windows), `lost_chars`
    and `lost_lines` (lengths and hashes of lines above their host's limits) and `kept`. Words are
    parted by the six white-space characters of ASCII.

    Equal texts of a host count as one document, so copies alone make no line common. A null text
    counts as empty and fails for want of words. Documents with a null host form a host of their own.
    """
    described = checkpointed(_described(documents, host))
    lines = described.select("row", "host", "version", F.inline("lines")).drop("own")
    hosts = described.groupBy("host").agg(F.count_distinct("version").alias("documents"))
    common = _common_lines(lines, hosts).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    lost = lines.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int")).join(common, ["host", "line", "salt"])
    lost = lost.groupBy("row").agg(F.sum("length").alias("lost_chars"), F.collect_set("line").alias("lost_lines"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    rows = described.join(lost, "row", "left").withColumns({"base_failed": failed, "lost_chars": F.coalesce("lost_chars", F.lit(0).cast("long"))})
    kept = ~F.col("base_failed") & (100 * F.col("lost_chars") <= LOST_PERCENT * F.col("n_chars"))
    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "lost_chars"]
    return rows.select("doc_id", "version", *figures, F.coalesce("lost_lines", F.array().cast("array<long>")).alias("lost_lines"), kept.alias("kept"))


def cleaned(documents: DataFrame, *, host: str = "source") -> DataFrame:
    """The documents that `judged` keeps, with all their columns, and without the common lines of their host in `text`."""
    kept = judged(documents, host=host).where("kept").select("doc_id", "version", "lost_lines").dropDuplicates(["doc_id", "version"])
    joined = documents.join(kept, documents["doc_id"].eqNullSafe(kept["doc_id"]) & (F.xxhash64(documents["text"]) == kept["version"]))
    marked = F.transform(F.split(documents["text"], "\n"), lambda x: F.when(~F.array_contains(kept["lost_lines"], _line_hash(x)), x))
    text = F.array_join(marked, "\n").alias("text")
    return joined.select(*(text if name == "text" else documents[name] for name in documents.columns))
