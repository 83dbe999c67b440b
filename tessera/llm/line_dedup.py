"""Delete repeated passages, found as runs of equal lines.

The documents are sequences of line names. Every suffix of a sequence gets
names for its first 1, 2, 4, ... lines, each made from two names of half the
length (prefix doubling). Suffixes that share a prefix of any length form an
interval of the suffix array: they agree in the names of two overlapping
prefixes that cover it. The table of suffixes stays distributed; an interval is
a group of equal names, and its smallest member is the passage's first copy.

A run of lines is a repeated passage from a number of words on. Each maximal
repeated run is the union of the shortest such runs in it, so only those are
grouped. The first copy of a passage stays, later ones are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.storage import materialize
from tessera.sources.tables import read_table

#: Words of the shortest run that counts as a passage.
PASSAGE_WORDS = 50
_BLANKS = " \t\x0b\f\r"


def _name(*parts: str | Column) -> Column:
    """A 128-bit name for equal parts."""
    return F.struct(F.xxhash64(*parts).alias("x"), F.xxhash64(F.lit(1), *parts).alias("y"))


def _line_names(docs: DataFrame) -> DataFrame:
    """One row per line with a word: its number in the text, its place among
    such lines, its name and its number of words."""
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("line"), F.btrim(line, F.lit(_BLANKS)).alias("bare"), line.alias("whole")))
    lines = docs.select("doc", F.posexplode(F.filter(lines, lambda line: line["bare"] != "")).alias("at", "own"))
    words = F.size(F.split("own.bare", f"[{_BLANKS}]+")).cast("long")
    return lines.select("doc", F.col("at").cast("long"), "own.line", _name("own.whole").alias("name"), words.alias("words"))


def _repeated_stretches(lines: DataFrame, passage_words: int) -> DataFrame:
    """The lines that occur more than once, where enough of them stand together
    to hold a passage. ``before`` and ``through`` count a stretch's words."""
    repeated = lines.groupBy("name").agg(F.count("at").alias("copies")).filter("copies > 1").select("name")
    found = lines.join(repeated, "name", "left_semi").dropDuplicates(["doc", "at"])
    found = found.withColumn("stretch", F.col("at") - F.row_number().over(Window.partitionBy("doc").orderBy("at")))
    stretch = Window.partitionBy("doc", "stretch")
    found = found.withColumn("through", F.sum("words").over(stretch.orderBy("at")))
    found = found.withColumn("all", F.sum("words").over(stretch)).filter(F.col("all") >= passage_words).drop("all")
    return materialize(found.withColumn("before", F.col("through") - F.col("words")))


def _shortest_runs(lines: DataFrame, passage_words: int) -> DataFrame:
    """From every line on, and up to every line, the shortest run with enough
    words, as the places of its first and last line."""
    stretch = Window.partitionBy("doc", "stretch")
    reach = passage_words - 1  # a line belongs to the run if it begins before the words suffice
    onwards = stretch.orderBy("before").rangeBetween(0, reach)
    back = stretch.orderBy("through").rangeBetween(-reach, 0)
    forward = lines.select("doc", F.col("at").alias("first"), F.max("at").over(onwards).alias("last"), (F.max("through").over(onwards) - F.col("before")).alias("n"))
    backward = lines.select("doc", F.min("at").over(back).alias("first"), F.col("at").alias("last"), (F.col("through") - F.min("before").over(back)).alias("n"))
    return forward.unionByName(backward).filter(F.col("n") >= passage_words).drop("n").distinct()


def _prefix_names(lines: DataFrame, longest: int) -> DataFrame:
    """For every suffix, the names of its first 1, 2, 4, ... lines, as far as
    ``longest`` lines, null where the stretch ends before."""
    named, half, columns = lines.withColumn("name1", F.col("name")), 1, ["name1"]
    while 2 * half <= longest:
        later = Window.partitionBy("doc", "stretch").orderBy("at").rangeBetween(half, half)
        second = F.max(f"name{half}").over(later)
        named = named.withColumn(f"name{2 * half}", F.when(second.isNotNull(), _name(f"name{half}", second)))
        half *= 2
        columns.append(f"name{half}")
    return named.select("doc", "at", F.array(*columns).alias("names"))


def _later_copies(lines: DataFrame, passage_words: int) -> DataFrame:
    """The shortest runs of which an earlier copy exists."""
    runs = _shortest_runs(lines, passage_words)
    runs = runs.withColumn("lines", F.col("last") - F.col("first") + 1)
    runs = runs.withColumn("level", F.floor(F.log2("lines")).cast("int"))  # lines are at most passage_words
    names = materialize(_prefix_names(lines, passage_words))
    begin = names.select("doc", F.col("at").alias("first"), F.col("names").alias("begin"))
    end = names.select("doc", F.col("at").alias("second"), F.col("names").alias("end"))
    runs = runs.withColumn("second", F.col("last") + 1 - F.expr("shiftleft(1, level)"))
    runs = runs.join(begin, ["doc", "first"]).join(end, ["doc", "second"])
    interval = _name("lines", F.get("begin", "level"), F.get("end", "level"))
    runs = materialize(runs.select("doc", "first", "last", interval.alias("interval")))
    copies = runs.groupBy("interval").agg(F.min(F.struct("doc", "first")).alias("original"))
    return runs.join(copies, "interval").filter(F.struct("doc", "first") > F.col("original")).select("doc", "first", "last")


def drop_repeated_passages(
    docs: DataFrame, passage_words: int = PASSAGE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with later copies of repeated passages deleted from the text,
    and ``removed_lines``, their number of lines.

    A passage is a run of lines, blank ones aside, with at least
    ``passage_words`` words. Documents are ordered by their key, and a passage
    stays in the first document, at the first place, where it occurs. A text of
    which all is deleted is empty. Null texts stay null. Rows without a key come
    first. Repeated rows count as one document and are changed alike. Other
    columns are passed on, but for one named ``removed_lines``, which is replaced.
    """
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
    lines = _repeated_stretches(_line_names(docs.select(key.alias("doc"), F.col(text_col).alias("text"))), passage_words)
    copies = _later_copies(lines, passage_words)
    numbers = lines.select("doc", "at", "line")
    # overlapping runs of a document are merged before they are gathered
    reached = F.max("last").over(Window.partitionBy("doc").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("long")
    merged = copies.withColumn("begins", begins)
    merged = merged.withColumn("part", F.sum("begins").over(Window.partitionBy("doc").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)))
    merged = merged.groupBy("doc", "part").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    for side in ("first", "last"):
        merged = merged.join(numbers.select("doc", F.col("at").alias(side), F.col("line").alias(f"{side}_line")), ["doc", side])
    parts = merged.groupBy("doc").agg(F.collect_list(F.struct("first_line", "last_line")).alias("deleted_parts"))
    parts = parts.select(F.col("doc.id").alias("deleted_id"), F.col("doc.hash").alias("deleted_hash"), "deleted_parts")

    others = [c for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*others).alias("others"), F.col(text_col).alias("text"))  # so that no name clashes
    joined = rows.join(parts, F.col(f"others.{id_col}").eqNullSafe(F.col("deleted_id")) & (F.xxhash64("text") == F.col("deleted_hash")), "left")
    within = lambda i: F.exists("deleted_parts", lambda part: i.between(part["first_line"], part["last_line"]))
    stay = F.filter(F.split("text", "\n"), lambda line, i: ~within(i))
    removed = F.aggregate("deleted_parts", F.lit(0), lambda n, part: n + part["last_line"] - part["first_line"] + 1)
    text = F.when(F.col("deleted_parts").isNull(), F.col("text")).otherwise(F.array_join(stay, "\n"))
    kept = [text.alias(c) if c == text_col else F.col(f"others.{c}") for c in docs.columns if c != "removed_lines"]
    return joined.select(*kept, F.coalesce(removed, F.lit(0)).alias("removed_lines"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table without later copies of repeated passages."""
    return drop_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
