"""Quality rules as a short-circuit cascade.

Every rule says whether a text may stay. On a sample, each rule's cost and the
share of texts it rejects are measured; the cascade then runs the rules by
rejections per second, so most bad texts are gone before the costly rules. A
text stays only if no rule rejects it, whatever the order.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: Documents, on average, on which costs and rejections are estimated.
SAMPLE_ROWS = 2000
SYMBOLS = b"#*$%&|<>"


class TextStatistics:
    """Counts over one text, each computed when a rule first asks for it.
    Words are runs of characters other than ASCII white space."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def raw(self) -> bytes:
        return self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.text) - (len(self.raw) - sum(map(len, self.words)))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines with a word."""
        return [line for line in self.raw.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that lie in a window of three words found at least twice."""
        if self.n_words < 4:
            return 0
        distinct = set(self.words)
        number = dict(zip(distinct, range(len(distinct)), strict=True))
        ids = np.fromiter(map(number.__getitem__, self.words), np.int64, self.n_words)
        pairs = ids[:-2] * len(distinct) + ids[1:-1]
        if len(distinct) > 1 << 20:  # keeps the product below within 63 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        windows = pairs * len(distinct) + ids[2:]
        order = np.argsort(windows, kind="stable")
        equal = windows[order[1:]] == windows[order[:-1]]
        found = np.zeros(self.n_words, bool)
        for shift in range(3):
            found[order[1:][equal] + shift] = True
            found[order[:-1][equal] + shift] = True
        return int(found.sum())

    @cached_property
    def n_capitals(self) -> int:
        """ASCII capitals."""
        return len(self.raw) - len(self.raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))


class Rule(NamedTuple):
    name: str
    passes: Callable[[TextStatistics], bool]


#: The first two make up the base test of the quality table.
RULES = (
    Rule("few_words", lambda t: t.n_words >= 50),
    Rule("repeated_windows", lambda t: 100 * t.n_repeat_words <= 50 * t.n_words),
    Rule("symbols", lambda t: 10 * t.n_symbols <= t.n_words),
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines <= len(t.lines)),
    Rule("word_length", lambda t: 2 * t.n_words <= t.word_chars <= 15 * t.n_words),
    Rule("capitals", lambda t: 2 * t.n_capitals <= t.word_chars),
)


def _measure(batches: Iterator[pa.RecordBatch], rules: Sequence[Rule]) -> Iterator[pa.RecordBatch]:
    seconds, rejected = [0.0] * len(rules), [0] * len(rules)
    for batch in batches:
        for text in batch.column(0):
            for i, rule in enumerate(rules):
                statistics = TextStatistics(text.as_py() or "")
                began = time.thread_time()
                rejected[i] += not rule.passes(statistics)
                seconds[i] += time.thread_time() - began
    yield pa.record_batch({"rule": list(range(len(rules))), "seconds": seconds, "rejected": rejected})


def cascade(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS, text_col: str = "text") -> list[Rule]:
    """The rules by rejections per second of work, measured on a random sample
    of about ``sample_rows`` documents."""
    fraction = min(1.0, sample_rows / max(1, docs.count()))
    sample = docs.select(text_col).sample(fraction, seed=7)
    measured = sample.mapInArrow(lambda b: _measure(b, rules), "rule long, seconds double, rejected long")
    gain = F.sum("rejected") / (F.sum("seconds") + 1e-9)
    best_first = measured.groupBy("rule").agg(gain.alias("gain")).orderBy(F.desc("gain"), "rule").collect()
    return [rules[row["rule"]] for row in best_first] or list(rules)


def rejecting_rule(statistics: TextStatistics, ordered: Sequence[Rule]) -> str | None:
    """The first rule that rejects the text; later rules are not computed."""
    return next((rule.name for rule in ordered if not rule.passes(statistics)), None)


def judge_documents(
    docs: DataFrame,
    report: Sequence[str] = (),
    rules: Sequence[Rule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: ``doc_id``, the statistics named in ``report``, ``kept``
    and ``rejected_by`` (null if kept, else the rule that the cascade came to
    first).

    A null text counts as empty. Repeated rows are judged each; other columns
    are ignored; an empty table gives no rows.
    """
    ordered = cascade(docs, rules, sample_rows, text_col)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: dict[str, list] = {name: [] for name in (*report, "rejected_by")}
            for text in batch.column(1):
                statistics = TextStatistics(text.as_py() or "")
                columns["rejected_by"].append(rejecting_rule(statistics, ordered))
                for name in report:
                    columns[name].append(getattr(statistics, name))
            types = {"rejected_by": pa.string()}
            arrays = {k: pa.array(v, types.get(k, pa.int64())) for k, v in columns.items()}
            yield pa.record_batch({"doc_id": batch.column(0), **arrays})

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "".join(f"{name} long, " for name in ("doc_id", *report)) + "rejected_by string"
    return texts.mapInArrow(judge, schema).withColumn("kept", F.col("rejected_by").isNull())


def keep_documents(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns."""
    ordered = cascade(docs, rules, text_col=text_col)
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stay = [rejecting_rule(TextStatistics(text.as_py() or ""), ordered) is None for text in batch.column(at)]
            yield batch.filter(pa.array(stay, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every row of the ``documents`` table."""
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = judge_documents(read_table(spark, folder, "documents"), report)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *report, base_failed.alias("base_failed"), "kept")
