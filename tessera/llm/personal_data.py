"""Find personal data in texts, with labelers that vote and a classifier they train.

Addresses, numbers and credentials are first found by pattern. Some patterns are
strict: what they match and what passes their test, such as a card's check digit,
is personal data. Others are loose and only propose spans. Four labelers vote on
every span: its form, lists of known beginnings and endings, the words before it,
and how varied its characters are. None is always right, and no text is labelled,
so expectation-maximisation estimates how far each can be trusted. From the result
a logistic model learns to judge spans, which decides on the proposed ones.

All work is done by DataFrame functions; only counts per combination of votes and
model parameters reach the driver.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.storage import materialize
from tessera.sources.tables import read_table

#: Characters before a span that the context labeler sees.
CONTEXT_CHARS = 30
EM_ROUNDS = 12


class Pattern(NamedTuple):
    """``kind`` of data, ``strict`` or not, the pattern and what a text must
    contain at least. Runs are possessive and begin where they can't have begun
    earlier, so that long texts take neither deep recursion nor repeated scans."""

    kind: str
    strict: bool
    regex: str
    contains: str


PATTERNS = (
    Pattern(
        "email",
        True,
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Pattern("ip", True, r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    Pattern("card", True, r"[0-9](?:[\x20-]?[0-9])++", ""),
    Pattern("phone", True, r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
    Pattern(
        "email",
        False,
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++(?:\x20?[\[(]at[\])]\x20?|\x20at\x20(?=[A-Za-z0-9-]++\x20dot\x20))"
        r"[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?|\x20dot\x20)[A-Za-z0-9-]++)++",
        "at",
    ),
    Pattern(
        "phone",
        False,
        r"(?<![0-9.+/-]|\)\x20?)(?:\([0-9]{2,5}\)\x20?|[0-9]{3,5}[\x20./-])[0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9]|[.-][0-9])",
        "",
    ),
    Pattern(
        "secret",
        False,
        r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{16,}+",
        "",
    ),
)
KINDS = tuple(dict.fromkeys(p.kind for p in PATTERNS))

#: Per kind: forms that speak for and against it; "" for none.
FORMS = {
    "email": (r"(?i)[a-z]{2,}$", r"(?i)\.(png|jpe?g|gif|js|css)$"),
    "ip": (r"^[1-9]", r"^[01]\.[0-9]\."),
    "card": (r"^([0-9]{4}[ -]?){3}[0-9]{1,7}$", ""),
    "phone": (r"[0-9]{3}[ .-][0-9]{4}$", r"^[0-9]{4}[./-][0-9]{4}"),
    "secret": (r"^([A-Z0-9]{16,}|[0-9a-f]{16,})$|[a-z][0-9]+[A-Z]|[A-Z][0-9]+[a-z]", r"[A-Za-z]{3,}[-_/+][A-Za-z]{2,}"),
}
#: Per kind: top-level domains, public and reserved networks, card issuers' and countries' numbers, prefixes of access keys.
KNOWN = {
    "email": (r"(?i)\b(com|org|net|edu|gov|info|io|co|uk|de|fr|es|it|nl|eu|us|ca|jp|cn|in|br|ru|pl|ch|at|se)$", r"(?i)\b(local|localhost|invalid)$"),
    "ip": (r"^([1-9][0-9]?|1[0-9]{2}|2[01][0-9]|22[0-3])\.", r"^(0|10|127|192\.168|255)\."),
    "card": (r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)", r"^0"),
    "phone": (r"^\+(1|7|20|27|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|^\(?0?[2-9]", r"\b555[ -]?01[0-9]{2}$"),
    "secret": (r"^(AKIA|ASIA|ghp_|gho_|glpat-|sk-|pk_|rk_|xox[abp]-|AIza|eyJ)", ""),
}
#: Words before a span that name its kind, and those that announce some other number.
CUES = {
    "email": r"(?i)(mail|contact|write|reach)\W+(\w+\W+)?$",
    "ip": r"(?i)\b(ip|host|server|address|from)\W+$",
    "card": r"(?i)\b(card|visa|mastercard|amex|credit|debit)\W+(\w+\W+)?$",
    "phone": r"(?i)\b(phone|tel|call|mobile|cell|fax|sms)\W+(\w+\W+)?$",
    "secret": r"(?i)(password|passwd|pwd|token|secret|key|credentials?|bearer)\W{1,5}$",
}
OTHER_NUMBER = r"(?i)(\b(no|nr|isbn|issn|doi|order|invoice|version|page|commit|build|sha1?|md5|id)\W+|[#§/=&?]\s?)$"
LABELERS = ("form", "known", "context", "variety")


def _valid(kind: Column, span: Column) -> Column:
    """Whether a strict pattern's match passes the test of its kind."""
    digits = F.regexp_replace(span, "[^0-9]", "")
    n = F.length(digits)
    digit = lambda i: F.substring(digits, n - i, F.lit(1)).cast("int")
    # every second digit from the right counts double, less 9 if above 9
    luhn = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), lambda total, i: total + digit(i) * (1 + i % 2) - F.when((i % 2 == 1) & (digit(i) > 4), 9).otherwise(0))
    part = r"0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"
    return (
        F.when(kind == "ip", span.rlike(rf"^{part}\.{part}\.{part}\.{part}$"))
        .when(kind == "card", n.between(13, 19) & F.when(n.between(13, 19), luhn % 10 == 0))
        .when(kind == "phone", n.between(9, 15))
        .otherwise(True)
    )


def _matches(text: Column, number: int, pattern: Pattern) -> Column:
    """All matches in order, each with the text's length since the one before."""
    between = F.transform(F.split(text, pattern.regex, -1), lambda t: F.struct(F.length(t).alias("gap"), F.right(t, F.lit(CONTEXT_CHARS)).alias("before")))
    spans = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(0))
    both = F.zip_with(between, spans, lambda b, span: F.struct(b["gap"].alias("gap"), b["before"].alias("before"), span.alias("span")))
    numbered = F.transform(both, lambda m, i: F.struct(F.lit(number).alias("pattern"), i.alias("i"), m["gap"].alias("gap"), m["before"].alias("before"), m["span"].alias("span")))
    found = F.filter(numbered, lambda m: m["span"].isNotNull())
    return F.when(text.contains(pattern.contains), found) if pattern.contains else found


def _vote(c: Column, yes: str, no: str) -> Column:
    matches = lambda regex: c.rlike(regex) if regex else F.lit(False)
    return F.when(matches(no), -1).when(matches(yes), 1).otherwise(0)


def _by_kind(choices: dict[str, Column]) -> Column:
    chosen = F.lit(None)
    for kind, value in choices.items():
        chosen = F.when(F.col("kind") == kind, value).otherwise(chosen)
    return chosen


def _spans(found: DataFrame) -> DataFrame:
    """The matches with their place in the text, without the strict ones that
    fail their test and the proposed ones that overlap a strict one."""
    patterns = F.array(*(F.struct(F.lit(p.kind).alias("kind"), F.lit(p.strict).alias("strict")) for p in PATTERNS))
    matches = found.select("row", F.inline("matches")).withColumn("of", F.element_at(patterns, F.col("pattern") + 1))
    before = Window.partitionBy("row", "pattern").orderBy("i")
    end = F.sum(F.col("gap") + F.length("span")).over(before)
    spans = matches.select("row", "of.*", "span", "before", end.alias("end")).withColumn("start", F.col("end") - F.length("span"))
    spans = spans.filter(~F.col("strict") | _valid(F.col("kind"), F.col("span")))
    along = Window.partitionBy("row").orderBy("start")
    last_end = F.max(F.when(F.col("strict"), F.col("end"))).over(along.rangeBetween(Window.unboundedPreceding, 0))
    next_start = F.min(F.when(F.col("strict"), F.col("start"))).over(along.rangeBetween(0, Window.unboundedFollowing))
    overlaps = F.coalesce(last_end > F.col("start"), F.lit(False)) | F.coalesce(next_start < F.col("end"), F.lit(False))
    return spans.withColumn("overlaps", overlaps).filter("strict or not overlaps").drop("overlaps")


def _with_votes(spans: DataFrame) -> DataFrame:
    """Add one vote per labeler: 1 for personal data, -1 against it, 0 for none."""
    span, before = F.col("span"), F.col("before")
    distinct = F.size(F.array_distinct(F.split(F.regexp_replace(span, "[^A-Za-z0-9]", ""), "")))
    return spans.withColumns(
        {
            "form": _by_kind({kind: _vote(span, *FORMS[kind]) for kind in KINDS}),
            "known": _by_kind({kind: _vote(span, *KNOWN[kind]) for kind in KINDS}),
            "context": F.when(_by_kind({kind: before.rlike(CUES[kind]) for kind in KINDS}), 1).when(before.rlike(OTHER_NUMBER), -1).otherwise(0),
            "variety": F.when(distinct < 4, -1).when(distinct > 6, 1).otherwise(0),
        }
    )


def _features() -> Column:
    """What the classifier sees: the kind, votes for and against, and in tenths
    the length (up to 50) and the share of digits."""
    digits = F.length(F.regexp_replace("span", "[^0-9]", "")) / F.greatest(F.length("span"), F.lit(1))
    flags = [F.col("kind") == kind for kind in KINDS] + [F.col(name) == vote for name in LABELERS for vote in (1, -1)]
    return F.array(*(flag.cast("double") for flag in flags), F.round(F.least(F.length("span"), F.lit(50)) / 50, 1), F.round(digits, 1))


def estimate_reliabilities(votes: DataFrame, rounds: int = EM_ROUNDS) -> Column:
    """The probability that a span is personal data, as an expression over the
    votes, from a table of ``kind``, one vote per labeler and ``n`` spans.

    Starts from the majority; every round estimates how often each labeler votes
    which way on real and on other spans, and weighs the votes by that.
    """
    chance = 1 / (1 + F.exp(-sum(F.col(name) for name in LABELERS).cast("double")))
    groups = [(name, vote) for name in LABELERS for vote in (-1, 0, 1)] + [("kind", kind) for kind in KINDS]
    for _ in range(rounds):
        n, real = F.col("n"), F.col("real")
        in_group = lambda value, name, group: F.sum(F.when(F.col(name) == group, value).otherwise(0.0))
        weighed = votes.withColumn("real", n * chance)
        counts = weighed.agg(F.sum(real), F.sum(n - real), *(in_group(x, *g) for g in groups for x in (real, n - real))).first()
        all_real, all_other, *counts = (c or 0.0 for c in counts)
        log_odds = F.lit(0.0)
        for (name, group), yes, no in zip(groups, counts[::2], counts[1::2], strict=True):
            odds = math.log((yes + 1) / (no + 1))
            if name != "kind":
                odds -= math.log((all_real + 3) / (all_other + 3))
            log_odds += F.when(F.col(name) == group, odds).otherwise(0.0)
        chance = 1 / (1 + F.exp(-log_odds))
    return chance


def train_classifier(spans: DataFrame) -> Column:
    """Whether a span with votes is personal data, as an expression."""
    grouped = materialize(spans.groupBy("kind", *LABELERS, _features().alias("features")).agg(F.count(F.lit(1)).alias("n")))
    votes = materialize(grouped.groupBy("kind", *LABELERS).agg(F.sum("n").alias("n")).coalesce(1))
    if votes.isEmpty():
        return F.lit(False)
    chance = estimate_reliabilities(votes)
    outcome = lambda label, part: F.struct(F.lit(label).alias("label"), part.alias("part"))
    outcomes = F.inline(F.array(outcome(1.0, chance), outcome(0.0, 1 - chance)))
    examples = grouped.select("features", "n", outcomes).groupBy("features", "label").agg(F.sum(F.col("n") * F.col("part")).alias("weight"))
    examples = materialize(examples.select(array_to_vector("features").alias("features"), "label", "weight").coalesce(1))
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(examples)
    weighted = F.zip_with(_features(), F.array(*map(F.lit, model.coefficients.toArray().tolist())), lambda x, w: x * w)
    return F.aggregate(weighted, F.lit(float(model.intercept)), lambda total, x: total + x) > 0


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id`` and ``spans``, an array of ``kind_order``,
    ``start``, ``end`` (code points, end exclusive), ``kind`` and ``strict``, by kind
    and start. Kinds are email, ip, card, phone and secret.

    Null and empty texts have no spans. Repeated rows and rows without an id are
    searched each; other columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    matches = [F.coalesce(_matches(text, number, pattern), F.array()) for number, pattern in enumerate(PATTERNS)]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"), F.concat(*matches).alias("matches"))
    found = materialize(rows)
    spans = materialize(_with_votes(_spans(found)))
    accepted = spans.filter(F.col("strict") | train_classifier(spans))
    entry = F.struct(F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("kind_order"), "start", "end", "kind", "strict")
    per_row = accepted.groupBy("row").agg(F.sort_array(F.collect_list(entry)).alias("spans"))
    return found.select("row", "doc_id").join(per_row, "row", "left").select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every row of the ``documents``
    table; counts and hash cover what the strict patterns found."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    strict = F.filter("spans", lambda s: s["strict"])
    number = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = map(number, ("email", "ip", "card", "phone"))
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
