"""Personal data in texts: checked patterns, extended by the contexts they stand in.

E-mail and IP addresses, payment cards and phone numbers are found by patterns.
These seeds then teach the words that usually precede personal data of a kind, and
other identifiers after the same words are found as well.  Everything is made of
DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.plans.workspace import materialize

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats never step back, so a long run of digits or letters is read
# once.  A match begins at the start of such a run, or where the last one ended.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# anything that could identify someone: a code of six or more digits, letters and joints, with a digit
CANDIDATE = r"(?<![A-Za-z0-9._/+-])(?=[A-Za-z._/+-]*[0-9])[A-Za-z0-9._/+-]{6,}+"

ROUNDS = 3
MIN_SEEDS = 5  # different seeds that a context must precede
MIN_CONFIDENCE = 0.9

_OCTET = "^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})$"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    backwards = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.coalesce(F.try_to_number(d, F.lit("9")), F.lit(0)).cast("int") * (i % 2 + 1))
    return F.aggregate(backwards, F.lit(0), lambda total, x: total + F.when(x > 9, x - 9).otherwise(x)) % 10 == 0


_VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(F.split(value, r"\."), lambda part: part.rlike(_OCTET)),
    "card": lambda value: F.length(_digits(value)).between(14, 19) & _luhn(_digits(value)),
    "phone": lambda value: F.length(_digits(value)).between(10, 15),
}


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``: array of ``start``, ``end`` (code points, end
    exclusive), ``value`` and ``before``, the 40 characters ahead of the match.

    The pieces between the matches give their places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    ends = _running_sum(F.zip_with(gaps, found, lambda gap, value: F.length(gap) + F.length(value)))
    pieces = F.arrays_zip(gaps.alias("gap"), found.alias("value"), ends.alias("end"))
    return F.transform(
        pieces,
        lambda p: F.struct(
            (p["end"] - F.length(p["value"])).alias("start"),
            p["end"].alias("end"),
            p["value"].alias("value"),
            F.right(p["gap"], F.lit(40)).alias("before"),
        ),
    )


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, x: total + x)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _running_sum(numbers: Column, block: int = 128) -> Column:
    """Running sums of an array of ints, by whole blocks and then within a block,
    so that texts with thousands of matches stay cheap."""

    def by_block(blocks: Column) -> Column:
        return _let(F.transform(blocks, _sum), lambda totals: F.flatten(F.transform(blocks, lambda own, b: within(own, totals, b))))

    def within(own: Column, totals: Column, b: Column) -> Column:
        before = _sum(F.slice(totals, F.lit(1), b))
        return _let(before, lambda start: F.transform(own, lambda _, i: start + _sum(F.slice(own, F.lit(1), i + 1))))

    def split(all_numbers: Column) -> Column:
        last = F.size(all_numbers) - 1
        starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(block))).otherwise(F.array().cast("array<int>"))
        return _let(F.transform(starts, lambda at: F.slice(all_numbers, at + 1, F.lit(block))), by_block)

    return _let(numbers, split)


def _span(kind: int, match: Column) -> Column:
    return F.struct(
        match["start"].alias("start"), F.lit(kind).alias("kind"), match["end"].alias("end"), match["value"].alias("value"), match["before"].alias("before")
    )


def _checked(text: Column, number: int, kind: str) -> Column:
    valid = F.filter(matches(text, PATTERNS[kind]), lambda m: _VALID[kind](m["value"]))
    return F.transform(valid, lambda m: _span(number, m))


def _found(text: Column) -> Column:
    """Spans of all kinds whose match passes the kind's check."""
    marks = {"email": text.contains("@"), "phone": text.contains("+")}
    numeric = text.rlike("[0-9]")
    return F.concat(
        *(
            F.when(marks.get(kind, numeric), _checked(text, number, kind)).otherwise(F.array().cast(_SPANS))
            for number, kind in enumerate(KINDS)
        )
    )


_SPANS = "array<struct<start:int,kind:int,end:int,value:string,before:string>>"


def _context(before: Column) -> Column:
    """The last two words ahead of a match, without case and punctuation."""
    words = F.filter(F.split(F.lower(before), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.when(F.size(words) >= 2, F.array_join(F.slice(words, -2, 2), " "))


def contextual_spans(found: DataFrame) -> DataFrame:
    """Identifiers that stand in the contexts of known ones.

    ``found`` has ``doc_id``, ``spans`` (seeds) and ``others`` (further candidates).
    Identifiers found in one generation are seeds of the next, whose contexts may reveal
    more; this ends with the first generation that finds none.
    Returns ``doc_id``, ``start``, ``kind`` and ``end``.
    """
    seeds = found.select("doc_id", F.explode("spans").alias("s")).select(
        _context(F.col("s.before")).alias("context"), F.col("s.value").alias("value"), F.col("s.kind").alias("kind")
    )
    seeds = materialize(seeds.where("context IS NOT NULL").distinct())
    others = materialize(
        found.select("doc_id", F.explode("others").alias("s"))
        .select("doc_id", "s.start", "s.end", _context(F.col("s.before")).alias("context"), F.col("s.value").alias("value"))
        .where("context IS NOT NULL")
    )
    unknown = materialize(others.select("context", "value").distinct())
    revealed = None
    while True:
        taught = _taught(seeds)
        sure = materialize(_sure_values(unknown, taught))
        revealed = sure if revealed is None else revealed.unionByName(sure)
        if sure.isEmpty():
            break
        seeds = materialize(seeds.unionByName(unknown.join(sure, "value")))
        unknown = materialize(unknown.join(sure, "value", "left_anti"))
    return others.join(taught.select("context").distinct(), "context").join(revealed, "value").select("doc_id", "start", "kind", "end")


def _taught(seeds: DataFrame) -> DataFrame:
    """The contexts of at least ``MIN_SEEDS`` different seeds of a kind, with their number."""
    return materialize(seeds.groupBy("context", "kind").agg(F.count_distinct("value").alias("seeds")).where(F.col("seeds") >= MIN_SEEDS))


def _sure_values(unknown: DataFrame, taught: DataFrame) -> DataFrame:
    """The values of ``unknown`` (``context``, ``value``) that the taught contexts show to be of a kind.

    Contexts and values form a graph.  In each round a context is trusted, for a kind,
    by the mean confidence of the values after it (seeds are certain), and a value by the
    mean trust of its contexts.  Equal confidence in two kinds goes to the first of ``KINDS``.
    """
    links = materialize(unknown.join(taught, "context"))
    values = links.groupBy("value", "kind").agg(F.lit(0.0).alias("confidence"))
    for _ in range(ROUNDS):
        trust = (
            links.join(values, ["value", "kind"])
            .groupBy("context", "kind")
            .agg(((F.first("seeds") + F.sum("confidence")) / (F.first("seeds") + F.count("*"))).alias("trust"))
        )
        # rounded, since sums differ in their last digits with the order of the rows
        values = materialize(
            links.join(trust, ["context", "kind"]).groupBy("value", "kind").agg(F.round(F.avg("trust"), 9).alias("confidence"))
        )
    likeliest = F.max_by("kind", F.struct("confidence", -F.col("kind")))
    return values.where(F.col("confidence") >= MIN_CONFIDENCE).groupBy("value").agg(likeliest.alias("kind"))


def _count(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and then kind, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text of ``docs`` (``doc_id``, ``text``).

    Returns one row per document: ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``
    (matches of the patterns), ``base_sha256`` (a digest of their places),
    ``n_contextual`` (identifiers found by their contexts only) and ``spans``, all
    of them as ``kind:start:end`` in code points, end exclusive.  Null counts as the
    empty text, which holds nothing.  ``doc_id`` identifies a row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    candidates = F.when(text.rlike("[0-9]"), matches(text, CANDIDATE)).otherwise(F.array().cast("array<struct<start:int,end:int,value:string,before:string>>"))
    found = materialize(
        docs.select("doc_id", _found(text).alias("spans"), candidates.alias("others")).withColumn(
            # a candidate that overlaps a known span is none
            "others",
            F.filter("others", lambda o: ~F.exists("spans", lambda s: (s["start"] < o["end"]) & (o["start"] < s["end"]))),
        )
    )
    more = contextual_spans(found).groupBy("doc_id").agg(F.collect_set(F.struct("start", "kind", "end")).alias("more"))
    places = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    counts = [_count(F.col("base"), number).alias(f"n_{kind}") for number, kind in enumerate(KINDS)]
    extra = F.coalesce("more", F.array().cast("array<struct<start:int,kind:int,end:int>>"))
    return (
        found.select("doc_id", places.alias("base"))
        .join(more, "doc_id", "left")
        .select(
            "doc_id",
            *counts,
            F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
            F.size(extra).cast("long").alias("n_contextual"),
            _listed(F.concat("base", extra)).alias("spans"),
        )
    )
