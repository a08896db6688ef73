"""Toxicity from a weighted finite-state grammar of abusive clauses.

Words become symbols: insult, threat, target, negation, report, clause end.
Small transducers rewrite the symbols of a clause one after the other: a
negation turns the insults after it into denied ones, a reporting verb turns
them into quoted ones, a target turns them into addressed ones.  They are
composed into one machine, whose outputs are clause patterns with learned weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.labels import held_out, training_sample
from clicklens.plans.workspace import materialize

THRESHOLD = 0.5
TRAINING_ROWS = 20_000
MIN_DOCUMENTS = 5  # toxic training documents that a learned word or stem must explain
STEM_LETTERS = (4, 5, 6)

# English, German, French and Spanish words of the grammar
THREATS = "kill hurt destroy murder töten umbringen tuer frapper matar golpear".split()
TARGETS = "you your du dich ihr dir tu toi vous tú usted ustedes".split()
NEGATIONS = "not never nicht kein keine pas jamais nunca jamás".split()
REPORTS = "said says called quoted sagte nannte dit appelé dijo llamó".split()
INSULTS = (
    "idiot imbecile moron fool stupid dumb loser scum trash pathetic worthless disgusting clown bastard jerk coward "
    "dummkopf arschloch imbécile connard salaud imbécil estúpido cabrón"
).split()

_LETTERS = re.compile(r"[^\W\d_]+")
_TOKENS = re.compile(r"[^\W\d_]+|[.!?;\n]")

Machine = dict[tuple, dict[str, tuple[tuple, str]]]
PLAIN, DENIED, QUOTED, ADDRESSED = "plain", "denied", "quoted", "addressed"
ABUSE = {"insult", "threat"}


def _scope(opener: str, mark: str, reach: int | None) -> Machine:
    """A transducer that marks abuse within ``reach`` words after ``opener``
    (to the end of the clause if None) and passes everything else on."""
    full = reach or 1
    machine: Machine = {}
    for left in range(full + 1):
        step = left if reach is None else max(left - 1, 0)
        arcs = {opener: ((full,), opener), "end": ((0,), "end"), "other": ((step,), "other")}
        machine[(left,)] = arcs
        for kind in ABUSE:
            arcs[kind] = ((step,), f"{kind} {mark}" if left else kind)
    return machine


def compose(first: Machine, second: Machine) -> Machine:
    """The machine that feeds the outputs of ``first`` to ``second``; a symbol
    that ``second`` has no arc for passes through as any other word does."""
    out: Machine = {}
    for a, arcs in first.items():
        for b, following in second.items():
            out[a + b] = {}
            for symbol in {*arcs, *(s for s in following if s not in arcs)}:
                state, sent = arcs.get(symbol, (arcs["other"][0], symbol))
                head, _, marks = sent.partition(" ")
                then, output = following.get(head, (following["other"][0], head))
                out[a + b][symbol] = (state + then, f"{output} {marks}".strip())
    return out


def grammar() -> Machine:
    """Negation (three words), report and target (rest of the clause), composed."""
    return compose(compose(_scope("negation", DENIED, 3), _scope("report", QUOTED, None)), _scope("target", ADDRESSED, None))


PATTERNS = [f"{kind} {mark}" for kind in sorted(ABUSE) for mark in (PLAIN, DENIED, QUOTED, ADDRESSED)]
# where learning starts from, and stays without evidence: log-odds by pattern
PRIOR = dict(zip(PATTERNS, (4.0, 0.5, 1.5, 5.0, 0.5, 0.0, 0.2, 3.0)))
PRIOR_BIAS = -3.0


class Lexicon(NamedTuple):
    """Abusive words, and stems that abusive words begin with."""

    words: frozenset[str]
    stems: frozenset[str]

    def pattern(self) -> re.Pattern:
        """Finds any abusive word in a lower-cased text."""
        stems = "".join(f"|{re.escape(s)}[^\\W\\d_]*" for s in sorted(self.stems))
        return re.compile(rf"(?<![^\W\d_])(?:(?:{'|'.join(map(re.escape, sorted({*self.words, *THREATS})))})(?![^\W\d_]){stems})")

    def symbol(self, word: str) -> str:
        if word in self.words or any(word[:n] in self.stems for n in STEM_LETTERS):
            return "insult"
        return _SYMBOLS.get(word, "other")


_SYMBOLS = {
    **dict.fromkeys(THREATS, "threat"),
    **dict.fromkeys(TARGETS, "target"),
    **dict.fromkeys(NEGATIONS, "negation"),
    **dict.fromkeys(REPORTS, "report"),
    **dict.fromkeys(".!?;\n", "end"),
}


def clause_patterns(text: str, lexicon: Lexicon, found: re.Pattern, machine: Machine) -> np.ndarray:
    """How often each pattern of ``PATTERNS`` matches in ``text``.

    An abusive word counts once, by its strongest mitigating mark: denied before
    quoted before addressed.  Only clauses with an abusive word are read.
    """
    counts = np.zeros(len(PATTERNS))
    text = text.lower()
    read = 0
    for hit in found.finditer(text):
        if hit.start() < read:
            continue
        begin = max(text.rfind(c, read, hit.start()) for c in ".!?;\n") + 1 or read
        end = re.compile(r"[.!?;\n]|\Z").search(text, hit.end()).end()
        state = next(iter(machine))
        for word in _TOKENS.findall(text, begin, end):
            state, output = machine[state].get(lexicon.symbol(word), machine[state]["other"])
            kind, _, marks = output.partition(" ")
            if kind in ABUSE:
                mark = next((m for m in (DENIED, QUOTED, ADDRESSED) if m in marks), PLAIN)
                counts[PATTERNS.index(f"{kind} {mark}")] += 1
        read = end
    return counts


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct words, and stems (ending in ``*``) of longer words."""
    for batch in batches:
        for doc_id, label, text in zip(*(c.to_pylist() for c in batch.columns)):
            words = {w for w in _LETTERS.findall((text or "").lower()) if len(w) > 2}
            terms = [*words, *{w[:n] + "*" for w in words for n in STEM_LETTERS if len(w) > n}]
            n = len(terms)
            yield pa.record_batch(
                [pa.array([doc_id] * n, pa.int64()), pa.array([label] * n, pa.int32()), pa.array(terms, pa.string())],
                names=["doc_id", "label", "term"],
            )


def learn_lexicon(texts: DataFrame) -> Lexicon:
    """Abusive words and stems from a bounded table (``doc_id``, ``label``, ``text``).

    A term qualifies if it is far more frequent in toxic documents.  Terms are then
    taken greedily, each for the toxic documents that no earlier one explains, so
    words that merely stand beside abuse are passed over.  Built-in words that the
    sample shows to be mostly harmless are dropped.
    """
    terms = materialize(texts.mapInArrow(_terms, "doc_id long, label int, term string"))
    counts = terms.groupBy("term").agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
    telling = counts.where((F.col("toxic") >= MIN_DOCUMENTS) & (F.col("toxic") >= 0.95 * F.col("all")))
    rows = terms.where("label = 1").join(telling.select("term"), "term").select("doc_id", "term").toPandas()
    seeds = counts.where(F.col("term").isin(INSULTS) & (F.col("all") >= MIN_DOCUMENTS) & (2 * F.col("toxic") < F.col("all")))
    harmless = {r.term for r in seeds.collect()}
    chosen = set()
    while len(rows):
        support = rows["term"].value_counts()
        support = support[support >= MIN_DOCUMENTS]
        if support.empty:
            break
        # of equally good terms, the longest is the most specific
        term = max(support.index, key=lambda t: (support[t], len(t), t))
        chosen.add(term)
        rows = rows[~rows["doc_id"].isin(rows.loc[rows["term"] == term, "doc_id"])]
    stems = frozenset(t[:-1] for t in chosen if t.endswith("*"))
    return Lexicon(frozenset({*INSULTS} - harmless | {*(t for t in chosen if not t.endswith("*"))}), stems)


def _matched(lexicon: Lexicon):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, machine = lexicon.pattern(), grammar()
        for batch in batches:
            counts = [clause_patterns(t or "", lexicon, found, machine) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.list_(pa.float64()))], names=["doc_id", "patterns"])

    return match


def pattern_weights(patterns: np.ndarray, labels: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic weights of the matched patterns, held near their prior values."""
    prior = np.array([PRIOR[p] for p in PATTERNS])
    weights, bias = prior.copy(), PRIOR_BIAS
    x = np.log2(1 + patterns)
    for _ in range(steps if len(labels) else 0):
        error = 1 / (1 + np.exp(-np.clip(x @ weights + bias, -30, 30))) - labels
        scale = x.sum(axis=0) + 5
        weights = weights - 2 * (x.T @ error + 0.5 * (weights - prior)) / scale
        bias -= 2 * error.mean()
    return weights, float(bias)


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """The probability that each of ``docs`` (``doc_id``, ``text``) is toxic.

    Abusive words, stems and pattern weights are learned from ``labels.toxic`` on at
    most ``training_rows`` labelled documents outside the held-out fifth; the score
    sees nothing but the whole text.  Returns ``doc_id``, ``held_out``, ``score`` and
    ``predicted`` (1 from ``threshold`` on).  Null and empty texts match nothing and get
    the lowest score.  Without labels the built-in words and weights apply.
    """
    sample = training_sample(labels, "toxic", training_rows)
    # at most training_rows rows of two numbers
    texts = materialize(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "label", "text"))
    lexicon = learn_lexicon(texts)
    match, schema = _matched(lexicon), "doc_id long, patterns array<double>"
    known = texts.select("doc_id", "text").mapInArrow(match, schema).join(texts.select("doc_id", "label"), "doc_id").toPandas()
    patterns = np.array(known["patterns"].tolist(), float).reshape(len(known), len(PATTERNS))
    weights, bias = pattern_weights(patterns, known["label"].to_numpy(float))
    odds = F.lit(bias)
    for k, weight in enumerate(weights):
        odds = odds + F.lit(float(weight)) * F.log2(1 + F.col("patterns")[k])
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))
    return (
        docs.select("doc_id", "text")
        .mapInArrow(match, schema)
        .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )
