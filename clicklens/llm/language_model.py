"""A smoothed bigram language model of a corpus, and its score of every text.

With a Dirichlet prior, a word's probability after a context is
``(c(context, word) + STRENGTH * p(word)) / (c(context) + STRENGTH)``.  The
numerator needs only the counts of the word, the denominator only those of the
context.  So all occurrences of a word go to one shard, each shard keeps a trie
of its own words, and a text's score is the sum of what the shards return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.elias_fano import BigramTrie
from clicklens.llm.labels import held_out
from clicklens.llm.text import mix, row_starts, split_words
from clicklens.plans.workspace import materialize

STRENGTH = 1000.0
SHARD_TOKENS = 4_000_000
GROUP_DOCS = 2_000
END = np.uint64(0x656E64)  # the token after the last word
BEGIN = np.uint64(0x626567696E)  # the context of the first one

_COUNTS = "part int, words binary, counts binary"
_TOKENS = "shard int, group long, ids binary, sizes binary, words binary, runs binary, contexts binary, docs binary"
_SUMS = "group long, ids binary, sizes binary, docs binary, sums binary"


def _tokens(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """First text, number of texts, and per token its hash, context and text."""
    for words in split_words(texts, fold_case=True):
        n, starts = words.n_rows, row_starts(words.rows, words.n_rows)
        place = np.arange(len(words.hashes)) + words.rows  # one more token per text before
        token = np.full(len(place) + n, END, np.uint64)
        token[place] = words.hashes
        first = starts[:-1] + np.arange(n)
        context = np.roll(token, 1)
        context[first] = BEGIN
        yield words.first_row, n, token, context, np.repeat(np.arange(n), np.diff(starts) + 1)


def _add_counts(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(words, kind="stable")
    words, counts = words[order], counts[order]
    first = np.flatnonzero(np.append(True, words[1:] != words[:-1])) if len(words) else np.empty(0, np.int64)
    return words[first], np.add.reduceat(counts, first) if len(first) else counts


def _training_words(parts: int):
    """Each partition's distinct training words and their counts, by range of hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            trained = ~batch.column(2).to_numpy(zero_copy_only=False)
            for first, _, token, _, row in _tokens(batch.column(1)):
                new, times = np.unique(token[trained[first + row]], return_counts=True)
                words, counts = _add_counts(np.concatenate([words, new]), np.concatenate([counts, times]))
        part = (words >> np.uint64(32)).astype(np.int64) * parts >> 32
        cuts = np.searchsorted(part, np.arange(parts + 1))
        for k in range(parts):
            own = slice(cuts[k], cuts[k + 1])
            if cuts[k] < cuts[k + 1]:
                yield pa.record_batch(
                    [pa.array([k], pa.int32()), pa.array([words[own].tobytes()]), pa.array([counts[own].tobytes()])],
                    names=["part", "words", "counts"],
                )

    return count


def _frequent(threshold: int):
    """Totals of a range of words, and the words more frequent than ``threshold``."""

    def merge(table: pa.Table) -> pa.Table:
        words = np.frombuffer(b"".join(table["words"].to_pylist()), np.uint64)
        words, counts = _add_counts(words, np.frombuffer(b"".join(table["counts"].to_pylist()), np.int64))
        often = counts > threshold
        return pa.table(
            {
                "tokens": [int(counts.sum())],
                "distinct": [len(words)],
                "words": pa.array([words[often].view(np.int64)], pa.list_(pa.int64())),
                "counts": pa.array([counts[often]], pa.list_(pa.int64())),
            }
        )

    return merge


def _dealt(shards: int, frequent: np.ndarray, spread: np.ndarray):
    """Deal the tokens of groups of documents to the shards of their words.  The
    occurrences of a frequent word go to several shards, by their contexts."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, len(batch), GROUP_DOCS):
                some = batch.slice(at, GROUP_DOCS)
                trained = ~some.column(2).to_numpy(zero_copy_only=False)
                parts = [(token, context, first + row) for first, _, token, context, row in _tokens(some.column(1))]
                token, context, row = (np.concatenate(x) for x in zip(*parts))
                context = mix(context, 51)
                key = token.copy()
                if len(frequent):
                    found = np.minimum(np.searchsorted(frequent, token), len(frequent) - 1)
                    hot = frequent[found] == token
                    key[hot] += context[hot] % spread[found[hot]]
                shard = (mix(key, 52) % np.uint64(shards)).astype(np.int32)
                order = np.lexsort((token, shard))
                token, context, row, shard = token[order], context[order], row[order], shard[order]
                cuts = np.searchsorted(shard, np.arange(shards + 1))
                ids, sizes = some.column(0).to_numpy().tobytes(), np.bincount(row, minlength=len(some)).tobytes()
                for k in np.flatnonzero(np.diff(cuts)):
                    own = slice(cuts[k], cuts[k + 1])
                    first = np.flatnonzero(np.append(True, token[own][1:] != token[own][:-1]))
                    columns = (
                        ids,
                        sizes,
                        token[own][first].tobytes(),
                        np.diff(np.append(first, cuts[k + 1] - cuts[k])).astype(np.uint32).tobytes(),
                        (context[own] >> np.uint64(32)).astype(np.uint32).tobytes(),
                        (row[own] * 2 + trained[row[own]]).astype(np.uint16).tobytes(),
                    )
                    names = [c.split()[0] for c in _TOKENS.split(", ")]
                    yield pa.record_batch(
                        [pa.array([k], pa.int32()), pa.array([group]), *(pa.array([c], pa.binary()) for c in columns)], names=names
                    )
                    ids = sizes = None  # they travel once per group
                group += 1

    return deal


def _shard_sums(tokens: int, distinct: int, frequent: np.ndarray, totals: np.ndarray):
    """Build a shard's trie from its training tokens and score all its tokens."""

    def score(table: pa.Table) -> pa.Table:
        def joined(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(table[name].to_pylist()), kind)

        words, rank = np.unique(np.repeat(joined("words", np.uint64), joined("runs", np.uint32)), return_inverse=True)
        context, doc = joined("contexts", np.uint32), joined("docs", np.uint16)
        trained = (doc & 1).astype(bool)
        count = np.bincount(rank[trained], minlength=len(words)).astype(np.int64)
        if len(frequent):
            # a frequent word's occurrences are spread over shards; its total is known
            found = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
            count = np.where(frequent[found] == words, totals[found], count)
        backing = STRENGTH * (count + 1) / (tokens + distinct + 1)
        pairs, at = np.unique((rank.astype(np.uint64) << np.uint64(32)) | context, return_inverse=True)
        pair_count = np.bincount(at[trained], minlength=len(pairs))
        pair_rank, pair_context = (pairs >> np.uint64(32)).astype(np.int64), pairs.astype(np.uint32)
        seen = pair_count > 0
        trie = BigramTrie(
            words, pair_rank[seen], pair_context[seen], np.log10(pair_count[seen] + backing[pair_rank[seen]])
        )
        above = trie.lookup(words[pair_rank], pair_context, np.log10(backing[pair_rank]))
        below = np.where(words == END, 0.0, np.log10(count + STRENGTH))
        # per group and document: score, base score, known tokens
        lengths = np.array([len(x) // 2 for x in table["docs"].to_pylist()])
        owner = np.repeat(np.arange(len(lengths)), lengths) * GROUP_DOCS + (doc >> 1)
        room = len(lengths) * GROUP_DOCS
        per_token = (above[at] - below[rank], np.log10(count + 1.0)[rank], (count > 0)[rank])
        sums = np.stack([np.bincount(owner, x, room) for x in per_token], axis=1).reshape(-1, GROUP_DOCS, 3)
        present = (np.bincount(owner, minlength=room) > 0).reshape(-1, GROUP_DOCS)
        return pa.table(
            {
                "group": table["group"],
                "ids": table["ids"],
                "sizes": table["sizes"],
                "docs": pa.array([np.flatnonzero(p).astype(np.uint16).tobytes() for p in present], pa.binary()),
                "sums": pa.array([s[p].tobytes() for s, p in zip(sums, present)], pa.binary()),
            }
        )

    return score


def _group_scores(table: pa.Table) -> pa.Table:
    """Add up what the shards returned for a group of documents."""
    ids = np.frombuffer(next(x for x in table["ids"].to_pylist() if x is not None), np.int64)
    sizes = np.frombuffer(next(x for x in table["sizes"].to_pylist() if x is not None), np.int64)
    total = np.zeros((len(ids), 3))
    for docs, sums in zip(table["docs"].to_pylist(), table["sums"].to_pylist()):
        total[np.frombuffer(docs, np.uint16)] += np.frombuffer(sums).reshape(-1, 3)
    return pa.table(
        {"doc_id": ids, "n_tokens": sizes, "n_known": total[:, 2].astype(np.int64), "base": total[:, 1], "model": total[:, 0]}
    )


def language_model_scores(docs: DataFrame, folds: int = 7, fold: int = 2) -> DataFrame:
    """The log10 probability of every text of ``docs`` (``doc_id``, ``text``).

    The model learns from all texts but those held out (``fold`` of ``folds`` by a
    checksum of the id).  Tokens are the words, with A-Z as a-z, and an end token;
    null is the empty text.  Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (add-one
    unigrams) and ``score`` (smoothed bigrams).  An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", held_out(F.col("doc_id"), folds, fold).alias("held_out"))
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = size // (6 * SHARD_TOKENS) + 1  # a word and a blank take about six characters
    threshold = SHARD_TOKENS // 8
    counted = texts.mapInArrow(_training_words(shards), _COUNTS)
    found = (
        counted.groupBy("part")
        .applyInArrow(_frequent(threshold), "tokens long, distinct long, words array<long>, counts array<long>")
        .toPandas()
    )
    tokens, distinct = int(found["tokens"].sum()), int(found["distinct"].sum())
    # at most 8 words for each shard's worth of tokens
    frequent = np.array([w for words in found["words"] for w in words], np.int64).view(np.uint64)
    totals = np.array([c for counts in found["counts"] for c in counts], np.int64)
    order = np.argsort(frequent)
    frequent, totals = frequent[order], totals[order]
    spread = (totals // threshold + 1).astype(np.uint64)

    scored = (
        texts.mapInArrow(_dealt(shards, frequent, spread), _TOKENS)
        .groupBy("shard")
        .applyInArrow(_shard_sums(tokens, distinct, frequent, totals), _SUMS)
        .groupBy("group")
        .applyInArrow(_group_scores, "doc_id long, n_tokens long, n_known long, base double, model double")
    )
    trained = texts.where(~F.col("held_out")).count()
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id"), folds, fold).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.lit(float(np.log10(tokens + distinct + 1)))).alias("base_score"),
        # the first word's context occurs once in every training text
        (F.col("model") - F.lit(float(np.log10(trained + STRENGTH)))).alias("score"),
    )
