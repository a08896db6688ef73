"""Packing tokenised documents into training sequences of several lengths."""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

CONTEXT = 4096
TIERS = (4096, 2048, 1024, 512)
STEP_TOKENS = 65_536
END_OF_TEXT = 2
CACHED_WORDS = 1_000_000  # about 200 MB

_WORD = re.compile("[^\\x20\\x09-\\x0D]+")
_PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, context int, step long"
)


class WordTokenizer:
    """Token ids of texts, as little-endian unsigned 32-bit bytes.

    For tokenizers that drop blanks before anything else, so that the ids of a
    text are those of its words in turn.  The ids of recent words are kept.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self._encode = Tokenizer.from_file(path).encode_batch_fast
        self._ids: dict[str, bytes] = {}

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        split = [_WORD.findall(t or "") for t in texts]
        if len(self._ids) > CACHED_WORDS:
            self._ids.clear()
        known = self._ids
        new = list({w for words in split for w in words if w not in known})
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            for word, found in zip(part, self._encode(part, add_special_tokens=False)):
                known[word] = np.array(found.ids, "<u4").tobytes()
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        return [b"".join(map(known.__getitem__, words)) + end for words in split]


@lru_cache(maxsize=1)
def shared_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs in turn."""
    return WordTokenizer(path)


class TierPacker:
    """Packs document pieces ``(length, document, start)`` into full windows.

    Documents are cut into whole windows of the longest tier; what remains is
    routed to the shortest tier that holds it.  Windows open from the longest
    piece down, and their gaps take the longest piece that fits whole.  When
    none fits, the shortest one is cut to fill the gap exactly.
    """

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = sorted(tiers)
        self.waiting: list[tuple[int, int, int]] = []

    def add(self, document: int, length: int) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """Queue a document; yields the whole windows it fills by itself."""
        longest, start = self.tiers[-1], 0
        while length - start >= longest:
            yield longest, [(longest, document, start)]
            start += longest
        if start < length:
            insort(self.waiting, (length - start, document, start))

    def windows(self, last: bool) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """Windows packed from the queued pieces.

        Unless this is the ``last`` call, pieces that fill no window stay queued.
        At the end they go to windows of falling powers of two, so nothing is padded.
        """
        while self.waiting:
            first = self.waiting.pop()
            context = next(t for t in self.tiers if t >= first[0])
            window, gap = [first], context - first[0]
            while gap and self.waiting:
                at = bisect_right(self.waiting, (gap + 1,)) - 1
                if at >= 0:
                    piece = self.waiting.pop(at)
                else:
                    length, document, start = self.waiting.pop(0)
                    piece = (gap, document, start)
                    insort(self.waiting, (length - gap, document, start + gap))
                window.append(piece)
                gap -= piece[0]
            if not gap:
                yield context, window
            elif last:
                yield from _powers_of_two(window)
            else:
                for piece in window:
                    insort(self.waiting, piece)
                return


def _powers_of_two(pieces: list[tuple[int, int, int]]) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    left = sum(p[0] for p in pieces)
    pieces = pieces[::-1]
    while left:
        context = gap = 1 << (left.bit_length() - 1)
        window = []
        while gap:
            length, document, start = pieces.pop()
            used = min(length, gap)
            window.append((used, document, start))
            if used < length:
                pieces.append((length - used, document, start + used))
            gap -= used
        yield context, window
        left -= context


def _packed(tokenizer_path: str):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = shared_tokenizer(tokenizer_path), TierPacker()
        task = TaskContext.get().partitionId() << 32
        documents: dict[int, tuple[int, bytes]] = {}
        sequences = seen = 0
        filled: dict[int, int] = {}

        def rows(windows) -> pa.RecordBatch:
            nonlocal sequences
            out = []
            for context, window in windows:
                offset = 0
                # a step holds windows of one length and equally many tokens
                tokens = filled[context] = filled.get(context, 0) + context
                step = task + (context.bit_length() << 26) + (tokens - 1) // STEP_TOKENS
                for length, document, start in window:
                    doc_id, ids = documents[document]
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    out.append((doc_id, start, length, crc, len(ids) // 4, task + sequences, offset, context, step))
                    offset += length
                sequences += 1
            columns = list(zip(*out)) if out else [[]] * 9
            types = [pa.int64()] * 7 + [pa.int32(), pa.int64()]
            names = [c.split()[0] for c in _PIECES.split(", ")]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                whole = []
                for doc_id, ids in zip(part.column(0).to_pylist(), tokenizer(part.column(1).to_pylist())):
                    documents[seen] = (doc_id, ids)
                    whole.extend(packer.add(seen, len(ids) // 4))
                    seen += 1
                yield rows([*whole, *packer.windows(last=False)])
                queued = {document for _, document, _ in packer.waiting}
                documents = {k: v for k, v in documents.items() if k in queued}
        yield rows(packer.windows(last=True))

    return pack


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Pack the tokens of all ``docs`` (``doc_id``, ``text``) into sequences.

    ``tokenizer_path`` names a tokenizer file present on every worker, of a kind
    that drops blanks.  Each document is its ids and an end-of-text id; null is
    the empty text, and an empty table gives no sequences.  Returns one row per
    piece of a document: ``doc_id``, ``start`` and ``length`` (tokens in the
    document), ``ids_crc32`` (CRC-32 of the piece's ids as little-endian unsigned
    32-bit numbers), ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence),
    ``context`` (the sequence's length) and ``step`` (sequences to train on
    together: one length, about 65,536 tokens).

    Tasks pack their own documents without a shuffle, holding the tokens of a
    thousand documents at a time.
    """
    return docs.select("doc_id", "text").mapInArrow(_packed(tokenizer_path), _PIECES)
