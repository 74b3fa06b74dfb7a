"""Packing of documents into training sequences by lexical retrieval.

The tokens of a document are the terms of a BM25 index, whose statistics are
those of the whole corpus. The index is sharded by content: a document goes
where the tokens lie that weigh most in it, so documents that share their
telling words meet in a shard, wherever they were stored. There a document not
used yet seeds a sequence, and its nearest unused neighbours fill the window,
the last of them cut where the window ends.

Every document is tokenised once, shuffled once and packed in one pass; no
task holds more than one shard, and the driver only the counts of the
vocabulary.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pieces import PieceCache
from .tables import keep
from .text_arrays import LOWER_ASCII, runs, slices, word_spans

# Spark cuts a sequence number into the task's partition and a running number.
_RUNNING_BITS = 33
SHARD_TOKENS = 1 << 20
PARTITION_TOKENS = 1 << 23
_BATCH_BYTES = 8 << 20
_NEAREST = 32
_ROWS = 1 << 8  # documents turned into arrays at a time
_JOINED = 1000  # words given to the tokenizer as one text
K1, B = 1.2, 0.75

# 1: a letter, 2: a symbol next to which a word always ends (an apostrophe may go on)
_KINDS = np.zeros(256, np.uint8)
_KINDS[[ord(c) for c in '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~']] = 2
_KINDS[ord("a") : ord("z") + 1] = 1


@lru_cache(maxsize=1)
def _encoder(definition: str) -> tuple[PieceCache, int]:
    """The tokenizer behind a memory of words, and its greatest id."""
    # Spark runs a task per core already; threads of the library would only wait
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    vocabulary = tokenizer.get_vocab()
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def ids_of(texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(pieces: list[bytes]) -> list[bytes]:
        texts = [x.decode() for x in pieces]
        out: list[bytes | None] = [None] * len(texts)
        # A word of letters is never cut before its tokens are chosen, so many can
        # be encoded as one text and told apart by the tokens that end a word.
        words = [i for i, x in enumerate(texts) if x.isalpha()]
        parts = [words[i : i + _JOINED] for i in range(0, len(words), _JOINED)]
        for part, ids in zip(parts, ids_of([" ".join(texts[i] for i in part) for part in parts])):
            ends = 4 * (np.flatnonzero(ends_word[ids]) + 1)
            if len(ends) == len(part):  # each word has one such token at least
                raw = ids.tobytes()
                for i, a, b in zip(part, [0, *ends.tolist()], ends.tolist()):
                    out[i] = raw[a:b]
        rest = [i for i, x in enumerate(out) if x is None]
        for i, ids in zip(rest, ids_of([texts[i] for i in rest])):
            out[i] = ids.tobytes()
        return out

    return PieceCache(encode, limit=1 << 19), len(ends_word) - 1


def cut_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``word_spans`` cut between letters and symbols as well. The tokenizer cuts
    there too, and fewer pieces differ."""
    starts, ends, _ = word_spans(data, offsets)
    kinds = _KINDS[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = kinds[1:] * kinds[:-1] == 2
    cut[starts] = False  # where a document ends, a word has ended already
    cut = np.flatnonzero(cut)
    starts, ends = np.sort(np.append(starts, cut)), np.sort(np.append(ends, cut))
    return starts, ends, np.searchsorted(starts, offsets)


def term_counts(tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, term, times), by document and term, of the documents that
    lie in ``tokens`` between ``bounds``."""
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    pairs, times = np.unique(doc << 32 | tokens.astype(np.int64), return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, times


def telling_terms(doc: np.ndarray, term: np.ndarray, times: np.ndarray, n: int = 3) -> list[np.ndarray]:
    """The ``n`` terms of each document that tell most about it, from
    ``term_counts``. A tokenizer numbers common terms first, so the number
    stands for the rarity, which is not counted yet."""
    first = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
    rated = np.log1p(term) * times * (K1 + 1) / (times + K1)
    rated = (rated * 2**20).astype(np.int64) << 32 | term
    out = []
    for _ in range(n):
        best = np.maximum.reduceat(rated, first)
        out.append(best & 0xFFFFFFFF)
        rated[rated == np.repeat(best, np.diff(np.append(first, len(doc))))] = 0
    return out


class Statistics:
    """What BM25 knows of the whole corpus: in how many of ``n_docs`` documents
    each term lies (``held``), and their mean length."""

    def __init__(self, held: np.ndarray, n_docs: int, mean_length: float):
        self.idf = np.log1p((n_docs - held + 0.5) / (held + 0.5))
        # a term of one document links it with no other
        self.idf[held < 2] = 0
        self.mean_length = max(mean_length, 1)

    def weights(self, doc: np.ndarray, term: np.ndarray, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        norm = K1 * (1 - B + B * lengths / self.mean_length)
        return self.idf[term] * times * (K1 + 1) / (times + norm[doc])


class Bm25Index:
    """An inverted index of the documents that lie in ``tokens`` between ``bounds``."""

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray, statistics: Statistics):
        doc, term, times = term_counts(tokens, bounds)
        weights = statistics.weights(doc, term, times, np.diff(bounds))
        doc, term, weights = doc[weights > 0], term[weights > 0], weights[weights > 0]
        self.n_docs = len(bounds) - 1
        self.first = np.searchsorted(doc, np.arange(self.n_docs + 1))
        _, self.terms, self.held = np.unique(term, return_inverse=True, return_counts=True)
        self.starts = np.cumsum(self.held) - self.held
        by_term = np.argsort(self.terms, kind="stable")
        self.docs, self.weights = doc[by_term], weights[by_term]

    def neighbours(self, doc: int, rest: np.ndarray | None = None, reach: float = np.inf) -> np.ndarray:
        """Documents by falling score for all terms of ``doc``, itself among them.
        With ``rest``, their unused tokens, only those with some, and no more
        than needed for ``reach`` tokens."""
        terms = self.terms[self.first[doc] : self.first[doc + 1]]
        hits = np.repeat(self.starts[terms], self.held[terms]) + runs(self.held[terms])
        scores = np.bincount(self.docs[hits], self.weights[hits], self.n_docs)
        found = np.flatnonzero(scores if rest is None else scores * (rest > 0))
        scores = -scores[found]
        if rest is not None and len(found) > _NEAREST:
            # the nearest few mostly suffice, and take no sorting of all
            few = np.argpartition(scores, _NEAREST)[:_NEAREST]
            if rest[found[few]].sum() >= reach:
                found, scores = found[few], scores[few]
        return found[np.lexsort((found, scores))]


class Sequences:
    """Pieces of documents laid one after another into sequences of ``window``
    tokens. What is left at the end fills sequences whose lengths are falling
    powers of two, so none needs padding."""

    def __init__(self, window: int, number: int):
        self.window, self.room, self.number = window, window, number
        self.open: list[tuple] = []  # (id, start, ids, document's tokens)
        self.done: list[tuple] = []  # the same, with sequence and offset
        self.size = 0  # bytes done

    def add(self, name, start: int, ids: bytes, doc_tokens: int) -> None:
        """A piece that fits the open sequence."""
        self.open.append((name, start, ids, doc_tokens))
        self.room -= len(ids) // 4
        if not self.room:
            self._close()
            self.room = self.window

    def _close(self) -> None:
        offset = 0
        for piece in self.open:
            self.done.append((*piece, self.number, offset))
            offset += len(piece[2]) // 4
        self.size += 4 * offset
        self.open, self.number = [], self.number + 1

    def finish(self) -> None:
        """Cut the open sequence into ones that are full."""
        left, self.open = self.open, []
        total = self.window - self.room
        while total:
            self.room = 1 << (total.bit_length() - 1)
            total -= self.room
            room = self.room
            while room:
                name, start, ids, doc_tokens = left.pop(0)
                self.open.append((name, start, ids[: 4 * room], doc_tokens))
                if len(ids) > 4 * room:
                    left.insert(0, (name, start + room, ids[4 * room :], doc_tokens))
                room -= len(self.open[-1][2]) // 4
            self._close()

    def take(self, kind: pa.DataType) -> pa.RecordBatch:
        """The pieces of the sequences done since the last call."""
        columns = list(zip(*self.done)) or [()] * 6
        self.done, self.size = [], 0
        names, starts, ids, doc_tokens, numbers, offsets = columns
        lengths = [len(x) // 4 for x in ids]
        arrays = [pa.array(names, kind), *(pa.array(x, pa.int64()) for x in (starts, lengths)), pa.array(ids, pa.binary()), *(pa.array(x, pa.int64()) for x in (doc_tokens, numbers, offsets))]
        return pa.record_batch(arrays, ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack_shard(names: list, tokens: list[np.ndarray], statistics: Statistics, out: Sequences) -> None:
    """Lay all documents of a shard into ``out``, each seed with its neighbours."""
    sizes = np.array([len(t) for t in tokens])
    index = Bm25Index(np.concatenate(tokens), np.append(0, np.cumsum(sizes)), statistics)
    rest = sizes.copy()

    def place(doc: int) -> bool:
        """Add what fits of a document; whether it ended the sequence."""
        length = min(int(rest[doc]), out.room)
        start = int(sizes[doc] - rest[doc])
        rest[doc] -= length
        ended = length == out.room
        out.add(names[doc], start, tokens[doc][start : start + length].tobytes(), int(sizes[doc]))
        return ended

    for seed in range(len(tokens)):
        while rest[seed]:
            if not place(seed):
                for doc in index.neighbours(seed, rest, out.room).tolist():
                    if place(doc):
                        break


def _unpacked(raw: bytes, n: int) -> np.ndarray:
    """The ``n`` ids of ``raw``, of two or four bytes each."""
    return np.frombuffer(raw, f"<u{len(raw) // n}").astype(np.uint32)


def _tokenised(docs: DataFrame, definition, end_id: int) -> DataFrame:
    """A row per document with its ``tokens``, their number ``n`` and its
    ``telling_terms`` as ``first``, ``second`` and ``third``. The last row of each task holds in ``held`` in how many of its documents each term lies."""

    names = ["id", "tokens", "n", "first", "second", "third", "held"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, known_ids = _encoder(definition.value)
        held = np.zeros(0, np.int64)
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                data = LOWER_ASCII[data]  # the tokenizer ignores case
                starts, ends, first = cut_words(data, offsets)
                ids, counts, _ = cache.tokens(data, starts, ends)
                bounds = np.append(0, np.cumsum(counts))[first]
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                doc, term, times = term_counts(ids, bounds)
                new = np.bincount(term, minlength=len(held))
                new[: len(held)] += held
                held = new
                packed = ids.astype("<u2" if max(known_ids, end_id) < 1 << 16 else "<u4")
                raw, at = packed.tobytes(), (bounds * packed.itemsize).tolist()
                tokens = [raw[a:b] for a, b in zip(at, at[1:])]
                columns = [rows.column("id"), pa.array(tokens, pa.binary()), np.diff(bounds), *telling_terms(doc, term, times), pa.nulls(len(tokens), pa.binary())]
                yield pa.record_batch(columns, names)
        if len(held):
            last = [pa.nulls(1, batch.schema.field("id").type), pa.nulls(1, pa.binary()), *[pa.nulls(1, pa.int64())] * 4, pa.array([held.tobytes()], pa.binary())]
            yield pa.record_batch(last, names)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(read, f"id {kind}, tokens binary, n long, first long, second long, third long, held binary")


def _statistics(tokenised: DataFrame) -> tuple[Statistics, int]:
    """Corpus statistics, and the number of all tokens. The driver gets one
    number per term of the tokenizer's vocabulary."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for raw in batch.column(0).to_pylist():
                held = np.frombuffer(raw, np.int64)
                yield pa.record_batch([np.flatnonzero(held), held[held > 0]], ["term", "held"])

    counts = tokenised.where("held is not null").select("held").mapInArrow(cut, "term long, held long").groupBy("term").agg(F.sum("held")).collect()
    n_docs, n_tokens = tokenised.where("n is not null").agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(max((r[0] for r in counts), default=0) + 1)
    held[[r[0] for r in counts]] = [r[1] for r in counts]
    return Statistics(held, n_docs, n_tokens / max(n_docs, 1)), n_tokens


def pack(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 4096,
    end_id: int = 2,
    tokenizer_path: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    A document's tokens are its ids by the tokenizer and ``end_id``. Returns
    per piece: ``id_col``, ``start`` (its document's tokens before it),
    ``length``, ``ids`` (packed little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (tokens before it there).
    Every token lies in exactly one piece.

    A seed finds its neighbours among the documents of its shard, of about
    ``shard_tokens`` tokens, which share its telling terms. A term that more
    documents share than a shard holds is told apart by the next ones. All
    sequences are full but for the end of each task, where their lengths are
    powers of two.

    ``window`` is a power of two. A null or empty text is packed as ``end_id``
    alone. Repeated rows are packed each; other columns are not read.
    """
    spark = docs.sparkSession
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    tokenised = keep(_tokenised(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), definition, end_id), "packing-tokens")
    known, n_tokens = _statistics(tokenised)
    statistics = spark.sparkContext.broadcast(known)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, names, tokens, size = Sequences(window, TaskContext.get().partitionId() << _RUNNING_BITS), [], [], 0
        for batch in (b.slice(i, _ROWS) for b in batches for i in range(0, b.num_rows, _ROWS)):
            kind = batch.schema.field("id").type
            for name, raw, n in zip(*(batch.column(c).to_pylist() for c in ("id", "tokens", "n"))):
                names.append(name)
                tokens.append(_unpacked(raw, n))
                size += len(tokens[-1])
                if size >= shard_tokens:
                    pack_shard(names, tokens, statistics.value, out)
                    names, tokens, size = [], [], 0
                    if out.size > _BATCH_BYTES:
                        yield out.take(kind)
        if tokens:
            pack_shard(names, tokens, statistics.value, out)
        if out.done or out.open:
            out.finish()
            yield out.take(kind)

    order = ["first", "second", "third", F.xxhash64("id")]
    shards = tokenised.where("tokens is not null").drop("held").repartitionByRange(n_tokens // PARTITION_TOKENS + 1, *order).sortWithinPartitions(*order)
    kind = docs.schema[id_col].dataType.simpleString()
    out = shards.select("id", "tokens", "n").mapInArrow(fill, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return out.withColumnRenamed("id", id_col)
