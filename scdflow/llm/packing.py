"""Packing of tokenized documents into training sequences of a fixed capacity.

Each task tokenizes its documents and packs their pieces best-fit: longest piece
first, each into the fullest sequence that still has room.  Sequences that are
nearly full are final.  The others become items themselves and are merged by the
same rule, in ever fewer groups of bounded size, until one group is left or
merging no longer saves anything.

Documents may come in a training order.  Sequences are then merged with others near
them in that order, and numbered by the mean place of their tokens.

A document is its token ids and an end token.  Only documents longer than a
sequence are cut, every piece but the last being a full sequence.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scdflow.llm.working_tables import written
from scdflow.sources.tables import read_table

CAPACITY = 4096
END_TOKEN = 1
#: A sequence with at most this many free places is final.
SLACK = 8
#: Underfull sequences that one merging task takes on average, and pieces that a first task packs at once.
MERGE_ITEMS = 20_000
LOCAL_ITEMS = 50_000
#: Runs of text that a task's tokenizer remembers before it starts to forget those not seen again.
REMEMBERED = 150_000

#: Marks that a word may end in; an apostrophe can belong to it.
_MARKS = ".,!?;:*$#%&|()[]\"+-=/"

_PIECE = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64()), ("place", pa.int64()), ("ids", pa.binary())])
_SEQUENCES = pa.schema([("used", pa.int32()), ("pieces", pa.list_(_PIECE))])
_SEQUENCES_DDL = ("used int, pieces array<struct<doc_id: long, piece: int, start: long, length: long, "
                  "ids_crc32: long, place: long, ids: binary>>")


class WordTokenizer(dict):
    """Token ids of whole texts, from a tokenizer that lower-cases and never joins text across white space.

    Ids of a run between blanks don't depend on its surroundings, so a run is
    tokenized once and remembered, as little-endian unsigned 32-bit numbers.  A
    word and the marks after it are tokenized apart, as the tokenizer itself does.
    """

    def __init__(self, path: str):
        super().__init__({"": b""})
        self._tokenizer = Tokenizer.from_file(path)
        self._older: dict[str, bytes] = {}
        # Western letters, which no normalization joins or splits, as the model spells them
        letters = [c for c in map(chr, range(97, 256)) if c.isalpha() and c == c.lower() and c.upper() != c]
        self._spelling = {ord(c): self._tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}

    def __missing__(self, run: str) -> bytes:
        found = self._older.get(run)
        if found is None:
            word = run.rstrip(_MARKS)
            lower = word.lower()
            plain = word.isalpha() and (lower.isascii() or self._spelling.keys() >= set(map(ord, lower)))
            if plain and lower != run:
                found = self[lower] + self[run[len(word):]]
            elif plain:
                spelled = run if run.isascii() else run.translate(self._spelling)
                found = _packed([t.id for t in self._tokenizer.model.tokenize(spelled)])
            else:
                found = _packed(self._tokenizer.encode(run, add_special_tokens=False).ids)
        self[run] = found
        return found

    def encode(self, text: str) -> bytes:
        """The text's ids."""
        if len(self) > REMEMBERED:
            self._older = dict(self)
            self.clear()
            self[""] = b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, with what it remembers."""
    return WordTokenizer(path)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Item numbers by bin, longest item first, each into the fullest bin with room for it."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has r free places
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        fitting = rooms >> lengths[i]
        if fitting:
            room = lengths[i] + (fitting & -fitting).bit_length() - 1
            k = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[k].append(i)
        else:
            room, k = capacity, len(bins)
            bins.append([i])
        room -= lengths[i]
        if room:
            with_room[room].append(k)
            rooms |= 1 << room
    return bins


def _merged(items: list[tuple[int, list]], capacity: int) -> list[tuple[int, list]]:
    return [(sum(items[i][0] for i in group), [piece for i in group for piece in items[i][1]])
            for group in best_fit([used for used, _ in items], capacity)]


def _batches(sequences: list[tuple[int, list]]) -> Iterator[pa.RecordBatch]:
    for k in range(0, len(sequences), 2000):
        part = sequences[k:k + 2000]
        yield pa.RecordBatch.from_arrays(
            [pa.array([used for used, _ in part], pa.int32()), pa.array([pieces for _, pieces in part], pa.list_(_PIECE))],
            schema=_SEQUENCES)


def _pack_locally(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end: int, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    tokenizer, last, items = _tokenizer(path), end.to_bytes(4, "little"), []
    for batch in batches:
        doc_ids, places, texts = batch.column("doc_id").to_pylist(), batch.column("place").to_pylist(), batch.column("text")
        for doc_id, place, text in zip(doc_ids, places, texts):
            ids = tokenizer.encode(text.as_py() or "") + last
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                own = ids[at:at + 4 * capacity]
                items.append((len(own) // 4, [(doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own), place, own if keep_ids else None)]))
        if len(items) > LOCAL_ITEMS:
            packed = _merged(items, capacity)
            yield from _batches([s for s in packed if s[0] >= capacity - SLACK])
            items = [s for s in packed if s[0] < capacity - SLACK]
            if len(items) > LOCAL_ITEMS // 2:  # little is left to gain among them here
                yield from _batches(items)
                items = []
    yield from _batches(_merged(items, capacity))


def _items(table: pa.Table | pa.RecordBatch) -> list[tuple[int, list]]:
    return list(zip(table.column("used").to_pylist(), ([tuple(p.values()) for p in s] for s in table.column("pieces").to_pylist())))


def _merge_underfull(underfull: DataFrame, groups: int, turn: int, capacity: int, ordered: bool) -> DataFrame:
    """Best-fit merging in ``groups`` groups: of neighbours in the training order, or by a hash that changes with ``turn``."""
    if ordered:
        return underfull.withColumn("at", _mean_place()).repartitionByRange(groups, "at").select("used", "pieces").mapInArrow(
            lambda batches: _batches(_merged([item for batch in batches for item in _items(batch)], capacity)), _SEQUENCES_DDL)
    first = F.col("pieces")[0]
    group = F.pmod(F.xxhash64(first["doc_id"], first["piece"], F.lit(turn)), F.lit(groups))
    return underfull.withColumn("merge_group", group).groupBy("merge_group").applyInArrow(
        lambda table: pa.Table.from_batches(_batches(_merged(_items(table), capacity)), schema=_SEQUENCES), _SEQUENCES_DDL)


def _mean_place() -> Column:
    """The mean place of a sequence's tokens in the training order."""
    return F.aggregate("pieces", F.lit(0.0), lambda total, p: total + p["place"] * (p["length"] / F.col("used")))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_token: int = END_TOKEN,
                   keep_ids: bool = False, order: Column | None = None) -> DataFrame:
    """One row for each piece of a document: where its tokens start, how many there are, and its place in a sequence.

    Columns: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, and
    with ``keep_ids`` the token ids as little-endian unsigned 32-bit numbers in
    ``ids``.  ``order``, a whole number for each row of ``docs``, is the training
    order: it is returned as ``place``, and ``sequence_id`` rises with it.  A null or
    empty text is its end token alone.  Repeated rows are packed each for itself,
    other columns are ignored, and an empty table gives no rows.
    """
    ordered = order is not None
    rows = docs.select(F.col("doc_id").cast("long"), "text", (order if ordered else F.lit(None)).cast("long").alias("place"))
    current = written(rows.mapInArrow(
        lambda batches: _pack_locally(batches, tokenizer_path, capacity, end_token, keep_ids), _SEQUENCES_DDL), "sequences")
    final, full = [], F.col("used") >= capacity - SLACK
    while True:
        final.append(current.filter(full))
        underfull = current.filter(~full)
        before = underfull.count()
        groups = -(-before // MERGE_ITEMS)
        if before < 2:
            break
        current = written(_merge_underfull(underfull, groups, len(final), capacity, ordered), "sequences")
        if groups == 1 or current.count() > 0.995 * before:
            underfull = current
            break
    sequences = underfull
    for done in final:
        sequences = sequences.unionByName(done)
    if ordered:
        sequences = sequences.withColumn("at", _mean_place()).repartitionByRange("at").sortWithinPartitions("at")
    lengths = F.transform("pieces", lambda p: p["length"])
    numbered = sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "pieces", lengths.alias("lengths"))
    placed = numbered.select("sequence_id", "lengths", F.posexplode("pieces").alias("nth", "p"))
    offset = F.aggregate(F.slice("lengths", F.lit(1), F.col("nth")), F.lit(0).cast("long"), lambda total, n: total + n)
    columns = ["p.doc_id", "p.piece", "p.start", "p.length", "p.ids_crc32", "sequence_id", offset.alias("offset")]
    return placed.select(*columns, *(["p.place"] if ordered else []), *(["p.ids"] if keep_ids else []))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with the word-level tokenizer in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), path)
