"""Pack documents into training sequences of a fixed length, with little padding.

Each task keeps a fixed number of open sequences. A document's full lengths become
sequences of their own; its rest goes into the open sequence that it fills best. If
it fits none, the fullest one is filled up with the rest's first ids and closed, so
memory does not grow and next to nothing is padded. What is still open at the end
of the tasks is merged: the open sequences of up to 64 tasks are packed again as
pieces, then those of 64 such groups, until one group is left.

Null texts are empty texts, whose only id is the end id. Documents that share an id,
or have none, are packed like any others. An empty corpus has no pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.piece_encoder import encoder
from amity.llm.saved import in_short_batches, save

#: Open sequences of a task.
OPEN_SEQUENCES = 64
#: Shortest start of a piece that is cut off to fill a sequence; a smaller gap is padded.
SHORTEST_CUT = 8
#: Tasks, or groups of them, whose open sequences are merged together.
MERGED = 64

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_OPEN = PIECES + ", closed boolean, part long"


class Piece(NamedTuple):
    """Consecutive ids of one document: its id, ids before the piece, the document's length, the ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


class Packer:
    """Places pieces into at most ``open_sequences`` open sequences of ``length`` ids."""

    def __init__(self, length: int, open_sequences: int = OPEN_SEQUENCES, shortest_cut: int = SHORTEST_CUT) -> None:
        self._length, self._most, self._cut = length, open_sequences, shortest_cut
        self._open: dict[int, list[Piece]] = {}
        self._room: list[tuple[int, int]] = []  # room and key of each open sequence, least room first
        self._next = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece; yields the sequences that this closes."""
        while len(piece.ids) >= self._length:
            yield [piece._replace(ids=piece.ids[: self._length])]
            piece = piece._replace(start=piece.start + self._length, ids=piece.ids[self._length :])
        if not len(piece.ids):
            return
        at = bisect_left(self._room, (len(piece.ids), -1))
        if at == len(self._room):
            if len(self._room) == self._most:
                room, key = self._room.pop(0)
                sequence = self._open.pop(key)
                if room >= self._cut:
                    sequence.append(piece._replace(ids=piece.ids[:room]))
                    piece = piece._replace(start=piece.start + room, ids=piece.ids[room:])
                yield sequence
            room, key = self._length, self._next
            self._open[key], self._next = [], self._next + 1
        else:
            room, key = self._room.pop(at)
        self._open[key].append(piece)
        room -= len(piece.ids)
        if room:
            insort(self._room, (room, key))
        else:
            yield self._open.pop(key)

    def rest(self) -> list[list[Piece]]:
        """The sequences that are still open."""
        return list(self._open.values())


def _rows(sequences: list[list[Piece]], first_id: int, closed: bool, part: int) -> pa.RecordBatch:
    rows = []
    for number, sequence in enumerate(sequences):
        offset = 0
        for p in sequence:
            ids = p.ids.astype("<u4").tobytes()
            rows.append((p.doc_id, p.start, len(p.ids), p.doc_tokens, first_id + number, offset, ids, closed, part))
            offset += len(p.ids)
    columns = list(zip(*rows, strict=True)) or [()] * 9
    types = [pa.int64()] * 6 + [pa.binary(), pa.bool_(), pa.int64()]
    return pa.record_batch(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[c.split()[0] for c in _OPEN.split(", ")]
    )


def _pack(pieces: Iterator[Piece], length: int, level: int, part: int, last: bool) -> Iterator[pa.RecordBatch]:
    """Pack the pieces of one task; sequence ids are counted from the task's own range of numbers."""
    packer, ready, number = Packer(length), [], (level << 56) | (part << 32)
    for piece in pieces:
        ready.extend(packer.add(piece))
        if len(ready) >= 1000:
            yield _rows(ready, number, True, part)
            number += len(ready)
            ready = []
    yield _rows(ready, number, True, part)
    yield _rows(packer.rest(), number + len(ready), last, part)


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack every document's ids, each ended by ``end_id``, into sequences of at most ``length`` ids.

    Returns one row for each piece of a document: doc_id, start (the document's
    ids before it), length, doc_tokens, sequence_id, offset in the sequence, and
    ids as little-endian unsigned 32-bit integers. Each id is in one piece.
    """

    def first_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[Piece]:
            for batch in batches:
                doc_ids = batch.column(0).to_pylist()
                for row, ids, bounds in encoder(tokenizer_file).encode(batch.column(1)):
                    for doc_id, a, b in zip(doc_ids[row:], bounds[:-1].tolist(), bounds[1:].tolist(), strict=False):
                        yield Piece(doc_id, 0, b - a + 1, np.append(ids[a:b], np.uint32(end_id)))

        yield from _pack(pieces(), length, 0, TaskContext.get().partitionId(), False)

    def later_level(level: int, last: bool):
        def merge(table: pa.Table) -> pa.Table:
            table = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
            pieces = (
                Piece(r["doc_id"], r["start"], r["doc_tokens"], np.frombuffer(r["ids"], "<u4")) for r in table.to_pylist()
            )
            return pa.Table.from_batches(_pack(pieces, length, level, table["part"][0].as_py(), last))

        return merge

    packed = save(in_short_batches(docs.select("doc_id", "text")).mapInArrow(first_level, _OPEN), "packed")
    done, level = packed.filter("closed"), 0
    left = packed.filter("not closed")
    parts = (left.agg(F.max("part")).first()[0] or 0) + 1
    while True:
        level, parts = level + 1, -(-parts // MERGED)
        merged = left.withColumn("part", F.floor(F.col("part") / MERGED)).groupBy("part")
        merged = merged.applyInArrow(later_level(level, parts == 1), _OPEN)
        if parts == 1:
            return done.unionByName(merged).drop("closed", "part")
        merged = save(merged, "packed")
        done, left = done.unionByName(merged.filter("closed")), merged.filter("not closed")
