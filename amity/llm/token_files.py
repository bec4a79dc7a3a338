"""Store the token ids of a corpus as compact files and read them back.

A token file holds the ids of consecutive documents as one array, and where each
document ends as Elias-Fano code, so that any document can be read alone without
a table of 64-bit offsets:

    magic "ids1" | id width 2 or 4 | documents without an id | first id
    | document ids (Elias-Fano) | ends (Elias-Fano) | token ids

Files are the rows of a table that Spark writes: a task that is run again leaves
no half file behind, and any store that Spark knows can hold them. Column
``file`` orders them by document id, ``content`` is the file itself.

Null texts are empty texts. Documents whose id is null come first. Documents
that share an id each keep their own entry. An empty corpus has no files.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amity.llm.elias_fano import EliasFano, encode
from amity.llm.piece_encoder import encoder
from amity.llm.saved import in_short_batches

#: A file is closed when it holds so many ids.
FILE_TOKENS = 4_000_000

_HEADER = struct.Struct("<4sBQq")
_FILES = "file long, n_docs long, n_tokens long, content binary"


def pack_file(doc_ids: list[int | None], ends: np.ndarray, ids: np.ndarray) -> bytes:
    """The bytes of one file: ``ends`` are the ends of the documents in ``ids``."""
    known = np.array([d for d in doc_ids if d is not None], dtype=np.int64)
    first = int(known[0]) if len(known) else 0
    width = 2 if not len(ids) or int(ids.max()) < 1 << 16 else 4
    return b"".join(
        [
            _HEADER.pack(b"ids1", width, len(doc_ids) - len(known), first),
            encode(known - first),
            encode(ends),
            ids.astype(f"<u{width}").tobytes(),
        ]
    )


class TokenFile:
    """One token file."""

    def __init__(self, content: bytes) -> None:
        magic, width, self._without_id, self._first = _HEADER.unpack_from(content)
        if magic != b"ids1":
            raise ValueError("not a token file")
        self._doc_ids = EliasFano(content, _HEADER.size)
        self._ends = EliasFano(content, self._doc_ids.end)
        self.ids = np.frombuffer(content, f"<u{width}", offset=self._ends.end)

    def __len__(self) -> int:
        return self._ends.count

    def doc_ids(self) -> list[int | None]:
        """The documents' ids, in order."""
        return [None] * self._without_id + (self._doc_ids.all() + self._first).tolist()

    def bounds(self) -> np.ndarray:
        """Where each document begins, and the end of the last one."""
        return np.concatenate([[0], self._ends.all()])

    def document(self, i: int) -> np.ndarray:
        """The ids of the document at index ``i``; reads nothing else."""
        return self.ids[self._ends.select(i - 1) if i else 0 : self._ends.select(i)]


def _write_files(end_id: int, tokenizer_file: str, file_tokens: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32
        doc_ids: list[int | None] = []
        parts: list[np.ndarray] = []
        lengths: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            nonlocal number
            ends = np.cumsum(np.concatenate(lengths))
            content = pack_file(doc_ids, ends, np.concatenate(parts))
            row = [[number], [len(doc_ids)], [int(ends[-1])], [content]]
            for kept in (doc_ids, parts, lengths):
                kept.clear()
            number += 1
            return pa.record_batch([*map(pa.array, row[:3]), pa.array(row[3], pa.binary())], names=_names(_FILES))

        for batch in batches:
            batch_ids = batch.column(0).to_pylist()
            for row, ids, bounds in encoder(tokenizer_file).encode(batch.column(1)):
                parts.append(np.insert(ids, bounds[1:], end_id))
                lengths.append(np.diff(bounds) + 1)
                doc_ids.extend(batch_ids[row : row + len(bounds) - 1])
                if sum(map(len, parts)) >= file_tokens:
                    yield close()
        if doc_ids:
            yield close()

    return write


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, file_tokens: int = FILE_TOKENS
) -> None:
    """Encode ``text`` of every document, end each with ``end_id`` and write files in ascending ``doc_id`` order.

    Fails if ``folder`` exists.
    """
    ordered = in_short_batches(docs.select("doc_id", "text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_write_files(end_id, tokenizer_file, file_tokens), _FILES).write.option(
        "compression", "zstd"
    ).parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files in ``folder``: doc_id, start (ids of all documents before it), ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(_FILES).parquet(folder)
    # One row for each file: a few hundred bytes stand for millions of ids.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    columns = "doc_id long, start long, ids binary"

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                file = TokenFile(content.as_py())
                doc_ids, bounds = file.doc_ids(), file.bounds()
                for at in range(0, len(file), 1000):
                    some = bounds[at : at + 1001]
                    ids = [file.ids[a:b].astype("<u4").tobytes() for a, b in zip(some[:-1], some[1:], strict=True)]
                    yield pa.record_batch(
                        [
                            pa.array(doc_ids[at : at + 1000], pa.int64()),
                            pa.array(some[:-1] + start),
                            pa.array(ids, pa.binary()),
                        ],
                        names=_names(columns),
                    )

    return files.join(starts, "file").select("start", "content").mapInArrow(documents, columns)
