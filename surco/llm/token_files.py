"""Token ids in binary files: one long id array, with document boundaries in near-minimal space.

A file holds the documents of one range of document ids, in ascending order::

    ids          16- or 32-bit little-endian numbers, all documents one after the other
    documents    Elias-Fano code of the document ids, less the smallest
    boundaries   Elias-Fano code of each document's first position, then the number of ids
    trailer      sizes of the parts, smallest document id, number of documents without an id

Any document's ids are found with two ``select`` calls on the boundaries; there is
no table of 64-bit offsets.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from surco.llm import elias_fano
from surco.llm.encoding import read_definition, text_encoder
from surco.llm.links import shuffles_released
from surco.llm.shared_files import file_system, written_whole
from surco.llm.words import text_slices

#: id bytes, number of ids, bytes of the documents' and the boundaries' code, smallest document id, documents without an id, mark.
TRAILER = "<BQQQqQ4s"
MARK = b"TOKS"
#: Texts are encoded this many bytes at a time: each worker needs about 20 times that for it.
SLICE_BYTES = 4 << 20


class TokenFile:
    """Reads one token file; only the parts asked for are fetched."""

    def __init__(self, path: str):
        store, name = file_system(path)
        self.file = store.open_input_file(name)
        size = self.file.size()
        self.width, self.n_ids, docs, bounds, self.first_doc, self.n_null, mark = struct.unpack(
            TRAILER, self.file.read_at(struct.calcsize(TRAILER), size - struct.calcsize(TRAILER)))
        if mark != MARK:
            raise ValueError(f"{path} is not a token file")
        at = self.width * self.n_ids
        self.documents = elias_fano.EliasFano(self.file.read_at(docs, at))
        self.boundaries = elias_fano.EliasFano(self.file.read_at(bounds, at + docs))

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids at positions ``first`` to ``last - 1``, as unsigned 32-bit numbers."""
        data = self.file.read_at(self.width * (last - first), self.width * first)
        return np.frombuffer(data, f"<u{self.width}").astype("<u4")

    def document(self, i: int) -> np.ndarray:
        """The ids of document number ``i`` of this file."""
        return self.ids(self.boundaries.select(i), self.boundaries.select(i + 1))

    def document_ids(self) -> list[int | None]:
        """The id of each document; those without one come first."""
        return [None] * self.n_null + (self.documents.values().astype(np.int64) + self.first_doc).tolist()


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text", batch_bytes: int = SLICE_BYTES) -> DataFrame:
    """Encode every text, end it with ``end_id`` and write all ids under ``folder`` by ascending document id.

    Returns ``(path, start, n_documents, n_ids)`` for each file, ``start`` being
    the number of ids in the files before it.  Document ids are integers; rows
    without one come first, and rows that share one are ordered by text.  A
    null text is empty and gives just ``end_id``.  An empty table writes no file.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(tokenizer_path))
    rows = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].cast("string").alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition.value)
        width = 2 if max(encoder.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else 4
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        path = f"{folder}/part-{TaskContext.get().partitionId():06d}.tokens"
        numbers, sizes = [], []
        with written_whole(path) as out:
            for batch in chain([first], batches):
                numbers.append(batch.column(0))
                for _, texts in text_slices(batch.column(1), batch_bytes):
                    ids, starts = encoder.encode(texts)
                    ended = np.insert(ids, starts[1:], end_id)
                    sizes.append(np.diff(starts) + 1)
                    out.write(ended.astype(f"<u{width}").tobytes())
            number = pa.chunked_array(numbers)
            known = number.drop_null().to_numpy()
            smallest = int(known[0]) if len(known) else 0
            bounds = np.concatenate(([0], np.cumsum(np.concatenate(sizes))))
            codes = [elias_fano.encode(known.astype(np.uint64) - np.uint64(smallest % (1 << 64))), elias_fano.encode(bounds)]
            out.write(b"".join(codes))
            out.write(struct.pack(TRAILER, width, int(bounds[-1]), *map(len, codes), smallest, number.null_count, MARK))
        yield pa.RecordBatch.from_pylist([{"path": path, "n_documents": len(number), "n_ids": int(bounds[-1])}])

    with shuffles_released(spark):
        written = (rows.repartitionByRange("id").sortWithinPartitions("id", "text")
                   .mapInArrow(write, "path string, n_documents long, n_ids long").collect())
    files, start = [], 0
    for path, n_documents, n_ids in sorted(written):
        files.append((path, start, n_documents, n_ids))
        start += n_ids
    return spark.createDataFrame(files, "path string, start long, n_documents long, n_ids long")


def read_token_files(files: DataFrame, ids_at_once: int = 4 << 20) -> DataFrame:
    """One row per document of the files: ``(doc_id, start, n_tokens, ids_crc32)``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of the document's ids as little-endian unsigned 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                file = TokenFile(path)
                numbers, bounds = file.document_ids(), file.boundaries.values().astype(np.int64)
                at = 0
                while at < len(file):
                    end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + ids_at_once, side="right")) - 1)
                    data, cuts = memoryview(file.ids(bounds[at], bounds[end]).tobytes()), (bounds[at : end + 1] - bounds[at]) * 4
                    sums = [zlib.crc32(data[a:b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(numbers[at:end], pa.int64()), pa.array(bounds[at:end] + start),
                         pa.array(np.diff(bounds[at : end + 1])), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])
                    at = end

    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")

