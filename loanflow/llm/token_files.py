"""Token ids in Arrow stream files with equal-length sequences.

Each file holds record batches with two columns: ``input_ids``, fixed-size
lists of unsigned integers, and ``mask``, fixed-size lists of booleans that are
false only for the padding behind a file's last token. A reader maps a file
into memory and reaches sequence i by arithmetic, without copying or parsing.

Documents follow each other in ascending doc_id order. The folder's ``index``
(Parquet) says for each document which file holds it and where. Index rows name
the file that their own task attempt wrote, so files left behind by lost or
repeated attempts are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanflow.llm.encoding import IDS, codec
from loanflow.llm.text import chunks, utf8

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256


def _storage(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


class SequenceWriter:
    """Cuts a stream of token ids into sequences and writes them batch by batch."""

    def __init__(self, sink, id_type: np.dtype, length: int, per_batch: int):
        self.length, self.id_type, self.block = length, id_type, length * per_batch
        self.schema = pa.schema([("input_ids", pa.list_(pa.from_numpy_dtype(id_type), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.stream = pa.ipc.new_stream(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.count = 0

    def write(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.id_type))
        self.count += len(ids)
        if self.count >= self.block:
            joined = np.concatenate(self.waiting)
            whole = len(joined) - len(joined) % self.block
            for at in range(0, whole, self.block):
                self._batch(joined[at : at + self.block], self.block)
            self.waiting, self.count = [joined[whole:]], len(joined) - whole

    def _batch(self, ids: np.ndarray, used: int) -> None:
        columns = (pa.array(ids), pa.array(np.arange(len(ids)) < used))
        self.stream.write_batch(pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(c, self.length) for c in columns], schema=self.schema))

    def close(self) -> None:
        if self.count:
            joined = np.concatenate(self.waiting)
            self._batch(np.pad(joined, (0, -len(joined) % self.length)), len(joined))
        self.stream.close()


class SequenceReader:
    """The sequences of one file, mapped into memory where the storage allows it."""

    def __init__(self, folder: str, name: str):
        storage, root = _storage(folder)
        path = f"{root}/{name}"
        source = pa.memory_map(path) if isinstance(storage, fs.LocalFileSystem) else storage.open_input_file(path)
        batches = pa.ipc.open_stream(source).read_all().to_batches()
        self.length = batches[0].schema.field("input_ids").type.list_size if batches else 1
        self.ids = [b.column("input_ids").flatten().to_numpy() for b in batches]
        self.masks = [b.column("mask").flatten() for b in batches]
        self.block = len(self.ids[0]) if batches else 1

    def sequence(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of sequence i."""
        block, at = divmod(i * self.length, self.block)
        return self.ids[block][at : at + self.length], self.masks[block].slice(at, self.length)

    def span(self, start: int, n: int) -> np.ndarray:
        """The n ids from place ``start`` of the file on, which may run over many sequences."""
        parts = []
        while n > 0:
            block, at = divmod(start, self.block)
            parts.append(self.ids[block][at : at + n])
            start, n = start + len(parts[-1]), n - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate([np.zeros(0, IDS), *parts])


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 0, length: int = SEQUENCE_LENGTH) -> None:
    """Encode every whole text, append ``end_id`` to each, and write files and index under ``folder``.

    ``folder`` is a new folder on storage that all executors share. Null and
    empty texts hold the end id alone. Rows without doc_id come first; rows that
    share a doc_id all stay, next to each other.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, name, writer, sink, at = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.arrow", None, None, 0
        coder = codec(tokenizer)
        id_type = np.dtype(np.uint16 if max(coder.size - 1, end_id) < 1 << 16 else np.uint32)
        for batch in batches:
            if writer is None:
                storage, root = _storage(folder)
                storage.create_dir(root, recursive=True)
                sink = storage.open_output_stream(f"{root}/{name}")
                writer = SequenceWriter(sink, id_type, length, SEQUENCES_PER_BATCH)
            counts = []
            for chunk in chunks(utf8(batch.column("text"))):
                for ids in coder.encode(chunk):
                    writer.write(np.append(np.frombuffer(ids, IDS), IDS.type(end_id)))
                    counts.append(len(ids) // IDS.itemsize + 1)
            n = np.array(counts, np.int64)
            offsets = at + np.cumsum(n) - n
            at += int(n.sum())
            columns = [batch.column("doc_id"), pa.array([part] * len(n), pa.int32()), pa.array([name] * len(n)), pa.array(offsets), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "file", "at", "n_tokens"])
        if writer is not None:
            writer.close()
            sink.close()

    rows = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    kind = rows.schema["doc_id"].dataType.simpleString()
    index = rows.mapInArrow(write, f"doc_id {kind}, part int, file string, at long, n_tokens long")
    index.write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's doc_id, start (ids of all documents before it), n_tokens and ids, read from the files.

    ``ids`` is binary: little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = None, None
        for batch in batches:
            ids = []
            for file, at, n in zip(*(batch.column(c).to_pylist() for c in ("file", "at", "n_tokens"))):
                if file != name:
                    name, reader = file, SequenceReader(folder, file)
                ids.append(reader.span(at, n).astype(IDS).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    index = spark.read.parquet(f"{folder}/index")
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("held"))  # one row for each file
    before = files.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("before"))
    rows = index.join(before, "part").select("doc_id", "file", "at", "n_tokens", (F.col("before") + F.col("at")).alias("start"))
    return rows.mapInArrow(read, f"doc_id {index.schema['doc_id'].dataType.simpleString()}, start long, n_tokens long, ids binary")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its place, length and the CRC-32 of its ids, all taken from the files."""
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
