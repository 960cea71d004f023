"""Token ids in binary files from which single documents can be read.

A file holds one independent zstandard frame per document, with the ids as
little-endian unsigned 32-bit integers, in ascending document id.  Behind them
lie a skippable frame with the document ids (64-bit signed) and, last, the seek
table of the Zstandard seekable format: each frame's compressed and
decompressed size and a checksum, the low half of its content's XXH64.  Any
zstandard reader decompresses the whole file; a seeking reader fetches the
tables and then only the frames it wants.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowstats.llm.tables import written
from flowstats.llm.tokens import encoder, share_tokenizer

#: Numbers fixed by the Zstandard seekable format.
SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
WITH_CHECKSUMS = 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


def _checksum(data: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Writes one file; it appears under its name when closed, so a task that dies leaves no half file."""

    def __init__(self, path: str, level: int = 1):
        import zstandard

        self.files, self.path = fs.FileSystem.from_uri(path)
        self.files.create_dir(self.path.rpartition("/")[0], recursive=True)
        self.part = f"{self.path}.{uuid.uuid4().hex}.part"
        self.out = self.files.open_output_stream(self.part)
        self.compressor = zstandard.ZstdCompressor(level=level, write_checksum=False)
        self.entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        data = ids.astype("<u4").tobytes()
        frame = self.compressor.compress(data)
        self.out.write(frame)
        self.entries.append((len(frame), len(data), _checksum(data)))
        self.doc_ids.append(doc_id)

    def close(self) -> None:
        ids = np.array(self.doc_ids, "<i8").tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE, len(ids)) + ids)
        table = np.array([*self.entries, (len(ids) + 8, 0, _checksum(b""))], _ENTRY).tobytes()
        self.out.write(struct.pack("<II", SEEK_TABLE, len(table) + 9) + table)
        self.out.write(struct.pack("<IBI", len(self.entries) + 1, WITH_CHECKSUMS, SEEKABLE))
        self.out.close()
        self.files.move(self.part, self.path)


class FrameReader:
    """Reads chosen documents of one file; ``doc_ids`` and ``sizes`` (in ids) need no decompression."""

    def __init__(self, path: str):
        import zstandard

        files, name = fs.FileSystem.from_uri(path)
        self.file = files.open_input_file(name)
        end = self.file.size()
        frames, flags, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != SEEKABLE or not flags & WITH_CHECKSUMS:
            raise ValueError(f"{path} has no seek table with checksums")
        table = np.frombuffer(self.file.read_at(frames * _ENTRY.itemsize, end - 9 - frames * _ENTRY.itemsize), _ENTRY)
        self.entries = table[:-1]
        self.at = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        self.doc_ids = np.frombuffer(self.file.read_at(8 * len(self.entries), int(self.at[-1]) + 8), "<i8")
        self.sizes = self.entries["size"] // 4
        self.decompressor = zstandard.ZstdDecompressor()

    def ids(self, frame: int) -> np.ndarray:
        """The token ids of one document, by its place in ``doc_ids``."""
        entry = self.entries[frame]
        packed = self.file.read_at(int(entry["packed"]), int(self.at[frame]))
        data = self.decompressor.decompress(packed, max_output_size=int(entry["size"]))
        if _checksum(data) != entry["checksum"]:
            raise ValueError(f"the frame of document {self.doc_ids[frame]} is damaged")
        return np.frombuffer(data, "<u4")

    def find(self, doc_id: int) -> np.ndarray | None:
        """The token ids of a document, or None if the file has none of that id."""
        frame = int(np.searchsorted(self.doc_ids, doc_id))
        return self.ids(frame) if frame < len(self.doc_ids) and self.doc_ids[frame] == doc_id else None

    def close(self) -> None:
        self.file.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise whole texts into files below ``folder``, which all executors share.

    Documents go to files in ascending id, across and within files; each ends
    with ``end_id``.  A null text is empty; rows without an id come first, as
    the smallest 64-bit number.  Repeated ids keep a frame each.  Returns the
    stored list of files: ``part``, ``path``, ``documents``, ``tokens`` and
    ``first_token``, the number of tokens in the files before it.  An empty
    table gives no file.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenise, part, writer = encoder(shared), TaskContext.get().partitionId(), None
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for row, ids, offsets in tokenise.encode(batch.column(1)):
                for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    writer = writer or FrameWriter(f"{folder}/part-{part:06d}.zst")
                    writer.add(doc_ids[row + k], np.append(ids[a:b], np.uint32(end_id)))
        if writer:
            writer.close()
            tokens = sum(size for _, size, _ in writer.entries) // 4
            yield pa.RecordBatch.from_pylist([{"part": part, "path": f"{folder}/part-{part:06d}.zst",
                                               "documents": len(writer.entries), "tokens": tokens}])

    smallest = F.lit(-(1 << 63)).cast("long")
    files = (docs.select(F.coalesce(F.col(id_column).cast("long"), smallest).alias("id"), F.col(text_column).cast("string"))
             .repartitionByRange("id").sortWithinPartitions("id")
             .mapInArrow(write, "part long, path string, documents long, tokens long"))
    # One row per file: a running sum over them is short.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return written(files, "token-files").withColumn("first_token", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of listed files: ``doc_id``, ``start`` (tokens before it), ``n_tokens`` and ``ids``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                reader, start = FrameReader(file["path"]), file["first_token"]
                rows, held = [], 0
                for frame, doc_id in enumerate(reader.doc_ids.tolist()):
                    ids = reader.ids(frame)
                    rows.append({"doc_id": doc_id, "start": start, "n_tokens": len(ids), "ids": ids.tobytes()})
                    start, held = start + len(ids), held + len(ids)
                    if held > 1 << 20:
                        yield pa.RecordBatch.from_pylist(rows)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)
                reader.close()

    spread = files.select("path", "first_token").repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
