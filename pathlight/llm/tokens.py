"""Token ids of a corpus in compressed files that can be read document by document.

A file is a sequence of independent Zstandard frames, one per document, each with a checksum
of its own.  Two skippable frames follow, so any Zstandard tool can still decompress the
whole file: one lists the document ids, and the last is the seek table of the public seekable
format (compressed size, size and checksum of every frame, then their number).  A reader
fetches the tables and then only the frames it was asked for.  Ids are unsigned 32-bit
little-endian integers.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pathlight.llm.common import new_file, open_address, read_table, store
from pathlight.plans.workspace import new_run_dir

END_ID = 1
WORD_MODEL = "word_bpe_49k.json"
IDS_MAGIC, SEEK_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
#: Checksums are present: the highest bit of the seek table's descriptor.
WITH_CHECKSUMS = 0x80
#: Words whose ids a worker remembers.
REMEMBERED = 400_000

#: A word that ends at white space, a full stop or a comma, else whatever stands between
#: white space.  The model splits at these places itself, so pieces encode as they do in
#: their text.  For the model, unlike for Python, the separators 1C to 1F are no white space.
PIECE = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[\s.,]|$)|[\S\x1C-\x1F]+")
#: Pieces that are a single word.
ONE_WORD = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch


class Encoder:
    """Encodes texts with a tokenizer that drops white space, remembering pieces' ids.

    Words repeat, so most of a text's ids are looked up.  New words are encoded together and
    told apart by the model's end-of-word tokens.
    """

    def __init__(self, model_file: str):
        self.model = Tokenizer.from_file(model_file)
        vocabulary = self.model.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        words = [p for p in pieces if ONE_WORD(p)]
        ids = np.array(self.model.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1 if len(ids) else []
        if len(ends) == len(words):
            packed, cuts = ids.tobytes(), (4 * np.concatenate(([0], ends))).astype(int).tolist()
            self.known.update(zip(words, (packed[a:b] for a, b in zip(cuts, cuts[1:]))))
        for piece in [p for p in pieces if p not in self.known]:
            encoded = self.model.encode(piece, add_special_tokens=False).ids
            self.known[piece] = np.array(encoded, "<u4").tobytes()

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The packed ids of each text."""
        for text in texts:
            pieces = PIECE.findall(text)
            found = list(map(self.known.get, pieces))
            if None in found:
                self._learn({p for p, f in zip(pieces, found) if f is None})
                found = [f if f is not None else self.known[p] for p, f in zip(pieces, found)]
            yield b"".join(found)


_encoders: dict[str, Encoder] = {}


def shared_encoder(model_file: str) -> Encoder:
    """This worker's encoder for a model file."""
    if model_file not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _encoders[model_file] = Encoder(model_file)
    return _encoders[model_file]


class FrameWriter:
    """Writes documents to an open binary stream, then its tables."""

    def __init__(self, stream, level: int = 3):
        self.stream, self.sizes, self.doc_ids = stream, [], []
        self.compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)

    def write(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.stream.write(frame)
        self.sizes.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.doc_ids.append(doc_id)

    def finish(self) -> None:
        present = np.array([i is not None for i in self.doc_ids], np.uint8).tobytes()
        listed = np.array([i or 0 for i in self.doc_ids], "<i8").tobytes() + present
        self.stream.write(struct.pack("<II", IDS_MAGIC, len(listed)) + listed)
        table = np.array(self.sizes, "<u4").tobytes()
        footer = struct.pack("<IBI", len(self.sizes), WITH_CHECKSUMS, FOOTER_MAGIC)
        self.stream.write(struct.pack("<II", SEEK_MAGIC, len(table) + len(footer)) + table + footer)


def read_frames(stream, wanted: Callable[[int | None], bool] | None = None
                ) -> Iterator[tuple[int | None, bytes]]:
    """``(doc_id, packed ids)`` of a seekable stream's documents in order; only those that
    ``wanted`` accepts are fetched and decompressed.  Raises ``ValueError`` on damage."""
    size = stream.seek(0, os.SEEK_END)
    stream.seek(size - 9)
    frames, _, magic = struct.unpack("<IBI", stream.read(9))
    if magic != FOOTER_MAGIC:
        raise ValueError("the file has no seek table")
    tables = size - 9 - 12 * frames - 8 - 9 * frames
    stream.seek(tables)
    raw = stream.read(9 * frames)
    doc_ids, present = np.frombuffer(raw, "<i8", frames), np.frombuffer(raw, np.uint8, offset=8 * frames)
    stream.seek(size - 9 - 12 * frames)
    table = np.frombuffer(stream.read(12 * frames), "<u4").reshape(-1, 3).tolist()
    at, decompressor = 0, zstandard.ZstdDecompressor()
    for doc_id, there, (packed, length, checksum) in zip(doc_ids.tolist(), present, table):
        doc_id = doc_id if there else None
        if wanted is None or wanted(doc_id):
            stream.seek(at)
            ids = decompressor.decompress(stream.read(packed), max_output_size=length) if length else b""
            if len(ids) != length or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != checksum:
                raise ValueError(f"document {doc_id} is damaged")
            yield doc_id, ids
        at += packed


def write_token_files(docs: DataFrame, folder: str, model_file: str, end_id: int = END_ID
                      ) -> DataFrame:
    """Encode ``docs(doc_id, text)`` and write their ids below ``folder`` in ascending order of
    ``doc_id``; returns ``(part, path, docs, tokens)`` for each file.

    ``end_id`` closes every document, so null and empty texts hold it alone.  Rows that share a
    ``doc_id`` each get a frame, next to each other; those without one come first.  A task that
    is run again writes a file of its own, and only files of the returned table count.
    ``folder`` must be shared by the cluster and new.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, tokens, docs_written = TaskContext.get().partitionId(), 0, 0
        path, stream = new_file(folder, f"part-{part:06d}-{uuid.uuid4().hex}.ids.zst")
        encoder = shared_encoder(model_file)
        with stream:
            writer = FrameWriter(stream)
            for batch in batches:
                texts = (t.as_py() or "" for t in batch.column(1))
                for doc_id, ids in zip(batch.column(0), encoder.encode(texts)):
                    writer.write(doc_id.as_py(), ids + end)
                    tokens += len(ids) // 4 + 1
                    docs_written += 1
            writer.finish()
        yield pa.record_batch([[part], [path], [docs_written], [tokens]],
                              names=["part", "path", "docs", "tokens"])

    written = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text"), "text")
               .mapInArrow(write, "part long, path string, docs long, tokens long"))
    return store(written, folder, "files")


def read_token_files(files: DataFrame, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """``(doc_id, start, n_tokens, ids, file)`` of the documents in ``files``, as returned by
    ``write_token_files``; ``start`` counts the ids of all documents before it.  With
    ``doc_ids``, a bounded collection, frames of other documents stay unread and ``start`` is
    null."""
    return _read(files, "ids binary", lambda ids: ids, pa.binary(), doc_ids)


def token_checksums(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32, file)`` of the documents in ``files``: the unsigned
    CRC-32 of each one's packed ids, computed where the file is read."""
    return _read(files, "ids_crc32 long", zlib.crc32, pa.int64(), None)


def _read(files: DataFrame, column: str, of: Callable, kind: pa.DataType,
          doc_ids: Iterable[int] | None) -> DataFrame:
    wanted = None if doc_ids is None else frozenset(doc_ids)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                files_there, name = open_address(path)
                rows = []
                with files_there.open_input_file(name) as stream:
                    for doc_id, ids in read_frames(stream, wanted and wanted.__contains__):
                        rows.append((doc_id, None if wanted else start, len(ids) // 4, of(ids), path))
                        start += len(ids) // 4
                        if len(rows) == 512:
                            yield _batch(rows, column, kind)
                            rows = []
                yield _batch(rows, column, kind)

    return (starts.repartitionByRange(max(1, files.count()), "part")
            .mapInArrow(read, f"doc_id long, start long, n_tokens long, {column}, file string"))


def _batch(rows: list[tuple], column: str, kind: pa.DataType) -> pa.RecordBatch:
    values = list(zip(*rows)) or [()] * 5
    kinds = (pa.int64(), pa.int64(), pa.int64(), kind, pa.string())
    return pa.record_batch([pa.array(v, k) for v, k in zip(values, kinds)],
                           names=["doc_id", "start", "n_tokens", column.split()[0], "file"])


def encode_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of ``docs`` to new files and return what those hold, by document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    run_dir = new_run_dir(docs.sparkSession, "token-files")
    return token_checksums(write_token_files(docs, run_dir, os.path.join(folder, WORD_MODEL)))


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``documents`` table as token files and describe each document in them."""
    return encode_corpus(read_table(spark, data_dir, "documents"))
