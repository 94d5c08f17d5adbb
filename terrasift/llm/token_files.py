"""Token-id files: ids in blocks, each block split into byte planes and compressed.

Ids are 32-bit, but most of their high bytes are equal. A block of ids is therefore
transposed: first all lowest bytes, then all second bytes, and so on, and each plane
is compressed by itself with zstandard. A file is

    magic | planes of all blocks | index | length of the index (8 bytes) | magic

where the index lists each block's plane lengths and each document's id and token
count. Documents stand in ascending id order within a file and from file to file.
"""

from __future__ import annotations

import io
import json
import os
import struct
import unicodedata
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrasift.llm.tables import by_bytes, stored
from terrasift.session import read_table, work_dir

MAGIC = b"IDPLANE1"
BLOCK_IDS = 1 << 18  # ids in one block
FILE_IDS = 1 << 25  # a file ends with the document that reaches so many ids
END_ID = 1
WORDS = 550_000  # encoded words and runs a worker remembers; all are dropped beyond that
PARTS = regex.compile(r"'?\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+")
#: How a tokenizer file says that letters, digits, signs and white space are never joined.
SEPARATES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

MANIFEST = "part int, number int, path string, n_docs bigint, n_ids bigint"


class WordEncoder:
    """Encodes texts with any tokenizer file, faster with one that never joins letters, digits, signs and white space.

    Such a tokenizer encodes each run on its own, so distinct words are found first,
    and runs already seen are looked up. Texts in which normalising could move a run's
    limits go to the tokenizer as a whole, as do all texts with other tokenizers.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        rules = json.loads(definition)
        steps = (rules.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        normal = [step["type"] for step in (rules.get("normalizer") or {}).get("normalizers") or []]
        self.separates = steps[0].get("pattern") == {"Regex": SEPARATES} and normal == ["NFC", "Replace", "Lowercase"]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; none for NULL."""
        values = texts.to_pylist()
        plain = [text is None or self.separates and _plain(text) for text in values]
        known = pa.array([text if text and ok else "" for text, ok in zip(values, plain)], pa.string())
        words = pc.ascii_split_whitespace(pc.ascii_lower(known))
        distinct = words.flatten().dictionary_encode()
        ids = self._words(distinct.dictionary.to_pylist())
        sizes = np.array([len(i) // 4 for i in ids], np.int64)
        starts = np.cumsum(sizes) - sizes
        places = distinct.indices.to_numpy()
        runs = sizes[places]
        ends = np.concatenate([[0], np.cumsum(runs)])
        all_ids = np.frombuffer(b"".join(ids), "<u4")
        all_ids = all_ids[np.repeat((starts[places] - ends[:-1]).astype(np.int32), runs) + np.arange(ends[-1], dtype=np.int32)]
        cuts = ends[words.offsets.to_numpy() - words.offsets[0].as_py()]
        found = [all_ids[a:b] for a, b in zip(cuts, cuts[1:])]
        for i in np.flatnonzero(~np.array(plain, bool)):
            found[i] = np.array(self.tokenizer.encode(values[i], add_special_tokens=False).ids, "<u4")
        return found

    def _words(self, words: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each word."""
        if len(self.known) > WORDS:
            self.known.clear()
        known = self.known
        unseen = [word for word in words if word not in known]
        # Code points without a character are classed differently from one Unicode version to the next.
        split = {word: PARTS.findall(word) if word.isprintable() else [word]
                 for word in unseen if not word.isalpha()}
        new = {part for parts in split.values() for part in parts}.difference(known)
        new = list(new.union(filter(str.isalpha, unseen)))
        for start in range(0, len(new), 10_000):
            some = new[start:start + 10_000]
            for part, made in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                known[part] = array("I", made.ids).tobytes()
        for word, parts in split.items():
            known[word] = b"".join([known[part] for part in parts])
        return [known[word] for word in words]


def _plain(text: str) -> bool:
    """Whether the text is in Unicode's composed form and has no dotted capital I, which becomes two characters."""
    return unicodedata.is_normalized("NFC", text) and "\u0130" not in text


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer, kept by a Python worker from task to task."""
    return WordEncoder(definition)


class PlaneWriter:
    """Writes one token file; ids are buffered up to one block."""

    def __init__(self, sink):
        self.sink, self.packer = sink, zstandard.ZstdCompressor(level=3)
        self.blocks: list[list[int]] = []
        self.documents: list[tuple[int | None, int]] = []
        self.waiting, self.held, self.n_ids = [], 0, 0
        sink.write(MAGIC)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.documents.append((doc_id, len(ids) // 4))
        self.waiting.append(ids)
        self.held += len(ids) // 4
        self.n_ids += len(ids) // 4
        if self.held >= BLOCK_IDS:
            self._write(last=False)

    def _write(self, last: bool) -> None:
        ids = np.frombuffer(b"".join(self.waiting), np.uint8).reshape(-1, 4)
        stop = len(ids) if last else len(ids) - len(ids) % BLOCK_IDS
        for start in range(0, stop, BLOCK_IDS):
            planes = np.ascontiguousarray(ids[start:min(start + BLOCK_IDS, stop)].T)
            packed = [self.packer.compress(plane.tobytes()) for plane in planes]
            self.blocks.append([len(p) for p in packed])
            self.sink.write(b"".join(packed))
        self.waiting, self.held = [ids[stop:].tobytes()], len(ids) - stop

    def close(self) -> None:
        self._write(last=True)
        index = json.dumps({"blocks": self.blocks, "documents": self.documents}).encode()
        packed = self.packer.compress(index)
        self.sink.write(packed + struct.pack("<Q", len(packed)) + MAGIC)
        self.sink.close()


def read_planes(source) -> Iterator[tuple[int | None, bytes]]:
    """(doc_id, little-endian 32-bit ids) of each document of an opened token file, block by block."""
    source.seek(-16, io.SEEK_END)
    tail = source.read(16)
    length, = struct.unpack("<Q", tail[:8])
    if tail[8:] != MAGIC:
        raise ValueError("not a token file, or cut short")
    source.seek(-16 - length, io.SEEK_END)
    unpacker = zstandard.ZstdDecompressor()
    index = json.loads(unpacker.decompress(source.read(length)))
    source.seek(len(MAGIC))
    blocks = iter(index["blocks"])
    held, at = b"", 0
    for doc_id, count in index["documents"]:
        parts = [held[at:at + 4 * count]]
        at += 4 * count
        while at > len(held):
            at -= len(held)
            planes = [np.frombuffer(unpacker.decompress(source.read(n)), np.uint8) for n in next(blocks)]
            held = np.stack(planes, axis=1).tobytes()
            parts.append(held[:at])
        yield doc_id, b"".join(parts)


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, id_column: str = "doc_id",
                      text: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encode every whole text, append `end_id` and write the ids to token files under `folder`.

    Returns the manifest: one row per file, with (part, number) in the order of ids.
    Only files in the manifest count; a task that is rerun writes new ones. NULL and
    empty texts hold only the end id, NULL ids come first, and rows with equal ids
    stand together in any order. `folder` must be one that all executors reach.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(spark.read.text(tokenizer, wholetext=True).first()[0])
    ordered = (documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, part, files = word_encoder(definition.value), None, TaskContext.get().partitionId(), []
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        for batch in batches:
            for rows in by_bytes(batch, "text"):
                for doc_id, ids in zip(rows.column("id").to_pylist(), encoder.encode(rows.column("text"))):
                    if writer is None:
                        name = f"{part:06d}-{len(files):04d}-{uuid.uuid4().hex[:12]}.ids"
                        writer = PlaneWriter(store.open_output_stream(f"{path}/{name}"))
                        files.append([part, len(files), f"{folder}/{name}"])
                    writer.add(doc_id, ids.tobytes() + end)
                    if writer.n_ids >= FILE_IDS:
                        writer.close()
                        files[-1] += [len(writer.documents), writer.n_ids]
                        writer = None
        if writer is not None:
            writer.close()
            files[-1] += [len(writer.documents), writer.n_ids]
        if files:
            names = ["part", "number", "path", "n_docs", "n_ids"]
            types = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*files), types)], names)

    return stored(ordered.mapInArrow(write, MANIFEST), "manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document in the files: `start` counts the ids of all documents
    before it, `ids` holds its own as little-endian 32-bit integers."""
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).select("path", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                start, rows, held = row["start"], [], 0
                with store.open_input_file(path) as source:
                    for doc_id, ids in read_planes(source):
                        rows.append((doc_id, start, ids))
                        start += len(ids) // 4
                        held += len(ids)
                        if held > 8_000_000:
                            yield _rows(rows)
                            rows, held = [], 0
                if rows:
                    yield _rows(rows)

    return (files.repartition(max(1, manifest.count()), "path")
            .mapInArrow(read, "doc_id bigint, start bigint, ids binary"))


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "start", "ids"])


def corpus_token_files(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Every document written to token files and read back: its place, token count and checksum.

    Without `tokenizer`, its definition is taken from the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    manifest = write_token_files(read_table(spark, root, "documents"), tokenizer, work_dir(spark, "token-files"))
    return read_token_files(manifest).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
