"""Token ids in length-delimited binary record files with an index for shuffled reads.

Documents are written in ascending ``doc_id`` order, one file per partition.  A record is

    length of the data      8 bytes, little-endian
    masked CRC of these     4 bytes
    data                    doc_id (8 bytes), then token ids (2 or 4 bytes each)
    masked CRC of the data  4 bytes

A CRC-32 is masked by turning it 15 bits to the right and adding a constant, so that data which holds CRCs doesn't check itself.  Beside
each file, an index has 16 bytes per record: where the record begins, and how many token ids the file has before it.  A reader can thus
fetch any record, or split a file among tasks, without reading the rest.

Each attempt at a task writes files of its own name.  Only files of attempts that succeeded are listed in the manifest, a table with one
row per file, and readers go by the manifest; what a lost executor left behind is never read.

Defined results: a null or empty text has only the end token.  A null ``doc_id`` comes first and is read back as null.  Repeated rows are
repeated records.  An empty table gives an empty manifest.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dnsenrich.llm.tables import stored
from dnsenrich.llm.words_of_texts import distinct_words
from dnsenrich.session import scratch_dir

NO_ID = -(1 << 63)
MASK = 0xA282EAD8
#: Records that a reading task takes at a time.
RECORDS_A_READ = 20_000
#: Words whose ids a worker remembers.
REMEMBERED = 1_000_000


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


class BatchEncoder:
    """Encodes texts without special tokens.

    A tokenizer that lower-cases texts and splits them into runs of letters, single digits and runs of other signs gives each run the same
    ids everywhere.  For such a one, words of plain letters and signs are encoded once and remembered.  All others go to the library as
    they are.
    """

    RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    PLAIN = re.compile(r"(?:[A-Za-zÀ-ÖØ-öø-ÿ]+|[!-&(-/:;=-@\[-`{-~]+)+")
    RUN = re.compile(r"[a-zß-öø-ÿ]+|[^a-zß-öø-ÿ]+")

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        steps = [x["type"] for x in (spec.get("normalizer") or {}).get("normalizers", [])]
        splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
        self.by_word = steps == ["NFC", "Replace", "Lowercase"] and splits[0].get("pattern") == {"Regex": self.RUNS}
        self.words: dict[str, np.ndarray] = {}
        self.letters: dict[int, str] = {}

    def _run(self, run: str) -> np.ndarray:
        ids = self.words.get(run)
        if ids is None:
            for c in run:
                if ord(c) > 127 and ord(c) not in self.letters:
                    self.letters[ord(c)] = self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0]
            ids = self.words[run] = np.array([t.id for t in self.tokenizer.model.tokenize(run.translate(self.letters))], np.uint32)
        return ids

    def _word(self, word: str) -> np.ndarray:
        if self.PLAIN.fullmatch(word):
            runs = [self._run(r) for r in self.RUN.findall(word.lower())]
            return runs[0] if len(runs) == 1 else np.concatenate(runs)
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        if not self.by_word:
            yield from (np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False))
            return
        if len(self.words) > REMEMBERED:
            self.words.clear()
        at, numbers, words = distinct_words(texts)
        ids = [self._word(w) for w in words]
        sizes = np.array([len(x) for x in ids], np.int64)
        flat, begins = np.concatenate([*ids, np.zeros(0, np.uint32)]), np.cumsum(sizes) - sizes
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            own = numbers[a:b]
            n = sizes[own]
            ends = np.cumsum(n)
            yield flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins[own] - ends + n, n)]


_encoders: dict[int, BatchEncoder] = {}


def encoder_of(definition: str) -> BatchEncoder:
    """One encoder per Python worker, so that tasks share what it remembers."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = BatchEncoder(definition)
    return _encoders[key]


def _writer(folder: str, definition: str, end_id: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pafs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name = f"{root}/part-{part:05d}-{uuid.uuid4().hex}"
        encoder, end = encoder_of(definition), np.array([end_id], np.uint32)
        records = tokens = offset = 0
        index = []
        fs.create_dir(root, recursive=True)
        with fs.open_output_stream(f"{name}.records") as out:
            for batch in batches:
                for k in range(0, batch.num_rows, 2000):
                    rows = batch.slice(k, 2000)
                    for doc, ids in zip(rows.column("doc_id").to_pylist(), encoder.encode(rows.column("text"))):
                        ids = np.concatenate([ids, end])
                        data = struct.pack("<q", doc) + ids.astype(f"<u{width}").tobytes()
                        length = struct.pack("<Q", len(data))
                        out.write(b"".join([length, struct.pack("<I", masked_crc(length)), data, struct.pack("<I", masked_crc(data))]))
                        index.append((offset, tokens))
                        records, tokens, offset = records + 1, tokens + len(ids), offset + len(data) + 16
        with fs.open_output_stream(f"{name}.index") as out:
            out.write(np.array(index, "<u8").tobytes())
        if records:
            yield pa.RecordBatch.from_pylist([{"part": part, "name": os.path.basename(name), "records": records, "tokens": tokens}])

    return write


def write_records(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None) -> tuple[str, DataFrame]:
    """Encode and write all documents.  Returns the folder and the manifest: ``part, name, records, tokens, start``.

    ``start`` counts the ids in the files before.  ``folder`` is a path or URI that all executors share.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    vocabulary = Tokenizer.from_str(definition).get_vocab_size(with_added_tokens=True)
    width = 2 if max(vocabulary, end_id + 1) <= 1 << 16 else 4
    folder = folder or os.path.join(scratch_dir(docs.sparkSession, "token-records"), "files")
    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    files = stored(ordered.mapInArrow(_writer(folder, definition, end_id, width), "part long, name string, records long, tokens long"), "manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return folder, files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0))).withColumn("width", F.lit(width))


def _reader(folder: str, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pafs.FileSystem.from_uri(folder)
        for job in (x for batch in batches for x in batch.to_pylist()):
            n = min(RECORDS_A_READ, job["records"] - job["first"])
            with fs.open_input_file(f"{root}/{job['name']}.index") as f:
                index = np.frombuffer(f.read_at(16 * n, 16 * job["first"]), "<u8").reshape(-1, 2)
            out = []
            with fs.open_input_file(f"{root}/{job['name']}.records") as f:
                f.seek(int(index[0][0]))
                for _, before in index:
                    head = f.read(12)
                    length, crc = struct.unpack("<QI", head)
                    if crc != masked_crc(head[:8]):
                        raise ValueError(f"damaged length in {job['name']}.records")
                    data = f.read(length)
                    if struct.unpack("<I", f.read(4))[0] != masked_crc(data):
                        raise ValueError(f"damaged record in {job['name']}.records")
                    ids = np.frombuffer(data, f"<u{job['width']}", offset=8).astype("<u4")
                    doc = struct.unpack_from("<q", data)[0]
                    row = {"doc_id": None if doc == NO_ID else doc, "start": job["start"] + int(before), "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.tobytes())}
                    out.append(row | ({"ids": ids.astype(np.int64)} if with_ids else {}))
                    if with_ids and len(out) == 500:
                        yield _record_batch(out, with_ids)
                        out = []
            if out:
                yield _record_batch(out, with_ids)

    return read


def _record_batch(rows: list[dict], with_ids: bool) -> pa.RecordBatch:
    fields = [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
    return pa.RecordBatch.from_pylist(rows, pa.schema(fields + [("ids", pa.list_(pa.int64()))] * with_ids))


def read_records(folder: str, manifest: DataFrame, with_ids: bool = True) -> DataFrame:
    """One row per record: ``doc_id, start, n_tokens, ids_crc32`` and, if wanted, ``ids``.  All checksums are verified.

    ``start`` counts the ids of all records before; ``ids_crc32`` is that of the ids as 4-byte little-endian numbers.
    """
    firsts = F.sequence(F.lit(0).cast("long"), F.col("records") - 1, F.lit(RECORDS_A_READ).cast("long"))
    jobs = manifest.select("name", "records", "start", "width", F.explode(firsts).alias("first")).repartition("name", "first")
    kind = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    return jobs.mapInArrow(_reader(folder, with_ids), kind)
