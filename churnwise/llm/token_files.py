"""Token ids in compressed files that can be read one document at a time.

Each document is an independent zstandard frame of little-endian 32-bit ids. Two
skippable frames end the file: the documents' ids, then a seek table with each frame's
sizes and checksum. Any zstandard tool can expand a whole file; ``read_documents`` seeks to
the frames it is asked for and expands nothing else.
"""

from __future__ import annotations

import functools
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.columnar import batches_of, rows_of, stored, texts

SKIPPABLE, SEEK_TABLE, SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])

FILES = pa.schema([("file", pa.string()), ("first_doc", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
NUMBERS = "0-9²³¹¼½¾"
#: The split pattern of word-level vocabularies, and the same for Latin text in Python's terms.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LATIN_SPLIT = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]|[^\s{LETTERS}{NUMBERS}]+")
#: Characters whose case, form and class Python and the tokenizer surely see alike.
NOT_LATIN = re.compile("[^\t-\r -įı-ɏ]|<[|]")
WORDS_HELD = 800_000


class Encoder:
    """Texts to token ids, remembering the ids of words it has met.

    Where the vocabulary works word by word (it splits Latin text by ``SPLIT`` after
    lower-casing), a word's ids do not depend on its neighbours. Other texts and other
    vocabularies go through the tokenizer whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        known = json.loads(self.tokenizer.to_str())
        steps = (known["pre_tokenizer"] or {}).get("pretokenizers", [])
        forms = [n["type"] for n in (known["normalizer"] or {}).get("normalizers", [])]
        self.by_word = forms == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in steps] == ["Split", "ByteLevel"] and steps[0]["pattern"] == {"Regex": SPLIT}
        self.spelled = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.words = _Words(self._word)

    def _word(self, word: str) -> bytes:
        spelled = self.spelled.pre_tokenize_str(word)[0][0]
        return np.array([t.id for t in self.tokenizer.model.tokenize(spelled)], "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        """The ids as little-endian 32-bit integers."""
        lower = text.lower()
        # Some Latin capitals have small letters that are not among LETTERS.
        if not self.by_word or NOT_LATIN.search(text) or NOT_LATIN.search(lower):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.words) > WORDS_HELD:
            self.words.clear()
        return b"".join(map(self.words.__getitem__, LATIN_SPLIT.findall(lower)))


class _Words(dict):
    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self.encode(word)
        return ids


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder for each worker process; its words serve every later task."""
    return Encoder(path)


def _skippable(magic: int, data: bytes) -> bytes:
    return struct.pack("<II", magic, len(data)) + data


def write_frames(out, documents: Iterator[tuple[int, bytes]]) -> tuple[int, int]:
    """Write (doc_id, ids) pairs to an open file; returns the numbers of documents and ids."""
    pack = zstandard.ZstdCompressor(3).compress
    names, entries, total = [], [], 0
    for doc_id, ids in documents:
        frame = pack(ids)
        out.write(frame)
        names.append(doc_id)
        entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        total += len(ids) // 4
    out.write(_skippable(SKIPPABLE, np.array(names, "<i8").tobytes()))
    # The last five bytes: number of frames is before them, bit 7 says that checksums are there.
    out.write(_skippable(SEEK_TABLE, np.array(entries, ENTRY).tobytes() + struct.pack("<IBI", len(names), 0x80, SEEK_END)))
    return len(names), total


def read_documents(file: str, wanted: set[int] | None = None) -> Iterator[tuple[int, bytes]]:
    """(doc_id, ids) of a file's documents in order, or of the ``wanted`` ones alone."""
    fs, path = pyarrow.fs.FileSystem.from_uri(file)
    with fs.open_input_file(path) as f:
        size = f.size()
        n, flags, magic = struct.unpack("<IBI", f.read_at(9, size - 9))
        if magic != SEEK_END or not flags & 0x80:
            raise ValueError(f"{file} has no seek table")
        table = size - 9 - n * ENTRY.itemsize
        entries = np.frombuffer(f.read_at(n * ENTRY.itemsize, table), ENTRY)
        names = np.frombuffer(f.read_at(8 * n, table - 8 - 8 * n), "<i8")
        at = np.concatenate([[0], np.cumsum(entries["packed"], dtype=np.int64)])
        expand = zstandard.ZstdDecompressor().decompress
        for k, doc_id in enumerate(names.tolist()):
            if wanted is None or doc_id in wanted:
                ids = expand(f.read_at(int(entries["packed"][k]), int(at[k])), max_output_size=int(entries["size"][k]))
                if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != entries["checksum"][k]:
                    raise ValueError(f"{file}: document {doc_id} is damaged")
                yield doc_id, ids


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every text and write the ids, with ``end_id`` after each document, in ascending ``doc_id`` order.

    ``folder`` must be reachable from every executor; ``tokenizer`` is the path of a
    tokenizer file there. Returns the files that belong to the output: ``file``,
    ``first_doc``, ``n_docs``, ``n_tokens``. A task that is run again writes a new file, and
    only the file of the attempt that counted is listed. Copied rows are written once.
    """
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first, last = encoder(tokenizer), None, None

        def documents():
            nonlocal first, last
            for doc_id, text in rows_of(batches):
                if doc_id != last:
                    first, last = doc_id if first is None else first, doc_id
                    yield doc_id, encode(text) + end

        fs, path = pyarrow.fs.FileSystem.from_uri(folder)
        fs.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.zst"
        with fs.open_output_stream(f"{path}/{name}", compression=None) as out:
            n, total = write_frames(out, documents())
        if n:
            yield from batches_of([(f"{folder}/{name}", first, n, total)], FILES)

    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(run, "file string, first_doc long, n_docs long, n_tokens long"), "token-files")


def token_index(files: DataFrame) -> DataFrame:
    """Read the files back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    start, placed = 0, []
    for r in files.orderBy("first_doc").collect():  # one row for each file
        placed.append((r.file, start))
        start += r.n_tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def documents():
            for file, at in rows_of(batches):
                for doc_id, ids in read_documents(file):
                    yield doc_id, at, len(ids) // 4, zlib.crc32(ids)
                    at += len(ids) // 4

        return batches_of(documents(), DOCUMENTS)

    listed = files.sparkSession.createDataFrame(placed, "file string, start long").repartition(max(1, len(placed)), F.col("file"))
    return listed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
