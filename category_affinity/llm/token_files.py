"""Token id files with Elias-Fano encoded document boundaries.

A file holds the ids of its documents end to end, then the document ids and the
boundaries between documents, both as Elias-Fano sequences: the low bits of
each value packed side by side, the high bits as a unary bit vector with a small
count directory for selecting the i-th value.  That takes about two bits and
log2(mean gap) a document, where a table of 64-bit offsets takes 64.

Spark sorts the documents into ranges of ids and one task writes each file, so
the files in order are the corpus in order.  A file is written under a name of
its own and then renamed, so a task that runs again leaves one whole file.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from category_affinity.llm.storage import read_corpus_table, shuffle_partitions, written
from category_affinity.sources.workspace import work_dir

END_ID = 1
MAGIC = b"TOKIDS01"
DIRECTORY_BITS = 4096

# Distinct words whose ids a task remembers at a time.
REMEMBERED_WORDS = 800_000

# Letters whose lower case is one letter, and marks that never join the word they follow.
LATIN = re.compile("[a-zß-öø-ÿ]+")
MARKS = ".,;:!?"
PROBE = "Die Straße, où l'été; ÿ Ærø ALSO: þorn!?".split()

MANIFEST = "part int, path string, first_doc long, documents long, tokens long"


class EliasFano:
    """A non-decreasing sequence of integers from 0 in near-minimal space."""

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        ones = np.unpackbits(high).reshape(-1, DIRECTORY_BITS).sum(1, dtype=np.int64)
        self.directory = np.concatenate([[0], np.cumsum(ones)]).astype(np.uint32)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        low_bits = max(int(values[-1]) // n, 1).bit_length() - 1 if n else 0
        places = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits((values[:, None] >> places & np.uint64(1)).astype(np.uint8).ravel())
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        size = -(-(int(ones[-1]) + 1 if n else 1) // DIRECTORY_BITS) * DIRECTORY_BITS
        high = np.zeros(size, np.uint8)
        high[ones] = 1
        return cls(n, low_bits, low, np.packbits(high))

    def _values(self, first: int, ones: np.ndarray) -> np.ndarray:
        """The values from ``first`` on, given where their bits lie in the high vector."""
        index = np.arange(first, first + len(ones))
        start, end = first * self.low_bits, (first + len(ones)) * self.low_bits
        bits = np.unpackbits(self.low[start // 8 : -(-end // 8)])[start % 8 :][: end - start]
        places = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        low = bits.reshape(len(ones), self.low_bits).astype(np.uint64) @ places if self.low_bits else np.uint64(0)
        return ((ones - index).astype(np.uint64) << np.uint64(self.low_bits)) + low

    def __getitem__(self, i: int) -> int:
        """The i-th value: its block from the directory, then its bit within the block."""
        block = int(np.searchsorted(self.directory, i, "right")) - 1
        width = DIRECTORY_BITS // 8
        ones = np.flatnonzero(np.unpackbits(self.high[block * width : (block + 1) * width]))
        one = ones[i - int(self.directory[block])] + block * DIRECTORY_BITS
        return int(self._values(i, np.array([one]))[0])

    def all(self) -> np.ndarray:
        return self._values(0, np.flatnonzero(np.unpackbits(self.high)))

    def to_bytes(self) -> bytes:
        return struct.pack("<QQQQ", self.n, self.low_bits, len(self.low), len(self.high)) + bytes(self.low) + bytes(self.high)

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[EliasFano, bytes]:
        n, low_bits, n_low, n_high = struct.unpack_from("<QQQQ", data)
        low = np.frombuffer(data, np.uint8, n_low, 32)
        high = np.frombuffer(data, np.uint8, n_high, 32 + n_low)
        return cls(n, low_bits, low, high), data[32 + n_low + n_high :]


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def write_token_file(path: str, documents: Iterable[tuple[int, bytes]], id_bytes: int) -> tuple[int, int, int]:
    """Write (doc_id, packed ids) in ascending order of doc_id.

    Returns the first doc_id, the number of documents and the number of ids.
    """
    store, name = _open(path)
    store.create_dir(os.path.dirname(name))
    doc_ids, ends, total = [], [0], 0
    draft = f"{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        for doc_id, ids in documents:
            out.write(ids)
            total += len(ids) // id_bytes
            doc_ids.append(doc_id)
            ends.append(total)
        first = doc_ids[0] if doc_ids else 0
        index = EliasFano.encode(np.array(doc_ids, np.int64) - first).to_bytes() + EliasFano.encode(np.array(ends)).to_bytes()
        out.write(index + struct.pack("<qQQ8s", first, id_bytes, len(index), MAGIC))
    store.move(draft, name)
    return first, len(doc_ids), total


class TokenFile:
    """Random access to the documents of a token file."""

    def __init__(self, path: str):
        store, name = _open(path)
        self.file = store.open_input_file(name)
        size = self.file.size()
        self.first, self.id_bytes, n_index, magic = struct.unpack("<qQQ8s", self.file.read_at(32, size - 32))
        if magic != MAGIC:
            raise ValueError(f"not a token file: {path}")
        self.doc_ids, rest = EliasFano.from_bytes(self.file.read_at(n_index, size - 32 - n_index))
        self.ends, _ = EliasFano.from_bytes(rest)

    def __len__(self) -> int:
        return self.doc_ids.n

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids from place ``start`` to ``end`` of the file."""
        return np.frombuffer(
            self.file.read_at((end - start) * self.id_bytes, start * self.id_bytes), f"<u{self.id_bytes}"
        )

    def document(self, i: int) -> tuple[int, np.ndarray]:
        """Id and token ids of the i-th document."""
        return self.first + self.doc_ids[i], self.ids(self.ends[i], self.ends[i + 1])


class WordEncoder:
    """Encodes texts word by word with a tokenizer that never joins words.

    It must drop white space and treat each word alone.  Most words recur, so
    their ids are looked up rather than worked out again.  Where the tokenizer
    lower-cases texts and parts words from marks, as a few probes show, new words
    of Latin letters go straight to its model.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        largest = max(self.tokenizer.get_vocab(with_added_tokens=True).values())
        self.id_bytes = 2 if largest < 1 << 16 else 4
        self.known: dict[str, bytes] = {}
        letters = filter(LATIN.fullmatch, map(chr, range(256)))
        split = self.tokenizer.pre_tokenizer
        self.letters = {ord(c): "".join(part for part, _ in split.pre_tokenize_str(c)) if split else c for c in letters}
        self.direct = True
        self._learn(PROBE)
        self.direct = [self.known[word] for word in PROBE] == self._whole(PROBE)
        self.known = {}

    def pack(self, ids: list[int]) -> bytes:
        return np.array(ids, f"<u{self.id_bytes}").tobytes()

    def _whole(self, words: list[str]) -> list[bytes]:
        return [self.pack(x.ids) for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new ``words`` to the known ones."""
        others = []
        for word in words:
            stem = word.rstrip(MARKS)
            letters, marks = stem.lower(), word[len(stem) :]
            if not (self.direct and LATIN.fullmatch(letters)):
                others.append(word)
                continue
            if letters not in self.known:
                self.known[letters] = self.pack([t.id for t in self.model.tokenize(letters.translate(self.letters))])
            if marks and marks not in self.known:
                self.known[marks] = self._whole([marks])[0]
            self.known[word] = self.known[letters] + self.known[marks] if marks else self.known[letters]
        self.known.update(zip(others, self._whole(others), strict=True))

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Packed ids of each text; null counts as empty."""
        end = self.pack([END_ID])
        for text in texts:
            text = text or ""
            # Python also splits at these four control characters, which are no white space to a tokenizer.
            odd = any(c in text for c in "\x1c\x1d\x1e\x1f")
            words = re.split(r"[ \t\n\r\f\v]+", text) if odd else text.split()
            new = [word for word in set(words) if word not in self.known]
            if new:
                if len(self.known) > REMEMBERED_WORDS:
                    self.known, new = {}, list(set(words))
                self._learn(new)
            yield b"".join(map(self.known.__getitem__, words)) + end


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this process, which keeps the words it knows from task to task."""
    return WordEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files in ``folder``, in ascending order of doc_id.

    Returns the manifest: ``part, path, first_doc, documents, tokens, start``,
    where ``start`` counts the ids in earlier files.  Null and empty texts have
    the end id alone, repeated doc_ids are kept, and an empty table gives no files.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = _encoder(model.value), TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}.tokens"
        rows = ((i, ids) for b in batches for i, ids in zip(b.doc_id, encoder.encode(b.text), strict=True))
        first, documents, tokens = write_token_file(path, rows, encoder.id_bytes)
        yield pd.DataFrame([(part, path, first, documents, tokens)], columns=["part", "path", "first_doc", "documents", "tokens"])

    ranges = docs.select("doc_id", "text").repartitionByRange(2 * shuffle_partitions(spark), "doc_id")
    manifest = written(ranges.sortWithinPartitions("doc_id").mapInPandas(write, MANIFEST), "token_manifest")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.where("documents > 0").withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


def read_token_digests(manifest: DataFrame) -> DataFrame:
    """Every document as read back from the files: ``doc_id, start, n_tokens, ids_crc32``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (row for batch in batches for row in batch.itertuples()):
            file = TokenFile(part.path)
            ends = file.ends.all().astype(np.int64)
            checks = [zlib.crc32(file.ids(a, b).astype("<u4").tobytes()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pd.DataFrame(
                {
                    "doc_id": file.doc_ids.all().astype(np.int64) + file.first,
                    "start": part.start + ends[:-1],
                    "n_tokens": np.diff(ends),
                    "ids_crc32": checks,
                }
            )

    files = manifest.repartition(shuffle_partitions(manifest.sparkSession), "part")
    return files.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and read them back.

    ``tokenizer`` is the path of a tokenizer file; by default the word-level BPE
    file in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = json.dumps(json.load(file))
    docs = read_corpus_table(spark, data_dir, "documents")
    return read_token_digests(write_token_files(docs, work_dir(spark, "token_files"), model))
