"""Write tokenized documents as Arrow files of equal-length sequences.

All ids stand one after another in ascending ``doc_id`` order, cut into sequences of
a fixed length.  Each file is in the Arrow IPC file format and holds record batches of
two fixed-size lists: ``ids`` and ``mask`` (false for the padding after a file's last
id).  Any sequence is a slice of the memory-mapped file.  A second file beside it
names the documents and their lengths, since the id that ends a document may also
occur inside one.
"""

from __future__ import annotations

import os
import re
import string
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from encore.llm.ordering import RANGE_BYTES, id_ranges
from encore.llm.storage import rows_per_batch, saved
from encore.session import new_run_folder, read_table

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
CACHED_WORDS = 150_000
TEXTS_AT_ONCE = 700
END_ID = 2
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
PLAIN_WORD = re.compile(f"[{LETTERS}]+")
MARKS = frozenset(string.punctuation.replace("'", "").encode())
WORD_AND_MARKS = re.compile(rb"([^<]*(?:[0-9A-Za-z]|\xc3[\x9f-\xb6\xb8-\xbf]))([!-&(-/:-@\[-`{-~]+)")


class WordEncoder:
    """Token ids of UTF-8 texts as little-endian bytes, with the ids of known words at hand.

    ASCII white space always separates tokens of a vocabulary that drops white
    space, so the ids of a text are those of its words in order.  The same holds
    for punctuation that ends a word after a digit or one of ``LETTERS``, and the case
    of ASCII letters makes no difference.  Texts that may name a special token, which begin
    with ``<|``, keep their case and their words whole.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.kind = id_type(self.tokenizer.get_vocab_size())
        # Words met lately, and those met before them: words that keep coming back are never forgotten.
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        # Most vocabularies leave lower-case words whole; those can go straight to the model, letters spelled its way.
        split = self.tokenizer.pre_tokenizer
        self.spelling = {ord(c): split.pre_tokenize_str(c)[0][0] if split else c for c in LETTERS}
        self.plain_words_are_whole = all(
            self.plain_ids(w) == self.tokenizer.encode(w, add_special_tokens=False).ids
            for w in (*LETTERS, LETTERS, LETTERS[::-1], "the", "reading", "strengthlessly"))

    def plain_ids(self, word: str) -> list[int]:
        """Ids of a word of ``LETTERS``."""
        return [t.id for t in self.tokenizer.model.tokenize(word if word.isascii() else word.translate(self.spelling))]

    def recall(self, words: set[bytes]) -> set[bytes]:
        """Take older words over to those met lately; returns the words that were never met."""
        found = {w: self.older[w] for w in words if w in self.older}
        self.known.update(found)
        return words.difference(found)

    def learn(self, words: set[bytes]) -> None:
        """Encode words that are not known yet, those that differ only in final punctuation once."""
        new = self.recall(words)
        parts = {w: m.groups() for w in new if w and w[-1] in MARKS and (m := WORD_AND_MARKS.fullmatch(w))}
        whole = new.difference(parts)
        whole |= self.recall({p for found in parts.values() for p in found if p not in self.known and p not in whole})
        missing = [p.decode() for p in whole]
        plain = [p for p in missing if self.plain_words_are_whole and PLAIN_WORD.fullmatch(p)]
        other = list(set(missing).difference(plain))
        encoded = self.tokenizer.encode_batch_fast(other, add_special_tokens=False)
        pack = packer(self.kind)
        self.known.update((p.encode(), pack(e.ids)) for p, e in zip(other, encoded))
        self.known.update((p.encode(), pack(self.plain_ids(p))) for p in plain)
        self.known.update((w, b"".join(map(self.known.__getitem__, found))) for w, found in parts.items())

    def word_ids(self, words: list[bytes]) -> list[bytes]:
        ids = list(map(self.known.get, words))
        if None not in ids:
            return ids
        missing = {w for w, found in zip(words, ids) if found is None}
        if len(self.known) > CACHED_WORDS:
            self.older, self.known, missing = self.known, {}, set(words)
        self.learn(missing)
        return list(map(self.known.__getitem__, words))

    def encode(self, texts: pa.Array, end_id: int) -> list[bytes]:
        """Ids of each text and ``end_id``; every distinct word of ``texts`` is looked up once."""
        texts = texts.fill_null(b"").cast(pa.string(), safe=False)
        words = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts)))
        coded = words.flatten().dictionary_encode()
        known = pa.array(self.word_ids(coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        ids = known.take(coded.indices)
        _, borders, data = ids.buffers()
        starts = np.frombuffer(borders, np.int64)[words.offsets.to_numpy() - words.offsets[0].as_py()].tolist() if len(ids) else []
        end = np.array([end_id], self.kind).tobytes()
        view = memoryview(data or b"")
        return [b"".join((view[a:b], end)) for a, b in zip(starts, starts[1:])] if starts else [end] * len(texts)


def packer(kind: str):
    """Function that packs a list of ids into bytes."""
    return lambda ids: struct.pack(f"<{len(ids)}{'H' if kind == '<u2' else 'I'}", *ids)


def id_type(vocabulary_size: int) -> str:
    """Two bytes for an id where they are enough, else four."""
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


#: Encoders of this Python worker, which many tasks share.
_encoders: dict[str, WordEncoder] = {}


def token_column(vocabulary: str, end_id: int):
    """Function of a column of UTF-8 texts: their ids and ``end_id`` as bytes."""
    @arrow_udf("binary")
    def tokens(texts: pa.Array) -> pa.Array:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        if vocabulary not in _encoders:
            pa.default_memory_pool().release_unused()  # by earlier work of this worker
            _encoders[vocabulary] = WordEncoder(vocabulary)
        parts = (texts.slice(i, TEXTS_AT_ONCE) for i in range(0, len(texts), TEXTS_AT_ONCE))
        return pa.array([ids for part in parts for ids in _encoders[vocabulary].encode(part, end_id)], pa.binary())

    return tokens


def copied(column: pa.Array) -> pa.Array:
    """The values of a column in memory of their own; a column keeps all others of its batch in memory, too."""
    return pa.concat_arrays([column, column.slice(0, 0)])


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that executors share."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def _write_file(folder: str, name: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]) -> None:
    """Write under a name of its own and move, so that repeated tasks never leave half a file."""
    system, path = open_folder(folder)
    part = f"{path}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(part) as sink, pa.ipc.new_file(sink, schema) as writer:
        for batch in batches:
            writer.write_batch(batch)
    system.move(part, f"{path}/{name}")


def sequence_batches(chunks: Iterator[np.ndarray], kind: str, length: int) -> Iterator[pa.RecordBatch]:
    """Consecutive ids as record batches of ``ids`` and ``mask``, the last sequence padded with zeros."""
    size, held, n_held = length * SEQUENCES_PER_BATCH, [], 0

    def batch(ids: np.ndarray) -> pa.RecordBatch:
        padded = np.zeros(-(-len(ids) // length) * length, kind)
        padded[:len(ids)] = ids
        return pa.RecordBatch.from_arrays([
            pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(padded)) < len(ids)), length)], ["ids", "mask"])

    for ids in chunks:
        held.append(ids)
        n_held += len(ids)
        if n_held >= size:
            joined = np.concatenate(held)
            whole = n_held // size * size
            yield from (batch(joined[i:i + size]) for i in range(0, whole, size))
            held, n_held = [joined[whole:]], n_held - whole
    if n_held:
        yield batch(np.concatenate(held))


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID,
                      sequence_length: int = SEQUENCE_LENGTH, file_bytes: int = RANGE_BYTES) -> DataFrame:
    """Tokenize ``text`` and write the ids, each document ended by ``end_id``, to ``folder``.

    ``folder`` must be new and on storage that all executors share; ``vocabulary``
    is the path of a tokenizers file that drops white space.  Null and empty texts
    are just ``end_id``.  Documents without a ``doc_id`` come first; equal ids are
    ordered by their tokens.  Returns a row per file: ``file`` (its number, in order),
    ``n_docs`` and ``n_tokens``.
    """
    from tokenizers import Tokenizer

    kind = id_type(Tokenizer.from_file(vocabulary).get_vocab_size())
    n_files, file_no = id_ranges(docs, file_bytes)
    system, path = open_folder(folder)
    system.create_dir(path)
    rows = (docs.select(file_no.alias("file"), F.col("doc_id").cast("long").alias("doc_id"),
                        token_column(vocabulary, end_id)(F.col("text").cast("binary")).alias("tokens"))
            .repartitionById(n_files, F.col("file")).sortWithinPartitions("doc_id", "tokens"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, file = [], [], []
        # This worker may have encoded texts before; their words are not needed any more.
        _encoders.clear()
        pa.default_memory_pool().release_unused()

        def tokens() -> Iterator[np.ndarray]:
            for batch in batches:
                file[:] = file or batch.column("file").slice(0, 1).to_pylist()
                ids.append(copied(batch.column("doc_id")))
                for value in batch.column("tokens"):
                    found = np.frombuffer(value.as_buffer(), kind)
                    lengths.append(len(found))
                    yield found

        schema = pa.schema([(c, pa.list_(pa.from_numpy_dtype(np.dtype(k)), sequence_length))
                            for c, k in (("ids", kind), ("mask", "bool"))])
        name = f"part-{uuid.uuid4().hex}"
        _write_file(folder, name, schema, sequence_batches(tokens(), kind, sequence_length))
        system, path = open_folder(folder)
        if not file:
            system.delete_file(f"{path}/{name}")
            return
        system.move(f"{path}/{name}", f"{path}/tokens-{file[0]:06d}.arrow")
        index = pa.table({"doc_id": pa.chunked_array(ids), "n_tokens": pa.array(lengths, pa.int64())})
        _write_file(folder, f"documents-{file[0]:06d}.arrow", index.schema, index.to_batches())
        yield pa.RecordBatch.from_pydict({"file": pa.array(file, pa.int32()), "n_docs": pa.array([len(lengths)], pa.int64()),
                                          "n_tokens": pa.array([sum(lengths)], pa.int64())})

    with rows_per_batch(docs.sparkSession, TEXTS_AT_ONCE):
        return saved(rows.mapInArrow(write, "file int, n_docs long, n_tokens long"), "token-file-list")


def open_token_file(folder: str, name: str) -> pa.ipc.RecordBatchFileReader:
    """Reader of one file; local files are memory-mapped, so sequences are read without a copy."""
    system, path = open_folder(folder)
    local = isinstance(system, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(f"{path}/{name}") if local else system.open_input_file(f"{path}/{name}"))


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """Every document as the files hold it: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it in all files.  ``ids_crc32`` is
    the checksum of its ids as little-endian unsigned 32-bit numbers.
    """
    start, rows = 0, []
    for r in files.orderBy("file").toLocalIterator():
        rows.append((r.file, start))
        start += r.n_tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, start in ((f, s) for b in batches for f, s in zip(*(c.to_pylist() for c in b.columns))):
            sequences = open_token_file(folder, f"tokens-{file:06d}.arrow")
            parts = (sequences.get_batch(i) for i in range(sequences.num_record_batches))
            held = np.array([], "<u4")
            for docs in open_token_file(folder, f"documents-{file:06d}.arrow").read_all().to_batches(max_chunksize=10_000):
                lengths, sums = docs.column("n_tokens").to_numpy(), []
                for n in lengths:
                    while len(held) < n:
                        part = next(parts)
                        ids, real = part.column("ids").flatten(), part.column("mask").flatten()
                        held = np.concatenate([held, ids.to_numpy()[real.to_numpy(zero_copy_only=False)].astype("<u4")])
                    sums.append(zlib.crc32(held[:n].tobytes()))
                    held = held[n:]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": docs.column("doc_id"), "start": pa.array(start + np.cumsum(lengths) - lengths),
                    "n_tokens": docs.column("n_tokens"), "ids_crc32": pa.array(sums, pa.int64())})
                start += int(lengths.sum())

    listed = files.sparkSession.createDataFrame(rows, "file int, start long")
    return (listed.repartitionById(max(1, len(rows)), F.col("file"))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def tokenize(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Write token files for ``docs`` to a fresh shared folder and return their documents."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_run_folder(docs.sparkSession, "token-files")
    return read_documents(write_token_files(docs, folder, vocabulary), folder)


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents into sequence files and report each document as read back from them."""
    return tokenize(read_table(spark, data_dir, "documents").select("doc_id", "text"))
