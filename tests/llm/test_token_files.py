"""Token files: an exact round trip against encoding whole texts."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from encore.llm import token_files
from encore.llm.storage import rows_per_batch, saved


@pytest.fixture(scope="module")
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


TEXTS = ["Plain words, and 123 numbers.", None, "", " \n\t ", "# hash # ids", "<|endoftext|> x<|startoftext|>y", "É é ß ΑΣ 中文",
         "don't we'll\x0b'S 's", "long " * 9000, "a" * 5000, "Plain words, and 123 numbers."]


def test_files_give_back_every_document(spark, vocabulary, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    rows = [(i * 3 % 11 if i < 10 else None, t, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[1], "y")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, tokens string").repartition(4)
    folder = f"file://{tmp_path}/tokens"
    files = token_files.write_token_files(docs, folder, vocabulary, sequence_length=64, file_bytes=20_000)
    got = sorted(token_files.read_documents(files, folder).collect(), key=lambda r: r.start)
    encoded = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for i, t in enumerate(TEXTS)}
    want = sorted(((-1 if i is None else i), zlib.crc32(encoded[TEXTS.index(t)].tobytes()), len(encoded[TEXTS.index(t)]))
                  for i, t, _ in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.ids_crc32, r.n_tokens) for r in got) == want
    assert [r.doc_id is None or r.doc_id for r in got] == sorted((r.doc_id is None or r.doc_id for r in got),
                                                                   key=lambda i: -1 if i is True else i)
    assert [r.start for r in got] == list(np.cumsum([0] + [r.n_tokens for r in got])[:-1])
    assert files.count() > 1


def test_words_encode_like_whole_texts(vocabulary, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "CACHED_WORDS", 500)  # so that words are forgotten and recalled
    tokenizer, encoder = Tokenizer.from_file(vocabulary), token_files.WordEncoder(vocabulary)
    rng = random.Random(2)
    parts = ["a", "The", "ing", "é", "E\u0301", "7", "'s", "'S", "'", ".", "...", "»", "…", "$$$", "!", "<|endoftext|>", "<|ENDOFTEXT|>",
             "<", "|>", " ", "  ", "\n", "\xa0", "\u2028", "\x85", "\x1c", "İ", "K", "Σ", "ß", "ÿ!", "Ü", "中", "\u0301", "_", "-"]
    for _ in range(400):
        texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(rng.randint(0, 20))]
        want = [np.array(tokenizer.encode(t, add_special_tokens=False).ids + [2], "<u2").tobytes() for t in texts]
        encoded = pa.array([b"cut off", *(t.encode() for t in texts)], pa.binary()).slice(1)
        assert encoder.encode(encoded, 2) == want, texts


def test_sequences_have_equal_length_and_random_access(spark, vocabulary, tmp_path):
    docs = spark.createDataFrame([(i, "some words to encode " * 40) for i in range(20)], "doc_id long, text string")
    files = token_files.write_token_files(docs, str(tmp_path / "t"), vocabulary, sequence_length=100).collect()
    reader = token_files.open_token_file(str(tmp_path / "t"), "tokens-000000.arrow")
    table = reader.read_all()
    assert table.schema.field("ids").type.list_size == 100
    assert sum(map(sum, table.column("mask").to_pylist())) == files[0].n_tokens == 20 * 201
    assert table.column("ids")[7].as_py() == table.column("ids").to_pylist()[7]


def test_no_documents(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.tokenize(docs, vocabulary).count() == 0


def test_copied_ids_do_not_keep_the_tokens(tmp_path):
    batch = pa.record_batch({"doc_id": pa.array([1, None, 3]), "tokens": [b"x" * 1_000_000] * 3})
    with pa.OSFile(f"{tmp_path}/batch", "wb") as sink, pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    del batch
    before = pa.total_allocated_bytes()
    with pa.OSFile(f"{tmp_path}/batch") as source:
        ids = token_files.copied(pa.ipc.open_stream(source).read_next_batch().column("doc_id"))
    assert ids.to_pylist() == [1, None, 3]
    assert pa.total_allocated_bytes() - before < 10_000


def test_large_rows_reach_python_few_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": pa.array([batch.num_rows], pa.int64())})

    with rows_per_batch(spark, 1000):
        found = saved(spark.range(0, 4500, 1, 1).mapInArrow(sizes, "n long"), "batch-sizes")
    assert sorted(r.n for r in found.collect()) == [500, 1000, 1000, 1000, 1000]
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "10000"


def test_words_of_many_texts_are_encoded_once(vocabulary, monkeypatch):
    # Numbers spelled in letters, made up for the test.
    texts = [" ".join("".join(chr(97 + int(d)) for d in str(n)) for n in range(i, i + 10_000)) for i in range(0, 120_000, 10_000)]
    encoder, asked = token_files.WordEncoder(vocabulary), []
    usual = encoder.plain_ids
    monkeypatch.setattr(encoder, "plain_ids", lambda word: asked.append(word) or usual(word))
    first = [encoder.encode(pa.array([t.encode()]), 2) for t in texts]
    assert [encoder.encode(pa.array([t.encode()]), 2) for t in texts] == first
    assert len(asked) == len(set(asked)) == 120_000
