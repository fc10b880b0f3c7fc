"""Encoding, token files and packing against the tokenizers library and brute force."""

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.llm import word_table
from larder.llm.packing import bucket_lengths, pack, token_lengths
from larder.llm.token_files import EliasFano, TokenFile, read_token_files, write_token_files
from larder.llm.tokens import ByteLevelEncoder, read_tokenizer
from larder.llm.word_table import WordEncoder, WordSplitter, decode, encode_documents

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTES, WORDS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(BYTES), reason="TOKENIZER_DIR names no tokenizer files")

SIGNS = ["a", "The", " ", "  ", "\n", "\t", "É", "é", "1", "!", "'s", ",", "²", "\x85", "\xa0", "\x1c", "Σ", "İ", "中", "😀", "\x00", "Ⅷ", "<|endoftext|>", "<|startoftext|>"]


def _library(path):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(path)
    t.no_truncation()
    t.no_padding()
    return t


def _texts(count):
    r = random.Random(11)
    made = ["".join(r.choice(SIGNS) for _ in range(r.randint(1, 30))) for _ in range(count)]
    return [None, "", " ", "\n\n", "x" * 5000, "Some words, some more words. " * 2000, *made, *made[:20]]


def test_byte_level_ids_equal_the_library():
    texts, library = _texts(3000), _library(BYTES)
    got = ByteLevelEncoder(read_tokenizer(BYTES)).encode(texts)
    assert all(list(ids) == library.encode(t or "", add_special_tokens=False).ids for ids, t in zip(got, texts))


def test_word_level_ids_equal_the_library():
    texts, library = _texts(3000), _library(WORDS)
    splitter, encoder = WordSplitter(read_tokenizer(WORDS)), WordEncoder(read_tokenizer(WORDS))
    for text in texts:
        ids = [int(i) for word in encoder.encode(splitter.words(text)) for i in word]
        assert ids == library.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("stretch", [3_000_000, 200])
def test_documents_through_the_word_table(spark, monkeypatch, stretch):
    monkeypatch.setattr(word_table, "STRETCH_WORDS", stretch)
    texts, library = _texts(300), _library(WORDS)
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, tokens string").repartition(4)
    rows = encode_documents(docs, WORDS).withColumn("decoded", decode(F.col("tokens"), WORDS)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id or 0] or "", add_special_tokens=False).ids
        assert row.tokens == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_documents(docs.limit(0), WORDS).count() == 0


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(0, 5000), max_size=700))
def test_elias_fano_gives_back_every_offset(steps):
    values = np.cumsum(steps, dtype=np.int64)
    coded = EliasFano.encode(values)
    assert (coded.all() == values).all()
    assert [coded[i] for i in range(0, len(values), 7)] == values[::7].tolist()
    assert (len(coded.low) + len(coded.high)) * 8 <= len(values) * (3 + np.log2(max(2, values.max(initial=1) / max(1, len(values))))) + 24


def test_token_files_round_trip(spark, tmp_path):
    texts, library = _texts(400), _library(BYTES)
    docs = spark.createDataFrame([(7 * i if i else None, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    files = write_token_files(docs, BYTES, folder=str(tmp_path / "files")).cache()
    got = {r.doc_id: r for r in read_token_files(files).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        row = got[7 * i if i else None]
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    one = TokenFile(files.orderBy("start").first().path)
    assert [len(one.document(i)) for i in range(5)] == [got[d.as_py()].n_tokens for d in one.doc_ids[:5]]
    assert read_token_files(write_token_files(docs.limit(0), BYTES)).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9), min_size=1, max_size=8), st.integers(1, 4))
def test_bucket_lengths_waste_the_least(histogram, buckets):
    lengths = np.array(sorted(histogram))
    counts = np.array([histogram[n] for n in lengths.tolist()])
    padding = lambda tops: sum(c * (min(t for t in tops if t >= n) - n) for n, c in zip(lengths, counts))
    got = bucket_lengths(lengths, counts, buckets)
    tried = [(*some, lengths[-1]) for k in range(min(buckets, len(lengths))) for some in itertools.combinations(lengths[:-1], k)]
    assert len(got) <= buckets and padding(got) == min(map(padding, tried))


def test_packing_keeps_every_token_within_the_budget(spark, monkeypatch):
    monkeypatch.setattr("larder.llm.packing.PART_ROWS", 50)
    r = random.Random(3)
    sizes = [0, 0, 1, 64, 65, 1000, *[r.choice([3, 3, 3, 20, 40]) for _ in range(600)]]
    lengths = spark.createDataFrame([(i if i != 2 else None, n, "x") for i, n in enumerate(sizes)], "doc_id long, n_tokens long, batch_id string")
    rows = pack(lengths, max_length=64, batch_tokens=256, buckets=4).collect()
    held, batches = {}, {}
    for row in sorted(rows, key=lambda x: (x.doc_id or -1, x.segment)):
        assert row.start == held.get(row.doc_id, 0)  # segments follow each other without a gap
        held[row.doc_id] = held.get(row.doc_id, 0) + row.n_tokens
        if row.n_tokens:
            batches.setdefault(row.batch_id, []).append(row)
        else:
            assert row.batch_id is None and row.bucket_length is None
    assert held == {(i if i != 2 else None): n for i, n in enumerate(sizes)}
    for batch in batches.values():
        assert len({x.bucket_length for x in batch}) == 1
        assert all(x.n_tokens <= x.bucket_length for x in batch) and len(batch) * batch[0].bucket_length <= 256
    full = sum(len(b) == 256 // b[0].bucket_length for b in batches.values())
    assert full >= len(batches) - 4  # only the last batch of a bucket may have room
    assert pack(lengths.limit(0)).count() == 0 and pack(lengths.where("n_tokens = 0")).count() == 2


def test_token_lengths(spark):
    docs = spark.createDataFrame([("a", "Hello there"), (None, None)], "doc_id string, text string")
    assert sorted(map(tuple, token_lengths(docs, BYTES).collect()), key=str) == [("a", 2), (None, 0)]


def test_digests_of_a_known_text(spark):
    docs = spark.createDataFrame([(1, "Hello")], "doc_id long, text string")
    ids = encode_documents(docs, WORDS).first().tokens
    assert hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest() == hashlib.sha256(b"3306").hexdigest()
