"""Byte-pair encoding through a table of distinct words, and decoding through the vocabulary's pieces.

Texts are split into words where they lie. A stretch of documents is kept as a
list of word numbers beside the stretch's own list of words. Those lists go to
the task that encodes the words of their hash part, each distinct word once, and
come back as ids; word numbers then turn into ids by their place in the list.
Everything travels as compressed columns, so the shuffled data stay well below
the size of the texts.
"""

from __future__ import annotations

import json
import re
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.tokens import read_tokenizer
from larder.sources.staging import staged

STRETCH_WORDS = 3_000_000  # words of the documents that are put together at a time
KNOWN_WORDS = 500_000  # encoded words that a task remembers
RUN = 2048  # words encoded in one call
PARTS = 4096  # at most so many tasks encode words

# Outside these old blocks new letters are still being added, and not every library knows the same ones.
_LATE = re.compile("[^\0-\u052f\u1e00-\u2bff\u3000-\u9fff]")
_NORMALIZER = [("NFC", None), ("Replace", " "), ("Lowercase", None)]

_ROW = "stretch bigint, part int, ids array<bigint>, counts array<int>, numbers binary, words binary"


def _pack(values: np.ndarray) -> bytes:
    """Numbers from 0 on in few bytes: the bytes of one weight stand together before compression."""
    return zstandard.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 3)


def _unpack(packed: bytes) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return np.ascontiguousarray(raw.reshape(4, -1).T).view("<u4").ravel()


class WordSplitter:
    """Normalises and splits texts as a word-level BPE file of the tokenizers library says."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if (
            [s["type"] for s in steps] != ["Split", "ByteLevel"]
            or not (steps[0]["behavior"] == "Removed" and steps[0]["invert"])
            or steps[1]["add_prefix_space"]
            or steps[1]["use_regex"]
            or not spec["model"]["end_of_word_suffix"]
            or [(s["type"], s.get("content")) for s in spec["normalizer"]["normalizers"]] != _NORMALIZER
        ):
            raise ValueError("not a word-level BPE file")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalize, self._cut = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self._find = regex.compile(steps[0]["pattern"]["Regex"]).findall
        special = sorted((re.escape(t["content"]) for t in spec["added_tokens"]), key=len, reverse=True)
        self._special = re.compile(f"({'|'.join(special)})") if special else None

    def _words(self, text: str) -> list[str]:
        if not text.isascii() and _LATE.search(text):
            text = self._normalize(text)
            return [text[a:b] for _, (a, b) in self._cut(text)]
        # The file's normaliser lowers sign by sign, without the special form of a sigma that ends a word.
        return self._find(unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower())

    def words(self, text: str | None) -> list[str]:
        """The words of a text in order. Names of special tokens are cut out first and start with a space."""
        if not text:
            return []
        if not self._special or not self._special.search(text):
            return self._words(text)
        parts = self._special.split(text)
        return [w for i, part in enumerate(parts) for w in ([" " + part] if i % 2 else self._words(part))]


class WordEncoder:
    """Encodes words that are split already, each through the tokenizers library once."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json) | {"normalizer": None}
        self._tokenizer = Tokenizer.from_str(json.dumps(spec))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = spec["model"]["end_of_word_suffix"]
        ends = [i for piece, i in spec["model"]["vocab"].items() if piece.endswith(suffix)] + [t["id"] for t in spec["added_tokens"]]
        self._ends = np.zeros(self._tokenizer.get_vocab_size() + 1, bool)
        self._ends[ends] = True
        self._encode = lambda texts: self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        self._known: dict[str, np.ndarray] = {}

    def encode(self, words: list[str]) -> list[np.ndarray]:
        if len(self._known) > KNOWN_WORDS:
            self._known.clear()
        new = [w for w in dict.fromkeys(words) if w not in self._known]
        runs = [new[i : i + RUN] for i in range(0, len(new), RUN)]
        # Only the last piece of a word carries the end mark, so a run of words can go as one text.
        for run, e in zip(runs, self._encode([" ".join(r) for r in runs])):
            ids = np.array(e.ids, np.uint32)
            found = np.split(ids, np.flatnonzero(self._ends[ids])[:-1] + 1)
            if len(found) != len(run):  # some rare sign is cut further when it stands alone
                found = [np.array(e.ids, np.uint32) for e in self._encode(run)]
            self._known.update(zip(run, found))
        return [self._known[w] for w in words]


class _Numbers(dict):
    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        return n


def _split(spec, parts: int):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter(spec.value)
        schema = pa.schema(
            [("stretch", pa.int64()), ("part", pa.int32()), ("ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())), ("numbers", pa.binary()), ("words", pa.binary())]
        )
        stretch = TaskContext.get().partitionId() << 24  # a task that runs again gives the same names
        table, ids, numbers = _Numbers(), [], []

        def rows() -> pa.RecordBatch:
            places = np.concatenate(numbers)
            often = np.argsort(-np.bincount(places, minlength=len(table)), kind="stable")  # small numbers for frequent words
            number = np.zeros(len(table), np.uint32)
            number[often] = np.arange(len(table))
            out = [{"stretch": stretch, "ids": ids, "counts": list(map(len, numbers)), "numbers": _pack(number[places])}]
            words = list(table)
            words = [words[i] for i in often]
            part = np.fromiter((zlib.crc32(w.encode()) % parts for w in words), np.int64, len(words))
            order = np.argsort(part, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                if len(at):
                    text = "\n".join([words[i] for i in at])  # words hold no line breaks
                    steps = np.diff(at, prepend=0)
                    out.append({"stretch": stretch, "part": int(part[at[0]]), "numbers": _pack(steps), "words": zstandard.compress(text.encode(), 3)})
            return pa.RecordBatch.from_pylist(out, schema=schema)

        size = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for name, text in zip(part[0].to_pylist(), part[1].to_pylist()):
                    words = splitter.words(text)
                    ids.append(name)
                    numbers.append(np.fromiter(map(table.__getitem__, words), np.uint32, len(words)))
                    size += len(words)
                    if size >= STRETCH_WORDS:
                        yield rows()
                        stretch, size = stretch + 1, 0
                        table, ids, numbers = _Numbers(), [], []
        if ids:
            yield rows()

    return split


def _encode(spec):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(spec.value)
        for batch in batches:
            for row in batch.to_pylist():
                found = encoder.encode(zstandard.decompress(row["words"]).decode().split("\n"))
                lengths = np.fromiter(map(len, found), np.uint32, len(found))
                yield pa.RecordBatch.from_pydict(
                    {"stretch": [row["stretch"]], "numbers": [row["numbers"]], "lengths": [_pack(lengths)], "tokens": [_pack(np.concatenate(found))]}
                )

    return encode


def _join(pages: pa.Table, words: pa.Table) -> pa.Table:
    """Put the ids of a stretch's words in the places of their numbers."""
    parts = [[_unpack(row[c]).astype(np.int64) for c in ("numbers", "lengths", "tokens")] for row in words.to_pylist()]
    numbers, lengths, tokens = (np.concatenate(x) for x in zip(*[(n.cumsum(), k, t) for n, k, t in parts])) if parts else np.zeros((3, 0), np.int64)
    first, length = np.zeros((2, len(numbers)), np.int64)
    length[numbers] = lengths
    first[numbers] = lengths.cumsum() - lengths
    tokens = tokens.astype(np.int32)
    out = []
    for page in pages.to_pylist():
        places = _unpack(page["numbers"])
        sizes = length[places]
        ends = sizes.cumsum()
        total = int(ends[-1]) if len(ends) else 0
        ids = tokens[np.arange(total) + np.repeat(first[places] - ends + sizes, sizes)]
        cuts = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(page["counts"], dtype=np.int64)])]
        out.append(pa.table({"id": pa.array(page["ids"], pa.int64()), "tokens": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids))}))
    return pa.concat_tables(out) if out else pa.table({"id": pa.array([], pa.int64()), "tokens": pa.array([], pa.list_(pa.int32()))})


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, tokens) of every row, as the tokenizers library encodes whole texts without adding special tokens.

    ``tokenizer`` is the path of a BPE file whose words end in a mark. Null and
    empty texts have no tokens; rows with equal or null ids are encoded like any
    other. Other columns are ignored.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(read_tokenizer(tokenizer))
    parts = min(PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    split = staged(rows.mapInArrow(_split(spec, parts), _ROW), "split-words")
    encoded = (
        split.where("part is not null")
        .select("part", "stretch", "numbers", "words")
        .repartition(parts, "part")
        .mapInArrow(_encode(spec), "stretch bigint, numbers binary, lengths binary, tokens binary")
    )
    pages = split.where("part is null").select("stretch", "ids", "counts", "numbers")
    joined = pages.groupBy("stretch").cogroup(encoded.groupBy("stretch")).applyInArrow(_join, "id bigint, tokens array<int>")
    return joined.withColumnRenamed("id", id_col)


def pieces(tokenizer: str) -> Column:
    """The piece of every id, in order: a constant as long as the vocabulary."""
    spec = json.loads(read_tokenizer(tokenizer))
    if spec["decoder"]:
        raise ValueError("the file has a decoder of its own")
    named = {i: piece for piece, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return F.from_json(F.lit(json.dumps([named.get(i) for i in range(max(named) + 1)])), "array<string>")


def decode(tokens: Column, tokenizer: str) -> Column:
    """The text of an array of ids: each id joined to its piece, with spaces between. Unknown ids have none."""
    table = pieces(tokenizer)
    return F.array_join(F.transform(tokens, lambda i: F.get(table, i)), " ")
