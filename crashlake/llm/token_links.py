"""Which tokens of two tokenizers cover the same bytes of a text, and how often they do so in a corpus.

Both tokenizers encode the whole text.  Where a token of each ends at the same byte and
both next tokens begin with a space, the text is cut into windows, mostly words.  Windows
repeat a lot, so each different pair of token runs is aligned once and remembered.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlake.operators.joins import broadcast_within
from crashlake.session import checkpointed, written
from crashlake.sources.tables import read_table

BYTE_MODEL, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How byte-level vocabularies split texts before merging bytes.
SPLIT = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
SPACE_MARK = "▁"
# The splitter can't take much longer runs of white space, so they are cut off where it would cut them.
LONGEST_SPACE = 100_000
LONG_SPACE = re.compile(rf"([\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{{LONGEST_SPACE},}})(?=\s)")
# So many windows are remembered at a time.
MEMORY = 300_000
# Texts are aligned together up to about so many characters.
TOGETHER = 2_000_000


class ByteTokens:
    """A byte-level BPE vocabulary from a tokenizer's JSON file; special tokens are ordinary text."""

    def __init__(self, model: bytes):
        held = json.loads(model)
        special = {t["content"] for t in held["added_tokens"]}
        # Printable bytes stand for themselves, the others for the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in held["model"]["vocab"].items() if t not in special}
        self.bytes_of = {i: t for t, i in ranks.items()}
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Token ids of a space and the text."""
        if len(text) < LONGEST_SPACE:
            return self._encoding.encode_ordinary(" " + text)
        return [t for part in LONG_SPACE.split(" " + text) for t in self._encoding.encode_ordinary(part)]


class PieceTokens:
    """A SentencePiece vocabulary, which puts a space before the text by itself."""

    def __init__(self, model: bytes):
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self._pieces.get_piece_size())
        self.bytes_of = {i: self._bytes(i) for i in ids}

    def _bytes(self, token: int) -> bytes:
        piece = self._pieces.id_to_piece(token)
        if self._pieces.is_byte(token):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace(SPACE_MARK, " ").encode("utf-8")

    def encode(self, text: str) -> list[int]:
        return self._pieces.encode(text, num_threads=1)


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``length`` numbers long, one after the other."""
    ends = length.cumsum()
    return np.repeat(start - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)


class _Vocabulary:
    """The bytes of a tokenizer's tokens in one array."""

    def __init__(self, tokenizer: ByteTokens | PieceTokens):
        known = tokenizer.bytes_of
        tokens = [known.get(i, b"") for i in range(max(known) + 1)]
        self.encode, self.sizes = tokenizer.encode, [len(t) for t in tokens]
        self.length, self.spaced = np.array(self.sizes), np.array([t.startswith(b" ") for t in tokens])
        self.start, self.bytes = self.length.cumsum() - self.length, np.frombuffer(b"".join(tokens), np.uint8)

    def read(self, text: str, whole: bytes) -> np.ndarray | None:
        """The text's token ids, or None when they don't spell ``whole``."""
        ids = np.array(self.encode(text), np.int32)
        spelled = self.bytes[ranges(self.start[ids], self.length[ids])]
        return ids if spelled.tobytes() == whole else None

    def spaces(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens that begin with a space, and the bytes at which they do."""
        at = np.flatnonzero(self.spaced[ids])
        return at, (self.length[ids].cumsum() - self.length[ids])[at]


class Aligner(dict):
    """Aligns texts; as a mapping, it holds for a window its groups as text, their number and its links.

    A window is the ids of its first tokenizer's tokens and the inverted ones of the
    second's, packed as 32-bit numbers.
    """

    def __init__(self, first: ByteTokens, second: PieceTokens):
        super().__init__()
        self.first, self.second = _Vocabulary(first), _Vocabulary(second)

    def __missing__(self, window: bytes) -> tuple[str, int, bytes]:
        if len(self) >= MEMORY:
            self.clear()
        ids = memoryview(window).cast("i").tolist()
        found = self[window] = self.align([i for i in ids if i >= 0], [~i for i in ids if i < 0])
        return found

    def align(self, a: list[int], b: list[int]) -> tuple[str, int, bytes]:
        """Groups between common ends, and every pair of overlapping tokens as a number: the first's id, then 32 bits."""
        size_a, size_b = self.first.sizes, self.second.sizes
        text, groups, links = "", 1, []
        others, ahead = iter(b), 0  # by how many bytes the tokens of ``b`` reach beyond those of ``a``
        for x in a:
            if not ahead:  # a new group, or the first
                text, groups = (f"{text}|{run_b};{x}", groups + 1) if links else (f"{x}", 1)
                y = next(others)
                run_b, ahead = f"{y}", size_b[y]
            else:
                text += f",{x}"
            links.append(x << 32 | y)
            ahead -= size_a[x]
            while ahead < 0:
                y = next(others)
                run_b += f",{y}"
                ahead += size_b[y]
                links.append(x << 32 | y)
        return f"{text}|{run_b}", groups, array("q", links).tobytes()

    def windows(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, pa.DictionaryArray]:
        """Cut two runs of tokens that spell the same: where windows begin in ``a``, and the windows."""
        (at_a, from_a), (at_b, from_b) = self.first.spaces(a), self.second.spaces(b)
        cut_a = np.append(at_a[np.isin(from_a, from_b, assume_unique=True)], len(a))
        cut_b = np.append(at_b[np.isin(from_b, from_a, assume_unique=True)], len(b))
        mixed = np.empty(len(a) + len(b), np.int32)
        mixed[np.arange(len(a)) + np.repeat(cut_b[:-1], np.diff(cut_a))] = a
        mixed[np.arange(len(b)) + np.repeat(cut_a[1:], np.diff(cut_b))] = ~b
        buffers = [None, pa.py_buffer((cut_a + cut_b) * 4), pa.py_buffer(mixed)]
        return cut_a[:-1], pa.Array.from_buffers(pa.large_binary(), len(cut_a) - 1, buffers).dictionary_encode()

    def read(self, texts: list[str | None]) -> pa.StructArray:
        """One row per text with its counts, digest, and different links with how often each occurs."""
        known, runs_a, runs_b = [], [], []
        for i, text in enumerate(texts):
            if text:
                whole = b" " + text.encode("utf-8", "surrogatepass")
                a, b = self.first.read(text, whole), self.second.read(text, whole)
                if a is not None and b is not None:
                    known.append(i)
                    runs_a.append(a)
                    runs_b.append(b)
        counts = np.zeros((4, len(texts)), np.int64)
        digests, ends = [""] * len(texts), np.zeros(len(texts) + 1, np.int64)
        links = times = np.zeros(0, np.int64)
        if known:
            # Every text begins with a space, and so does a window.
            size_a = np.array([len(a) for a in runs_a])
            begin, windows = self.windows(np.concatenate(runs_a), np.concatenate(runs_b))
            found = [self[w] for w in windows.dictionary.to_pylist()]
            which = windows.indices.to_numpy()
            first = np.searchsorted(begin, size_a.cumsum() - size_a)
            groups, numbers, packed = zip(*found)
            parts = [groups[w] for w in which.tolist()]
            for i, lo, hi in zip(known, first.tolist(), [*first[1:].tolist(), len(parts)]):
                digests[i] = hashlib.sha256(";".join(parts[lo:hi]).encode()).hexdigest()
            # All links of all texts, numbered, so that text and link make one number to sort by.
            held, numbered = np.unique(np.frombuffer(b"".join(packed), np.int64), return_inverse=True)
            length = np.array([len(p) // 8 for p in packed])
            per_window = length[which]
            of_text = np.add.reduceat(per_window, first)
            all_links = numbered[ranges((length.cumsum() - length)[which], per_window)]
            keys, times = np.unique(np.repeat(known, of_text) * len(held) + all_links, return_counts=True)
            links = held[keys % len(held)]
            ends = np.searchsorted(keys, np.arange(len(texts) + 1) * len(held))
            counts[:, known] = size_a, [len(b) for b in runs_b], np.add.reduceat(np.array(numbers)[which], first), of_text
        arrays = [*map(pa.array, counts), pa.array(digests)]
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, t)) for v, t in ((links, pa.int64()), (times, pa.int32()))]
        return pa.StructArray.from_arrays([*arrays, *lists], [c.split()[0] for c in ALIGNED.split(", ")])


ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>, times array<int>"


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about TOGETHER characters; longer texts are alone."""
    start = size = 0
    for i, text in enumerate(batch["text"]):
        length = len(text.as_buffer()) if text.is_valid else 0
        if i > start and size + length > TOGETHER:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += length
    yield batch.slice(start)


def align_texts(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Each row's doc_id and links (first id << 32 | second id), with the number of times each occurs in the text."""
    models = []
    for name in (BYTE_MODEL, PIECE_MODEL):
        with open(os.path.join(tokenizer_dir, name), "rb") as file:
            models.append(file.read())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteTokens(models[0]), PieceTokens(models[1]))
        for batch in batches:
            for part in _portions(batch):
                found = aligner.read(part["text"].to_pylist())
                columns = {"row": part["row"], "doc_id": part["doc_id"]} | dict(zip(found.type.names, found.flatten()))
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return rows.mapInArrow(align, f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, {ALIGNED}")


def link_counts(linked: DataFrame) -> DataFrame:
    """Every link's number of documents, and whether no other link of its first token has more."""
    counts = linked.groupBy("link").agg(F.count("*").alias("n"))
    # A token has one row for each token of the other vocabulary at most.
    most = F.max("n").over(Window.partitionBy(F.shiftright("link", 32)))
    return counts.select("link", "n", (F.col("n") == most).alias("best"))


def link_digest(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; others are ignored) with its tokens, groups and links.

    n_best counts the links that are the most frequent of their first token in the corpus,
    ties included; count_sum adds up the links' numbers of documents.  Texts that are null
    or empty, or that a tokenizer changes, have no tokens.  Repeated rows count each.
    """
    aligned = written(align_texts(docs, tokenizer_dir), "token-links")
    linked = aligned.select("row", F.explode(F.arrays_zip("links", "times")).alias("l")).select("row", "l.links", "l.times")
    linked = linked.withColumnRenamed("links", "link")
    counts = broadcast_within(checkpointed(link_counts(linked)))
    sums = linked.join(counts, "link").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n")).alias("count_sum"),
    )
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256"
    )


def run_token_links(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Links of all documents between the two vocabularies in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    return link_digest(read_table(spark, data_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
