"""Near-duplicate documents by SimHash, found with fuzzy keys from a Golay code.

The binary Golay code puts every 23-bit word within 3 bits of exactly one of its 4096
codewords, so words that differ in few bits mostly decode to the same one.

A fingerprint is cut into three segments, and a key joins the codewords of all three.
Between two fingerprints that are 4 bits apart lies one that is 2 bits from each.  Each
of the two is filed under the keys of everything at most 2 bits away, so they meet.  Two
errors leave at least one segment as it is: either both fall into one segment, or one
each into two.  That gives about a hundred keys of 36 bits.  Fingerprints with a common
key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlake.llm.components import connected_components
from crashlake.session import checkpointed
from crashlake.sources.tables import read_table

SEED = 42
MAX_BITS = 4
SEGMENTS = ((0, 21), (21, 21), (42, 22))  # first bit, number of bits
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the code.
GENERATOR = 0b110001110101
CHECK_BITS, WORD_BITS = 11, 23
# Larger groups under one key are compared block by block.
BLOCK = 2048


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The majority of each bit over the hashes of a text's shingles, as a signed 64-bit number; 0 without words."""
    words = (text or b"").lower().split()  # of bytes, both know ASCII letters and spaces only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    spans = zip(starts, ends[min(shingle, len(words)) - 1 :])
    hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in spans], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 100_000):
        ones += np.unpackbits(hashes[at : at + 100_000].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint of every row."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", of(F.col("text").cast("binary")).alias("print"))


@cache
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits by the generator, and the error that each remainder tells of."""

    def remainder(word: int) -> int:
        for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - CHECK_BITS)
        return word

    upper = np.array([remainder(h << CHECK_BITS) for h in range(1 << (WORD_BITS - CHECK_BITS))])
    errors = np.zeros(1 << CHECK_BITS, np.int64)
    for n in (1, 2, 3):
        for bits in combinations(range(WORD_BITS), n):
            error = sum(1 << b for b in bits)
            errors[remainder(error)] = error
    return upper, errors


def codeword(words: np.ndarray) -> np.ndarray:
    """Index (0 to 4095) of the codeword nearest to each 23-bit word."""
    upper, errors = _golay_tables()
    return (words ^ errors[upper[words >> CHECK_BITS] ^ (words & ((1 << CHECK_BITS) - 1))]) >> CHECK_BITS


def _others(near: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The different codewords of each row of ``near`` but for its own one; -1 fills up shorter rows."""
    near = np.sort(near, axis=1)
    repeated = np.hstack([np.zeros((len(near), 1), bool), near[:, 1:] == near[:, :-1]]) | (near == own)
    near = -np.sort(-np.where(repeated, -1, near), axis=1)
    return near[:, : int((near >= 0).sum(axis=1).max(initial=0))]


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of an array of fingerprints, as (position in the array, key)."""
    own, once, twice = [], [], []
    for number, (first, bits) in enumerate(SEGMENTS):
        segment = (prints.view(np.uint64) >> np.uint64(first)).astype(np.int64)[:, None] & ((1 << bits) - 1)
        one = [1 << b for b in range(bits)]
        two = [a | b for a, b in combinations(one, 2)]
        mine = codeword(segment)
        shifted = lambda codes: np.where(codes < 0, -1, codes << 12 * number)
        own.append(shifted(mine))
        once.append(shifted(_others(codeword(segment ^ np.array(one)), mine)))
        twice.append(shifted(_others(codeword(segment ^ np.array(one + two)), mine)))
    keys = [own[0] | own[1] | own[2]]
    for i, j, k in ((0, 1, 2), (1, 2, 0), (2, 0, 1)):
        keys.append(np.where(twice[i] < 0, -1, twice[i] | own[j] | own[k]))
        a, b = once[i][:, :, None], once[j][:, None, :]
        keys.append(np.where((a < 0) | (b < 0), -1, a | b | own[k][:, :, None]).reshape(len(prints), -1))
    table = np.hstack(keys)
    rows, columns = np.nonzero(table >= 0)
    return rows, table[rows, columns]


def _with_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["print"].to_numpy()
        rows, keys = fuzzy_keys(prints)
        yield pd.DataFrame({"key": keys, "print": prints[rows]})


def _join_trees(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union of the trees of a[i] and b[i]; ``root`` holds the smallest position of every tree."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
        while (root[root] != root).any():
            root = root[root]


def link_groups(group: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints at most ``max_bits`` apart within each group; equal groups are adjacent.

    Every pair of a group is compared, but a group gives fewer links than it has members.
    """
    root, left, step = np.arange(len(group)), np.arange(len(group)), 0
    while len(left):
        step += 1
        left = left[left + step < len(group)]
        left = left[group[left] == group[left + step]]
        near = left[np.bitwise_count((prints[left] ^ prints[left + step]).view(np.uint64)) <= max_bits]
        root = _join_trees(root, near, near + step)
    linked = np.nonzero(root != np.arange(len(root)))[0]
    return linked, root[linked]


def _linker(max_bits: int):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in _closed(batches):
            rest = batch if rest is None else pd.concat([rest, batch])
            group = rest["group"].to_numpy()
            # The last group may go on in the next batch.
            whole = len(group) if batch.empty else int(np.searchsorted(group, group[-1])) if len(group) else 0
            prints, rest = rest["print"].to_numpy()[:whole], rest.iloc[whole:]
            a, b = link_groups(group[:whole], prints, max_bits)
            yield pd.DataFrame({"a": prints[a], "b": prints[b]})

    return link


def _closed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches, then an empty one."""
    empty = pd.DataFrame({"group": [], "print": []}, dtype="int64")
    for batch in batches:
        if len(batch):
            yield batch
    yield empty


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text; other columns are ignored) by links of near fingerprints.

    Returns doc_id, print and component_id, the smallest doc_id that links lead to.
    ``max_bits`` is 4 at most.  Null and empty texts have fingerprint 0 and are linked
    like others.  A component whose rows all lack an id has none.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the keys find fingerprints up to {MAX_BITS} bits apart, not {max_bits}")
    prints = checkpointed(fingerprints(docs, shingle))
    # Exact copies share a fingerprint, which is filed once.
    firsts = checkpointed(prints.groupBy("print").agg(F.min("doc_id").alias("id")))
    keys = firsts.select("print").mapInPandas(_with_keys, "key long, print long")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int").alias("own")
    met = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    grouped = (
        keys.withColumn("members", F.count("*").over(Window.partitionBy("key")))
        .where("members > 1")
        .withColumn("blocks", F.ceil(F.col("members") / BLOCK).cast("int"))
        .select("key", "print", own, met)
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "print")
    )
    edges = grouped.repartition("group").sortWithinPartitions("group").mapInPandas(_linker(max_bits), "a long, b long")
    roots = connected_components(edges)
    rooted = firsts.join(roots, F.col("print") == F.col("node"), "left").withColumn("root", F.coalesce("root", "print"))
    smallest = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    classes = rooted.join(smallest, "root").select(F.col("print").alias("class_print"), "component_id")
    return prints.join(classes, F.col("print") == F.col("class_print")).select("doc_id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest doc_id.

    Rows that share an id are one document and stay or go together; rows without an id stay.
    """
    copies = near_duplicates(docs, shingle, max_bits).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
