"""Groups of near-duplicate documents by their word shingles.

1. Each text becomes its set of word shingles and a one-permutation MinHash signature: the hash
   range is cut into bins, each bin keeps its smallest hash, and an empty bin borrows from another
   one chosen by a hash of its number (optimal densification).
2. Documents with equal sets form a class, and only its smallest id goes on.
3. Signatures are cut into bands.  Documents that agree on a band share a bucket, and each member
   is tied to the bucket's smallest id only: a star has as many edges as members, not pairs.
4. Each document meets the smallest head of its buckets, and the others that meet it there.  Full
   shingle sets confirm the links, which joins most copies at the cost of one transport each.
5. Where a bucket still holds several parts, its members meet across the parts.  Only pairs that
   share a bucket and aren't joined yet are compared, and large groups meet block by block.
6. Components of the confirmed links are the groups.

The bands follow from the threshold: as many rows each as let a pair that is just at it miss every
bucket in at most one case of 10,000, for thresholds from 4 percent on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.batches import parts
from tidewire.llm.components import connected_components
from tidewire.llm.key_filters import possible_matches
from tidewire.llm.shingles import mix, shingle_sets
from tidewire.llm.storage import stored

#: Bins of a signature, a power of two, and how often a pair at the threshold may share no bucket.
BINS, MISSED = 256, 1e-4

#: Documents and shingles that one task compares with as many others.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 2_048, 500_000

_PROFILE = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
#: Columns of a profile that are equal for equal shingle sets.
_SET = ["n_shingles", "set_a", "set_b"]


#: Row i puts all bins in the random order in which bin i looks for one to borrow from.
_TURNS = mix(np.arange(BINS * BINS, dtype=np.uint64) + np.uint64(1)).reshape(BINS, BINS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One-permutation MinHash of a non-empty sorted set of 64-bit hashes."""
    bins = (shingles >> np.uint64(65 - BINS.bit_length())).astype(np.int64)
    filled, first = np.unique(bins, return_index=True)
    values = np.zeros(BINS, np.uint64)
    values[filled] = shingles[first]
    empty = np.setdiff1d(np.arange(BINS), filled, assume_unique=True)
    values[empty] = values[filled[_TURNS[np.ix_(empty, filled)].argmin(axis=1)]]
    return values


def band_rows(percent: int) -> int:
    """The most rows per band with which pairs that overlap by ``percent`` are missed rarely enough."""
    return max((n for n in range(1, BINS + 1) if (1 - (percent / 100)**n)**(BINS // n) <= MISSED), default=1)


def band_keys(values: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit bucket key per band of ``rows`` bins of a signature; bins left over are not used."""
    bands = BINS // rows
    weights = mix(np.arange(1, BINS + 1, dtype=np.uint64)) | np.uint64(1)
    sums = (mix(values) * weights)[:bands * rows].reshape(bands, rows).sum(axis=1, dtype=np.uint64)
    return mix(sums + np.arange(bands, dtype=np.uint64))


def _profiles(width: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            sizes, sums, xors, bands = [], [], [], []
            for s in shingle_sets(batch.column(1).to_pylist(), width):
                sizes.append(len(s))
                sums.append(mix(s).sum(dtype=np.uint64))
                xors.append(np.bitwise_xor.reduce(mix(s + np.uint64(1))) if len(s) else np.uint64(0))
                bands.append(band_keys(signature(s), rows).view(np.int64) if len(s) else np.zeros(0, np.int64))
            signed = lambda x: pa.array(np.array(x, np.uint64).view(np.int64))
            offsets = np.cumsum([0, *map(len, bands)]).astype(np.int32)
            values = np.concatenate(bands) if bands else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), signed(sums), signed(xors),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])
    return run


def _sets(width: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            sets = list(shingle_sets(batch.column("text").to_pylist(), width))
            bands = [band_keys(signature(s), rows).tobytes() if len(s) else b"" for s in sets]
            yield (batch.drop_columns(["text"]).append_column("shingles", pa.array([s.tobytes() for s in sets], pa.binary()))
                   .append_column("bands", pa.array(bands, pa.binary())))
    return run


def join_parts(sets: list[np.ndarray], bands: np.ndarray, part: np.ndarray, met: np.ndarray, side: np.ndarray,
               percent: int) -> tuple[list[tuple[int, int]], int]:
    """Links that join parts, as positions in ``sets``, and the number of pairs compared for them.

    Compared are pairs that share a bucket (``bands``, a row per set), belong to different parts by
    then, and have neither ``met`` before nor, where there are two sides, the same ``side``.
    """
    sizes, part = np.array([len(s) for s in sets]), part.copy()
    names, ids = np.unique(np.concatenate(sets), return_inverse=True)
    ids = np.split(ids, np.cumsum(sizes)[:-1])
    held, links, compared, two = np.zeros(len(names), bool), [], 0, len(np.unique(side)) > 1
    for i in range(len(sets) - 1):
        rest = i + 1 + np.flatnonzero((part[i + 1:] != part[i]) & (met[i + 1:] != met[i]))
        if two:
            rest = rest[side[rest] != side[i]]
        alike = 100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])
        rest = rest[alike]
        rest = rest[(bands[rest] == bands[i]).any(axis=1)]
        held[ids[i]] = True
        for j in rest:
            if part[j] == part[i]:
                continue
            compared += 1
            common = np.count_nonzero(held[ids[j]])
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                links.append((i, j))
                part[part == part[j]] = part[i]
        held[ids[i]] = False
    return links, compared


def _links(percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group[group["shingles"].str.len() > 0].drop_duplicates(["doc_id", "shingles"]).sort_values("doc_id")
        links = []
        if len(group) > 1:
            sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
            bands = np.frombuffer(b"".join(group["bands"]), np.uint64).reshape(len(group), -1)
            links, _ = join_parts(sets, bands, *(group[c].to_numpy() for c in ("part", "met", "side")), percent)
        docs = group["doc_id"].to_numpy()
        return pd.DataFrame([(docs[i], docs[j]) for i, j in links], columns=["u", "v"], dtype=np.int64)
    return run


def with_leaders(profiles: DataFrame, classes: DataFrame) -> DataFrame:
    """``profiles`` with the ``leader`` of their class; a document that is in none leads itself.

    Most documents have a set of their own.  They are told apart first, so that a join with many
    classes doesn't shuffle their bands.
    """
    alone = possible_matches(profiles, "set_a", classes, others=True).withColumn("leader", F.col("doc_id"))
    others = possible_matches(profiles, "set_a", classes).join(classes, _SET, "left").withColumn(
        "leader", F.coalesce("leader", "doc_id"))
    return alone.unionByName(others)


def near_duplicates(docs: DataFrame, percent: int = 85, width: int = 5) -> DataFrame:
    """Link documents whose shingle sets overlap by ``percent`` of their union, and group them.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input
    row: ``doc_id, n_shingles, component_id, kept``.  ``component_id`` is the smallest id that
    links lead to, and ``kept`` marks that document.  A text without words (null, empty or blank)
    is linked with nothing, and so is a row without an id, whose ``component_id`` is null; both are
    kept.  Rows that repeat an id and its text share one result.  Texts that differ but share an id
    may be linked by either of them, so give such rows ids of their own first.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = stored(docs.mapInArrow(_profiles(width, band_rows(percent)), _PROFILE), "shingle-profiles")
    linkable = profiles.where("n_shingles > 0 and doc_id is not null")
    classes = stored(linkable.groupBy(_SET).agg(F.min("doc_id").alias("leader"), F.count("*").alias("rows")).where(
        "rows > 1").drop("rows"), "shingle-classes")
    members = with_leaders(linkable, classes)
    leaders = members.where("doc_id = leader")

    buckets = leaders.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    heads = buckets.groupBy("bucket").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where(
        "head != last").drop("last")
    stars = stored(buckets.join(heads, "bucket"), "bucket-stars")
    homes = stored(_placed(stars.groupBy("doc_id").agg(F.min("head").alias("unit"), F.max("n_shingles").alias("n_shingles"))),
                   "bucket-homes")
    compare = _Comparison(docs, percent, width)
    near_heads = stored(compare.at_home(homes), "links-at-home")
    links = near_heads.union(compare.across(stars, homes, connected_components(near_heads)))
    groups = connected_components(links)
    grouped = members.join(groups, members["leader"] == groups["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "leader").alias("component_id"))
    single = profiles.where("n_shingles = 0 or doc_id is null").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.union(single).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _placed(rows: DataFrame) -> DataFrame:
    """Cut each ``unit`` of documents into as many ``blocks`` as its size asks for; ``block`` is a document's own."""
    blocks = rows.groupBy("unit").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    return rows.join(blocks, "unit").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))


class _Comparison:
    """Confirms candidate links on the full shingle sets of ``docs``."""

    def __init__(self, docs: DataFrame, percent: int, width: int):
        self.docs, self.percent, self.width = docs, percent, width

    def _confirmed(self, meetings: DataFrame) -> DataFrame:
        """Links within each ``unit, low, high`` of ``meetings``.

        Meetings are stored first, as they are read twice: to leave out the texts that meet no other
        before any is shuffled, and to join the rest.
        """
        meetings = stored(meetings.select("doc_id", "unit", "low", "high", "side", "part", "met"), "meetings")
        sets = possible_matches(self.docs, "doc_id", meetings).join(meetings, "doc_id").mapInArrow(
            _sets(self.width, band_rows(self.percent)), "doc_id long, unit long, low long, high long, side long, "
            "part long, met long, shingles binary, bands binary")
        return sets.groupBy("unit", "low", "high").applyInPandas(_links(self.percent), "u long, v long")

    def at_home(self, homes: DataFrame) -> DataFrame:
        """Links among documents with the same smallest head, which joins each of their blocks."""
        own = homes.select("doc_id", "unit", F.col("block").alias("low"))
        heads = homes.groupBy("unit").agg(F.max("blocks").alias("blocks")).select(
            F.col("unit").alias("doc_id"), "unit", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("low"))
        return self._confirmed(own.union(heads).distinct().select(
            "*", F.col("low").alias("high"), F.lit(0).cast("long").alias("side"),
            F.col("doc_id").alias("part"), F.col("doc_id").alias("met")))

    def across(self, stars: DataFrame, homes: DataFrame, joined: DataFrame) -> DataFrame:
        """Links between parts that share a bucket and were not at home in the same block."""
        known = homes.select("doc_id", F.xxhash64("unit", "block").alias("met")).join(
            joined, F.col("doc_id") == F.col("node"), "left").select(
            "doc_id", "met", F.coalesce("component", "doc_id").alias("part"))
        members = stars.join(known, "doc_id")
        several = members.groupBy("bucket").agg(
            F.min("part").alias("a"), F.max("part").alias("b"), F.min("met").alias("c"), F.max("met").alias("d")).where(
            "a != b and c != d").select("bucket")
        open_stars = stored(members.join(several, "bucket"), "open-stars")
        units = connected_components(open_stars.select(F.col("doc_id").alias("u"), F.col("head").alias("v")))
        sized = open_stars.groupBy("doc_id").agg(*(F.max(c).alias(c) for c in ("n_shingles", "part", "met")))
        placed = stored(_placed(sized.join(units, F.col("doc_id") == F.col("node")).select(
            "doc_id", "n_shingles", "part", "met", F.col("component").alias("unit"))), "open-blocks")

        # A document goes only where another part of one of its buckets is.
        spots = open_stars.select("doc_id", "bucket").join(placed, "doc_id")
        others = spots.groupBy("bucket", F.col("block").alias("other")).agg(F.min("part").alias("a"), F.max("part").alias("b"))
        return self._confirmed(spots.join(others, "bucket").where("a != part or b != part").select(
            "doc_id", "unit", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
            F.col("block").alias("side"), "part", "met").distinct())
