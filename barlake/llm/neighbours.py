"""Nearest neighbours by multi-index hashing.

Vectors get binary codes: the signs after rotations that are learned so that rounding to signs
changes the vectors as little as possible. A code is cut into short substrings, and each
substring has an index from its value to the rows that hold it. Two codes within a radius must
be close in at least one substring, so looking up all nearby values of each substring finds
every code within the radius. Those rows are compared by their original vectors.

The index is built in shards of bounded size, and every block of queries visits every shard.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUBSTRING_BITS = 8
VALUES = 1 << SUBSTRING_BITS
#: Differences between two substring values, by the number of bits that differ at most.
WITHIN = [np.flatnonzero(np.bitwise_count(np.arange(VALUES, dtype=np.uint16)) <= r) for r in range(SUBSTRING_BITS + 1)]


@dataclass
class BinaryCodes:
    """Learned rotations and the search radius that goes with them."""

    rotation: np.ndarray  # dimensions x bits
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Packed codes, one byte for each substring."""
        return np.packbits(vectors @ self.rotation > 0, axis=1)

    @classmethod
    def learn(cls, vectors: np.ndarray, neighbours: int, bits: int = 128, coverage: float = 0.98, rounds: int = 30, radius_rows: int = 400) -> BinaryCodes:
        """Fit rotations to unit vectors, and a radius that holds ``coverage`` of the nearest neighbours of ``radius_rows`` random ones.

        Neighbours within a sample lie further off than those in the whole table, so the
        radius errs on the wide side.
        """
        random = np.random.default_rng(7)
        size = vectors.shape[1]
        rotations = []
        for _ in range(-(-bits // size)):
            turn = np.linalg.qr(random.normal(size=(size, size)))[0]
            for _ in range(rounds):  # signs for this rotation, then the best rotation for these signs
                left, _, right = np.linalg.svd(vectors.T @ np.sign(vectors @ turn))
                turn = left @ right
            rotations.append(turn)
        codes = cls(np.concatenate(rotations, axis=1)[:, :bits], 0)
        packed = codes.encode(vectors)
        asked = random.permutation(len(vectors))[:radius_rows]
        likeness = vectors[asked] @ vectors.T
        likeness[np.arange(len(asked)), asked] = -np.inf
        nearest = np.argsort(-likeness, axis=1)[:, : min(neighbours, len(vectors) - 1)]
        apart = np.bitwise_count(packed[asked][:, None] ^ packed[nearest]).sum(axis=2)
        codes.radius = int(np.quantile(apart, coverage)) if apart.size else bits
        return codes


class SubstringIndex:
    """For each substring, the rows of every value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = np.argsort(codes, axis=0, kind="stable").T.copy()
        counts = np.stack([np.bincount(column, minlength=VALUES) for column in codes.T])
        self.starts = np.concatenate((np.zeros((len(counts), 1), np.int64), np.cumsum(counts, axis=1)), axis=1)

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs in at most ``radius`` bits, ascending."""
        each, rest = divmod(radius, len(code))
        near = np.zeros(len(self.codes), bool)
        for j, value in enumerate(code):
            allowed = min(each if j <= rest else each - 1, SUBSTRING_BITS)
            if allowed < 0:
                continue
            values = WITHIN[allowed] ^ value
            starts, ends = self.starts[j][values], self.starts[j][values + 1]
            sizes = ends - starts
            at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            near[self.rows[j][at]] = True
        found = np.flatnonzero(near)
        return found[np.bitwise_count(self.codes[found] ^ code).sum(axis=1) <= radius]


def _cosine(vectors: np.ndarray, norms: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Row by row in the same order of additions, so that equal vectors get equal scores."""
    return (vectors * query).sum(axis=1) / (norms * np.sqrt((query * query).sum()))


def search_shard(ids: np.ndarray, vectors: np.ndarray, asked: np.ndarray, queries: np.ndarray, codes: BinaryCodes, k: int):
    """The ``k`` nearest rows of one shard for each query: query ids, row ids and cosines."""
    index = SubstringIndex(codes.encode(vectors))
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    bits = codes.rotation.shape[1]
    out: tuple[list, list, list] = ([], [], [])
    for query_id, query, code in zip(asked, queries, codes.encode(queries)):
        radius = codes.radius
        while True:
            found = index.within(code, radius)
            found = found[ids[found] != query_id]
            if len(found) >= k or radius >= bits:
                break
            radius = min(bits, radius + SUBSTRING_BITS)  # too few rows nearby: look further, in the end at all
        scores = _cosine(vectors[found], norms[found], query)
        best = np.lexsort((ids[found], -scores))[:k]
        out[0].append(np.full(len(best), query_id))
        out[1].append(ids[found][best])
        out[2].append(scores[best])
    return tuple(np.concatenate(x) if x else np.zeros(0, t) for x, t in zip(out, (np.int64, np.int64, float)))


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(flat), -1) if len(flat) else values.reshape(0, 1)


def nearest_neighbours(
    table: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
    sample_rows: int = 4000, shard_rows: int = 8192, query_rows: int = 8192,
) -> DataFrame:
    """The ``k`` rows with the largest cosine to each query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries are the rows for which ``is_query`` holds; they are candidates for each other but
    not for themselves. Ties go to the smaller id. Vectors that are null, zero or hold a null
    or non-finite number take no part, nor do those of another length than most; of rows with
    the same id one takes part. The rotations are learned from about ``sample_rows`` vectors;
    every row is indexed.
    """
    usable = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vec"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable & F.exists("vec", lambda x: x != 0))
    schema = "query_id long, rank int, vec_id long, score double"
    lengths = rows.groupBy(F.size("vec").alias("n")).agg(F.count("*").alias("rows"), F.count_if("asks").alias("asks"))
    common = lengths.orderBy(F.desc("rows"), "n").first()
    if common is None:
        return table.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("vec") == common["n"])
    place = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    sample = rows.where(place < sample_rows / common["rows"]).select("id", "vec").toArrow()
    if sample.num_rows < 2:
        sample = rows.select("id", "vec").limit(sample_rows).toArrow()
    known = _vectors(sample["vec"])[np.argsort(sample["id"].to_numpy())]
    codes = BinaryCodes.learn(known / np.linalg.norm(known, axis=1, keepdims=True), k)

    shards, blocks = -(-common["rows"] // shard_rows), max(1, -(-common["asks"] // query_rows))

    def deal(n: int, seed: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    index = rows.select("id", "vec", deal(shards, 1).alias("shard"), every(blocks).alias("block"))
    queries = rows.where("asks").select("id", "vec", deal(blocks, 2).alias("block"), every(shards).alias("shard"))

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        (ids, first), (asks, one) = (np.unique(t["id"].to_numpy(), return_index=True) for t in (own, asked))
        found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        if len(ids) and len(asks):
            found = search_shard(ids, _vectors(own["vec"])[first], asks, _vectors(asked["vec"])[one], codes, k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    found = index.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block"))
    found = found.applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
