"""Near-duplicate documents: an exact Jaccard join of word shingles by parity sketches.

Every shingle toggles one bit of a very wide sketch, which is kept as the positions of its set
bits. Sets that differ in d shingles have sketches that differ in d bits at most. So if two
sets are to reach the threshold, only a bounded share of the set bits of either may be
missing from the other, and among any more bits than that one must be shared. Each
document posts just so many, those that are rarest in the table, and documents that meet at a
posted bit are candidates. Folded to 1,024 bits, the sketches still bound the difference from
below, which drops most false candidates without a look at their texts. The rest are
verified on the whole sets.

Documents with equal sets count as one node. In a group of near copies all pairs would be
too many. Each document is therefore first compared with one other that it meets, the one
with the most common wording, which in such a group is the text the others were made from. Only
documents that this leaves in different components are compared pair by pair. The links within a
component are then counted by comparing its sets in tiles of bounded size.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.batches import in_pieces
from barlake.llm.components import connected_components
from barlake.session import checkpoint_dir

WORDS = 5
#: Linked sets share at least 3 of 4 shingles: PERCENT * union <= 100 * intersection.
PERCENT = 75
FOLDED_LONGS = 16
COUNTERS = 1 << 22  # shingle frequencies are counted in so many shared counters
SLICES = 64
TILE_SETS, TILE_SHINGLES = 1000, 1 << 20  # about so many are on either side when sets are compared all with all
TILE_COLUMNS = 2048
FILTER_BITS = 1 << 26  # size of the filters that spare a shuffle; at any size they only save work

_random = np.random.default_rng(20)
_BYTES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_BYTES[[32, *range(9, 14)]] = 7
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


class _Powers:
    """Powers of the hash base and of its inverse, as far as the longest text needs them."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            n = 1 << n.bit_length()
            factors = np.full(n, _BASE, np.uint64)
            inverse = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
            factors[0] = inverse[0] = 1
            self.up, self.down = np.cumprod(factors), np.cumprod(inverse)


_powers = _Powers()


def shingles(text: str | None) -> np.ndarray:
    """Hashes of a text's distinct word shingles, ascending.

    Words are what white space separates, A to Z in lower case. A text with fewer than five
    words has its whole sequence as one shingle; one without words has none.
    """
    raw = np.frombuffer((text or "").encode(), np.uint8)
    space = _SPACE[raw]
    if space.all():
        return np.zeros(0, np.uint64)
    doubled = space[1:] & space[:-1]
    if doubled.any():  # one blank after each word
        kept = np.concatenate(([True], ~doubled))
        raw, space = raw[kept], space[kept]
    _powers.reach(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTES[raw] * _powers.up[: len(raw)], out=sums[1:])
    blanks = np.flatnonzero(space)
    starts = blanks + 1 if space[0] else np.concatenate(([0], blanks + 1))
    ends = blanks[1:] if space[0] else blanks
    if space[-1]:
        starts = starts[:-1]
    else:
        ends = np.concatenate((ends, [len(raw)]))
    n = min(WORDS, len(starts))
    first, last = starts[: len(starts) - n + 1], ends[n - 1 :]
    h = (sums[last] - sums[first]) * _powers.down[first]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return np.unique(h)


def signature(h: np.ndarray) -> int:
    """One signed 64-bit number for a set, whatever its order."""
    mixed = h * np.uint64(0xA0761D6478BD642F)
    mixed ^= mixed >> np.uint64(29)
    total = int(np.bitwise_xor.reduce(mixed)) * 0x9FB21C651E98DF25 + int(mixed.sum()) + len(h)
    return ((total & (1 << 64) - 1) ^ (1 << 63)) - (1 << 63)


def folded_sketch(h: np.ndarray) -> np.ndarray:
    """The parity of the shingles at each of 1,024 bits, as signed 64-bit numbers."""
    parity = np.bincount((h & np.uint64(64 * FOLDED_LONGS - 1)).astype(np.int64), minlength=64 * FOLDED_LONGS) & 1
    return np.packbits(parity.astype(np.uint8), bitorder="little").view("<i8")


def _over_sets(
    docs: DataFrame, make: Callable[[Iterator[np.ndarray]], Iterator[pa.RecordBatch]], schema: str, wanted: np.ndarray
) -> DataFrame:
    """Run a function over the shingles of every document that has words and whose id is in a filter."""

    def run(batches):
        yield from make(
            h for b in in_pieces(batches) for i, t in zip(b["id"].to_pylist(), b["text"].to_pylist())
            if i is not None and _holds(wanted, i % FILTER_BITS) and len(h := shingles(t))
        )

    return docs.mapInArrow(run, schema)


def _gathered(rows: Iterator[dict[str, np.ndarray]], size: int = 200_000) -> Iterator[pa.RecordBatch]:
    """Join small column chunks to batches of about ``size`` rows."""
    held: list[dict[str, np.ndarray]] = []
    n = 0
    for row in rows:
        held.append(row)
        n += len(next(iter(row.values())))
        if n >= size:
            yield pa.RecordBatch.from_pydict({k: np.concatenate([x[k] for x in held]) for k in held[0]})
            held, n = [], 0
    if held:
        yield pa.RecordBatch.from_pydict({k: np.concatenate([x[k] for x in held]) for k in held[0]})


def _summaries(docs: DataFrame) -> DataFrame:
    """``id``, ``size``, ``node`` and folded ``sketch`` of every document.

    Each task adds a few rows with only ``slice`` and ``counts``: how often it saw shingles, in a
    fixed number of counters that the highest hash bits choose, compressed.
    """
    longs = pa.list_(pa.int64())

    def summarize(batches):
        total = np.zeros(COUNTERS, np.uint16)
        for batch in in_pieces(batches):
            sets = [shingles(t) if i is not None else np.zeros(0, np.uint64) for i, t in zip(batch["id"].to_pylist(), batch["text"].to_pylist())]
            for h in sets:
                at = (h >> np.uint64(42)).astype(np.int64)
                total[at] += total[at] < 60_000
            n = len(sets)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"], pa.array([len(h) for h in sets], pa.int64()),
                    pa.array([signature(h) if len(h) else None for h in sets], pa.int64()),
                    pa.array([folded_sketch(h) for h in sets], longs), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()),
                ],
                ["id", "size", "node", "sketch", "slice", "counts"],
            )
        nothing = [pa.nulls(SLICES, t) for t in (pa.int64(), pa.int64(), pa.int64(), longs)]
        counts = pa.array([zlib.compress(part.tobytes(), 1) for part in total.reshape(SLICES, -1)], pa.binary())
        yield pa.RecordBatch.from_arrays([*nothing, pa.array(range(SLICES), pa.int64()), counts], ["id", "size", "node", "sketch", "slice", "counts"])

    return docs.mapInArrow(summarize, "id long, size long, node long, sketch array<long>, slice long, counts binary")


def _frequencies(summaries: DataFrame) -> np.ndarray:
    """The counters of all tasks together, as 8-bit levels that grow with the logarithm."""

    def add(group: pa.Table) -> pa.Table:
        total = np.zeros(COUNTERS // SLICES, np.int64)
        for part in group["counts"]:
            total += np.frombuffer(zlib.decompress(part.as_py()), np.uint16)
        return pa.table({"slice": group["slice"][:1], "counts": [(np.log2(total + 1) * 8).astype(np.uint8).tobytes()]})

    parts = summaries.where("slice is not null").select("slice", "counts")
    found = {r["slice"]: r["counts"] for r in parts.groupBy("slice").applyInArrow(add, "slice long, counts binary").collect()}
    return np.frombuffer(b"".join(found.get(i, bytes(COUNTERS // SLICES)) for i in range(SLICES)), np.uint8)


def _holds(bits: np.ndarray, at):
    """Whether a filter has the bits at some places."""
    return (bits[at >> 3] >> (at & 7)) & 1 == 1


def _filter(values: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which every value of a one-column table has its bit set."""
    place = F.pmod(F.col(values.columns[0]), F.lit(FILTER_BITS)) + 1  # Spark's bitmap functions count from 1
    parts = values.select(place.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).toLocalIterator():
        own = np.frombuffer(row["bits"], np.uint8)
        bits[(row["part"] - 1) * len(own) : row["part"] * len(own)] = own
    return bits


def _postings(docs: DataFrame, levels: np.ndarray, ids: np.ndarray, wanted: np.ndarray | None = None) -> DataFrame:
    """The posted bits of documents: ``bit``, ``node``, ``size``, ``rank`` and the node's ``strength``.

    A set of n shingles lacks at most n / 4 of them in a linked set, so it posts one more than
    that, rarest first; ``rank`` counts the bits before one. A node is as strong as its rarest
    bit is frequent.
    """

    def post(sets):
        def rows():
            for h in sets:
                level = levels[(h >> np.uint64(42)).astype(np.int64)]
                order = np.argsort((level.astype(np.uint64) << np.uint64(56)) | (h >> np.uint64(8)), kind="stable")
                bits = h[order[: len(h) * (100 - PERCENT) // 100 + 1]].view(np.int64)
                rank = np.arange(len(bits))
                if wanted is not None:
                    known = _holds(wanted, bits % FILTER_BITS)
                    bits, rank = bits[known], rank[known]
                yield {
                    "bit": bits, "node": np.full(len(bits), signature(h)), "size": np.full(len(bits), len(h)), "rank": rank,
                    "strength": np.full(len(bits), int(level[order[0]])),
                }

        return _gathered(rows())

    return _over_sets(docs, post, "bit long, node long, size long, rank long, strength long", ids)


def _sets(docs: DataFrame, ids: np.ndarray) -> DataFrame:
    """``node`` and whole set of ``shingles`` of the documents whose id is in a filter."""

    def keep(sets):
        for h in sets:
            yield pa.RecordBatch.from_pydict({"node": [signature(h)], "shingles": [h.tobytes()]})

    return _over_sets(docs, keep, "node long, shingles binary", ids).dropDuplicates(["node"])


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of nodes whose sets reach the threshold."""
    one, other = (nodes.select(F.col("node").alias(x), F.col("size").alias(f"size_{x}"), F.col("sketch").alias(f"sketch_{x}"), F.col("id").alias(f"id_{x}")) for x in "ab")
    apart = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    near = pairs.join(one, "a").join(other, "b")
    near = near.where(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * PERCENT)
    near = near.where(apart * (100 + PERCENT) <= (F.col("size_a") + F.col("size_b")) * (100 - PERCENT))
    near = near.select("a", "b", "id_a", "id_b").checkpoint()
    ids = _filter(near.select(F.explode(F.array("id_a", "id_b")).alias("id")))
    sets = _sets(docs, ids)
    both = near.select("a", "b").join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")

    def verify(batches):
        for batch in batches:
            linked = []
            for x, y in zip(batch["set_a"], batch["set_b"]):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                union = len(np.unique(np.concatenate((x, y))))
                linked.append(100 * (len(x) + len(y) - union) >= PERCENT * union)
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return both.mapInArrow(verify, "a long, b long").checkpoint()


def linked_pairs(sets: list[np.ndarray], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether each set that the first mask chooses reaches the threshold with each that the second one chooses."""
    sizes = np.array([len(h) for h in sets])
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values)
    values, owner = values[order], owner[order]
    column = np.cumsum(np.concatenate(([False], values[1:] != values[:-1])))
    repeated = np.bincount(column) > 1
    owner, column = owner[repeated[column]], (np.cumsum(repeated) - 1)[column[repeated[column]]]
    common = np.zeros((one.sum(), other.sum()))
    for at in range(0, repeated.sum(), TILE_COLUMNS):
        low, high = np.searchsorted(column, (at, at + TILE_COLUMNS))
        has = np.zeros((len(sets), TILE_COLUMNS), np.float32)
        has[owner[low:high], column[low:high] - at] = 1
        common += has[one] @ has[other].T
    return 100 * common >= PERCENT * (sizes[one][:, None] + sizes[other] - common)


def _degrees(links: DataFrame, roots: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``node`` and ``n_links``, with how many other sets each linked set reaches the threshold.

    Links stay within components. Where the given links are not yet all pairs of a component, its sets are dealt
    to parts of bounded size, and every part is compared with itself and with each other part.
    """
    known = links.join(roots.toDF("a", "root"), "a").groupBy("root").agg(F.count("*").alias("known"))
    members = nodes.select("node", "size", "id").join(roots, "node")
    groups = members.groupBy("root").agg(F.count("*").alias("n"), F.sum("size").alias("shingles")).join(known, "root")
    parts = F.greatest(F.floor(F.col("n") / TILE_SETS), F.floor(F.col("shingles") / TILE_SHINGLES)) + 1
    groups = groups.select("root", "n", F.expr("2 * known = n * (n - 1)").alias("complete"), parts.alias("parts"))
    members = members.join(groups, "root").checkpoint()

    rest = members.where("not complete")
    dealt = rest.select("root", "node", F.expr("pmod(xxhash64(node), parts)").alias("part"), F.expr("explode(sequence(0, parts - 1))").alias("other"))
    tiles = dealt.select("root", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "node", "part")

    def count(tile: pa.Table) -> pa.Table:
        node, part, low, high = (tile[c].to_numpy() for c in ("node", "part", "low", "high"))
        linked = linked_pairs([np.frombuffer(x.as_buffer(), np.uint64) for x in tile["shingles"]], part == low, part == high)
        if low[0] == high[0]:
            np.fill_diagonal(linked, False)
            return pa.table({"node": node, "n_links": linked.sum(1)})
        return pa.table({"node": np.concatenate((node[part == low], node[part == high])), "n_links": np.concatenate((linked.sum(1), linked.sum(0)))})

    sets = _sets(docs, _filter(rest.select("id")))
    counted = tiles.join(sets, "node").groupBy("root", "low", "high").applyInArrow(count, "node long, n_links long")
    return members.where("complete").select("node", (F.col("n") - 1).alias("n_links")).union(counted.groupBy("node").agg(F.sum("n_links")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    ``component_id`` is the smallest id among the documents that links connect it with, its
    own without any. ``n_links`` counts all different sets that its own set is linked with; documents
    with equal sets count once. Documents without words link with nothing. Repeated rows stay repeated. A row without an id takes no part and has
    no component.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    summaries = _summaries(docs).checkpoint()
    every = summaries.where("slice is null").select("id", "size", "node", "sketch")
    nodes = every.where("node is not null").groupBy("node")
    nodes = nodes.agg(F.first("size").alias("size"), F.first("sketch").alias("sketch"), F.min("id").alias("id")).checkpoint()

    levels, ids = _frequencies(summaries), _filter(nodes.select("id"))
    shared = _postings(docs, levels, ids).groupBy("bit").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    shared = shared.where("low != high").select("bit").checkpoint()
    posted = _postings(docs, levels, ids, _filter(shared)).join(shared, "bit").distinct().checkpoint()

    strongest = posted.groupBy("bit").agg(F.max(F.struct("strength", "node")).alias("other"))
    stars = posted.join(strongest, "bit").where("node != other.node").groupBy("node").agg(F.max("other").alias("other"))
    stars = stars.select(F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b")).distinct()
    links = _verified(stars, nodes, docs)
    roots = connected_components(links)

    placed = posted.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = placed.groupBy("bit").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("bit")
    placed = placed.join(split, "bit", "left_semi").select("bit", "node", "size", "rank", "root")
    one, other = (placed.select("bit", *(F.col(c).alias(f"{c}_{x}") for c in ("node", "size", "rank", "root"))) for x in "ab")
    # At the first bit that two sets share, all bits before it are missing from the other set.
    shareable = F.least(F.col("size_a") - F.col("rank_a"), F.col("size_b") - F.col("rank_b")) * (100 + PERCENT)
    rest = one.join(other, "bit").where("node_a < node_b and root_a != root_b")
    rest = rest.where(shareable >= (F.col("size_a") + F.col("size_b")) * PERCENT)
    more = _verified(rest.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct(), nodes, docs)
    if not more.isEmpty():
        links = links.union(more)
        roots = connected_components(links)

    degree = _degrees(links, roots, nodes, docs)
    grouped = every.select("id", "size", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = grouped.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    return grouped.join(lowest, "root", "left").join(degree, "node", "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
