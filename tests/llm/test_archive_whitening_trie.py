"""Archives, whitening and prefix trees against plain Python versions, on small rows made up here."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException

from barlake.llm import archive, trie, whitening
from barlake.session import scratch_path

PAGES = "page_id long, url string, html string, digest string, size int"


def pages(spark, rows):
    """Pages with further columns that are named as some inside the archive."""
    return spark.createDataFrame([(*row, "x", 1) for row in rows], PAGES)


def test_archive_keeps_every_record_and_stores_a_payload_once(spark):
    long, other = "wörld " * 40, "y" * 100
    rows = [(4, "u4", long), (2, "u\r\n2", long), (9, None, long), (2, "u2", long), (5, "u5", "short"), (6, "u6", "short"), (7, "u7", None), (8, "u8", ""),
            (1, "u1", other), (None, "u0", other), (3, "u3", "x" * 200_000)]
    path = scratch_path(spark, "archive")
    archive.write_archive(pages(spark, rows), path)
    assert spark.read.parquet(f"{path}/payloads").count() == 5
    found = sorted(archive.read_archive(spark, path).collect(), key=str)
    assert len(found) == len(rows)
    expected = defaultdict(list)
    for i, _, html in rows:
        expected[i].append((html or "").encode())
    for r in found:
        assert r.payload in expected[r.id] and r.payload_bytes == len(r.payload) and r.payload_digest == hashlib.sha256(r.payload).hexdigest()
        first = {long.encode(): 2, other.encode(): 1}.get(bytes(r.payload), r.id)
        assert r.record_type == ("response" if first == r.id else "revisit")
        assert r.refers_to == (None if first == r.id else f"<urn:page:{first}>")
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert block[length:] == b"\r\n\r\n" and head.count(b"WARC-Target-URI") == 1
        assert block[:length].endswith(r.payload if r.record_type == "response" else b"\r\n\r\n")


def test_archive_refuses_a_payload_that_no_longer_fits_and_reads_an_empty_one(spark):
    path = scratch_path(spark, "archive")
    archive.write_archive(pages(spark, [(1, "u", "text")]), path)
    spark.createDataFrame([(hashlib.sha256(b"text").hexdigest(), b"tampered")], "digest string, payload binary").write.mode("overwrite").parquet(f"{path}/payloads")
    with pytest.raises(PySparkException, match="does not fit its digest"):
        archive.read_archive(spark, path).collect()
    empty = scratch_path(spark, "archive")
    archive.write_archive(pages(spark, []), empty)
    assert archive.read_archive(spark, empty).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 1.0) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, x double")


def whitened_by_hand(rows, steps, k):
    x = np.floor(np.array(rows) * steps).astype(np.int64)
    fit = np.unique(x, axis=0)
    mean = fit.sum(0) / len(fit)
    e, u = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    e, u = e[::-1][:k], u[:, ::-1][:, :k]
    return (x - mean) @ u / np.sqrt(e), e, ((len(fit) * x - fit.sum(0)) ** 2).sum(1), len(fit)


@pytest.mark.parametrize("rows,size,k", [(300, 12, 5), (40, 3, 16), (5, 9, 3)])
def test_whitening_matches_an_eigendecomposition(spark, rows, size, k):
    rng = np.random.default_rng(size)
    data = (rng.normal(size=(rows, size)) * np.arange(1, size + 1) + 1e4).tolist()
    odd = [None, [], [None] * size, [float("nan")] * size, [float("inf")] * size, [1.0], [1e300] * size]
    found = whitening.whiten(vectors(spark, data + data[:7] + odd), components=k, steps=64).toPandas().sort_values(["vec_id", "component"])
    white, e, deviation, n = whitened_by_hand(data + data[:7], 64, min(k, size))
    got = found["whitened"].to_numpy().reshape(white.shape)
    assert np.allclose(got * np.sign((got * white).sum(0)), white, atol=1e-8)
    assert found["deviation"].map(int).tolist() == np.repeat(deviation, white.shape[1]).tolist()
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-10
    assert found["explained"].is_monotonic_decreasing or np.allclose(found["explained"].to_numpy()[: len(e)] / found["explained"].iloc[0], e / e[0])


def test_whitening_leaves_out_directions_without_variance(spark):
    rng = np.random.default_rng(1)
    flat = np.concatenate([rng.normal(size=(50, 2)), np.ones((50, 3))], axis=1)
    found = whitening.whiten(vectors(spark, flat.tolist())).toPandas()
    assert set(found["component"]) == {1, 2} and abs(found.groupby("component")["explained"].first().sum() - 1) < 1e-12
    ring = np.concatenate([np.eye(3), -np.eye(3)]).tolist()  # equal in all directions
    found = whitening.whiten(vectors(spark, ring)).toPandas()
    assert len(found) == 18 and found["identity_error"].max() < 1e-12
    assert whitening.whiten(vectors(spark, [[1.0, 2.0]] * 4)).count() == 0
    assert whitening.whiten(vectors(spark, [])).count() == 0


def test_squares_are_exact_beyond_64_bits():
    centre = whitening.Centre.of(3_000_000_019, [7, -5])
    x = np.array([[2**20, -(2**21)], [0, 1]])
    assert centre.squares(x) == [sum((centre.n * v - s) ** 2 for v, s in zip(row, (7, -5))) for row in x.tolist()]


def tree_by_hand(turns, ids=()):
    own = defaultdict(list)
    for i, turn, role, text in turns:
        own[i].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {i: [t[2:] for t in sorted(own[i])] for i in {*own, *ids}}
    members = defaultdict(list)
    for i, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(i)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
        ends = ",".join(str(i) for i in sorted(members[node]) if len(paths[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


CONVERSATIONS = "conv_id long, turn long, role string, text string, depth int, a string"


def conversations(spark, turns):
    return spark.createDataFrame([(*t, 1, "x") for t in turns], CONVERSATIONS)


def test_prefix_tree_matches_a_plain_one_in_shards_of_any_size(spark, monkeypatch):
    chance = random.Random(3)
    turns = [(c, t * 700, "user" if t % 2 else None, chance.choice(["hi there", "yes\vno  ok", "", None])) for c in range(-40, 80) for t in range(chance.randrange(7))]
    turns += [(200, None, "user", "first"), (200, None, "user", "first"), (200, 5, "b", "x"), (200, 5, "a", "y"), (201, 1, "user", "long " * 20_000)]
    turns += [(c, t, "user", "same") for c in range(300, 340) for t in range(5)]  # many copies
    monkeypatch.setattr(trie, "IDS_PER_PIECE", 7)
    for shard_nodes, queue in ((10_000, 100_000), (4, 2)):
        monkeypatch.setattr(trie, "isqrt", lambda n: 1)
        found = trie.prefix_tree(conversations(spark, turns), spark.createDataFrame([(1,), (900,)], "conv_id long"), shard_nodes=shard_nodes, queue_limit=queue)
        assert sorted(map(tuple, found.collect()), key=str) == tree_by_hand(turns, [1, 900])


def test_prefix_tree_without_conversations_is_empty(spark):
    assert trie.prefix_tree(conversations(spark, [])).count() == 0
    assert trie.prefix_tree(conversations(spark, [(None, 1, "user", "no conversation")])).count() == 0


def test_spilling_queue_sorts_like_a_plain_one():
    chance = random.Random(5)
    queue, plain = trie.SpillingQueue(limit=8), []
    for _ in range(3000):
        if plain and chance.random() < 0.45:
            plain.sort()
            assert queue.first() == plain[0] and queue.pop() == plain.pop(0)
        else:
            item = (chance.randrange(500), chance.randrange(3))
            queue.push(item)
            plain.append(item)
    assert [queue.pop() for _ in range(len(plain))] == sorted(plain) and queue.first() is None
