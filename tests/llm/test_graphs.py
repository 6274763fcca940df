"""Components, SimHash links and vector links against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from ledgerline.llm import simhash, vector_dedup
from ledgerline.llm.components import connected_components


def _smallest(nodes, edges):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200), (None, 3), (2, 1)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    real = [(a, b) for a, b in edges if a is not None and a != b]
    assert {r.node: r.component for r in found} == _smallest({n for e in real for n in e}, real)
    assert len(found) == len({r.node for r in found})


def test_fingerprint_by_its_definition():
    text = "One  two\tthree four FIVE six"
    words = ["one", "two", "three", "four", "five", "six"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(3)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint_of(text.encode()) == bits
    assert simhash.fingerprint_of(b"A b") == xxhash.xxh64_intdigest("a b", 42)
    assert simhash.fingerprint_of(b" \n") == 0


def test_close_fingerprints_are_joined_with_and_without_crowded_blocks(spark):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(25)})
    edges = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    table = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)], "node long, bits long")
    linked = {n for e in edges for n in e}
    for crowd in (2, 1000):
        found = connected_components(simhash.close_pairs(table, crowd=crowd)).collect()
        assert {r.node: r.component for r in found} == _smallest(linked, edges)


def test_one_row_of_each_text_stays_whatever_its_id(spark):
    # Made-up texts: "a" to "d" are unlike each other, and some rows have no id or share one.
    texts = {name: " ".join(f"{name}{i * i}" for i in range(30)) for name in "abcd"}
    rows = [(None, "a"), (None, "b"), (1, "c"), (1, "d"), (2, "c"), (3, "d"), (None, "d"), (None, "a")]
    docs = spark.createDataFrame([(i, texts[name]) for i, name in rows], "doc_id long, text string")
    kept = [(r.doc_id, r.text[0]) for r in simhash.first_of_each(docs).collect()]
    assert sorted(kept, key=str) == [(1, "c"), (1, "d"), (None, "a"), (None, "b")]
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(None, None), (None, 1), (1, 1), (2, 1), (3, 1)}


def test_vector_links_within_and_across_shards(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    vectors = np.r_[rng.normal(size=(300, 16)), centres.repeat(6, axis=0) + 0.05 * rng.normal(size=(240, 16)),
                    centres[:1] + 0.01 * rng.normal(size=(80, 16))]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = units @ units.T >= 0.98
    np.fill_diagonal(close, False)
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    for shard_vectors in (1000, 200):
        found = {r.vec_id: r.n_links for r in vector_dedup.link_vectors(table, shard_vectors=shard_vectors).collect()}
        links = np.array([found[i] for i in range(len(vectors))])
        assert (links <= close.sum(axis=1)).all()
        assert links.sum() >= 0.98 * close.sum()


@pytest.mark.parametrize("options", [{}, {"same": True}], ids=["two shards", "one shard"])
def test_rare_links_are_found_where_the_graph_leads_nowhere(monkeypatch, options):
    rng = np.random.default_rng(6)
    units = rng.normal(size=(2000, 16))
    units[1000:1003] = units[:3]
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    queries = units if options else np.r_[units[:3], -units[3:]]

    def only_itself(graph, asked, beam):
        ids, sims = np.full((len(asked), beam), -1), np.full((len(asked), beam), -np.inf)
        if options:
            ids[:, 0], sims[:, 0] = (asked @ units.T).argmax(axis=1), 1
        return ids, sims

    monkeypatch.setattr(vector_dedup.vector_graph, "nearest", only_itself)
    graph = vector_dedup.vector_graph.Graph(units.astype(np.float32), [np.full((2000, 24), -1)])
    found = set(zip(*(part.tolist() for part in vector_dedup.links_between(queries, units, graph, 0.999999, **options)), strict=True))
    assert {(i, 1000 + i) for i in range(3)} <= found
