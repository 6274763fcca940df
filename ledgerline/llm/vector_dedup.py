"""Near-duplicate vectors: small-world graphs per shard, audited searches, exact cosines, joined components.

Vectors of one label are dealt into shards, each with a graph of its own, and
every shard's vectors query every shard of their label. A search starts with a
narrow beam; some of its queries are also compared with the whole shard, and the beam
is widened until it finds their links, or their nearest vector where they have none. Queries that have more links than a beam
holds are answered in full, so no number of near copies is cut off.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import vector_graph
from ledgerline.llm.components import connected_components
from ledgerline.llm.corpus import read, written

MIN_COSINE = 0.98
SHARD_VECTORS = 8192
FIRST_BEAM = 24
AUDITED = 96
MIN_RECALL = 0.99
#: Cosines are searched in single precision; candidates this far below the threshold are still verified.
_SLACK = 1e-4

_SHARDS = "label string, size int, shard int, shards int, index binary"
_LINKS = "id bigint, root bigint, links bigint"


def _dump(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _indexed(table: pa.Table) -> pa.Table:
    """One shard's vectors as a single row that holds its graph."""
    ids = np.asarray(table["id"])
    order = np.random.default_rng(3).permutation(np.argsort(ids, kind="stable"))
    size = table["size"][0].as_py()
    vectors = np.asarray(table["vector"].combine_chunks().flatten(), dtype=np.float64).reshape(-1, size)[order]
    graph = vector_graph.build(_units(vectors).astype(np.float32))
    levels = {f"level{i}": links for i, links in enumerate(graph.levels)}
    row = {"label": table["label"][0], "size": size, "shard": table["shard"][0], "shards": table["shards"][0],
           "index": _dump(ids=ids[order], vectors=vectors, **levels)}
    kinds = {"label": pa.string(), "size": pa.int32(), "shard": pa.int32(), "shards": pa.int32(), "index": pa.binary()}
    return pa.table({k: pa.array([v.as_py() if isinstance(v, pa.Scalar) else v], type=kinds[k]) for k, v in row.items()})


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # the square of a huge value would overflow
    return vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


def _whole(queries: np.ndarray, units: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) of all pairs with a cosine of ``least`` or more, compared in blocks."""
    found = [np.nonzero(queries[at:at + 512] @ units.T >= least) for at in range(0, len(queries), 512)]
    return (np.concatenate([q + 512 * i for i, (q, _) in enumerate(found)] or [np.zeros(0, np.int64)]),
            np.concatenate([v for _, v in found] or [np.zeros(0, np.int64)]))


def _finds_all(graph: vector_graph.Graph, queries: np.ndarray, true: np.ndarray, least: float, beam: int) -> bool:
    """Whether a beam finds what ``true``, the cosines of ``queries`` with every vector, says is there.

    That is a query's links or, if it has none, its nearest vector. The two are judged apart, as the
    many queries without a link would hide a lost one.
    """
    ids, sims = vector_graph.nearest(graph, queries, beam)
    found = np.zeros(true.shape, dtype=bool)
    query, place = np.nonzero(ids >= 0)
    found[query, ids[query, place]] = True
    found[((sims >= least - _SLACK) & (ids >= 0)).all(axis=1)] = True  # such a query is answered in full
    links = true >= least
    alone = ~links.any(axis=1)
    nearest = true[alone] >= true[alone].max(axis=1, keepdims=True) - _SLACK
    return all(not len(hits) or hits.mean() >= MIN_RECALL for hits in (found[links], (found[alone] & nearest).any(axis=1)))


def links_between(queries: np.ndarray, units: np.ndarray, graph: vector_graph.Graph, least: float,
                  same: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) of the pairs with a cosine of ``least`` or more, in double precision.

    ``same`` says that the queries are the vectors themselves; that each finds itself then proves nothing.
    """
    audit = np.random.default_rng(9).choice(len(queries), min(AUDITED, len(queries)), replace=False)
    beam, single = FIRST_BEAM, queries.astype(np.float32)
    if beam >= len(units):
        return _whole(queries, units, least)
    true = queries[audit] @ units.T
    if same:
        true[np.arange(len(audit)), audit] = -np.inf
    while not _finds_all(graph, single[audit], true, least, beam):
        beam *= 2
        if beam * graph.levels[0].shape[1] >= len(units):  # so wide a search looks at as many vectors as there are
            return _whole(queries, units, least)
    ids, sims = vector_graph.nearest(graph, single, beam)
    close = (sims >= least - _SLACK) & (ids >= 0)
    full = close.all(axis=1)
    close[full] = False
    query, place = np.nonzero(close)
    vector = ids[query, place]
    exact = np.einsum("nd,nd->n", queries[query], units[vector]) >= least
    crowded = np.flatnonzero(full)
    more = _whole(queries[crowded], units, least)
    # A beam can hold a vector twice, if it was reached by two links at once.
    pairs = np.unique(np.r_[query[exact], crowded[more[0]]] * len(units) + np.r_[vector[exact], more[1]])
    return pairs // len(units), pairs % len(units)


def _roots(size: int, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the smallest node that the links (one, two) reach."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[one], root[two])
        before = root.copy()
        np.minimum.at(root, one, low)
        np.minimum.at(root, two, low)
        np.minimum.at(root, before[one], low)
        np.minimum.at(root, before[two], low)
        root = root[root]
        if (root == before).all():
            return root


def _linked(least: float):
    def search(table: pa.Table) -> pa.Table:
        """Links between one pair of shards, or within one: how many each vector has, and a vector it hangs together with."""
        shards = [np.load(io.BytesIO(blob)) for blob in table["index"].to_pylist()]
        base, asking = shards[0], shards[-1]
        levels = [base[f"level{i}"] for i in range(sum(name.startswith("level") for name in base.files))]
        units, queries = _units(base["vectors"]), _units(asking["vectors"])
        query, vector = links_between(queries, units, vector_graph.Graph(units.astype(np.float32), levels), least,
                                      same=len(shards) == 1)
        if len(shards) == 1:
            # Both directions of a link may not have been found; either is enough.
            low, high = np.minimum(query, vector), np.maximum(query, vector)
            pairs = np.unique(low[low < high] * len(units) + high[low < high])
            ids, one, two = base["ids"], pairs // len(units), pairs % len(units)
        else:
            ids, one, two = np.r_[base["ids"], asking["ids"]], vector, query + len(units)
        rank = np.argsort(np.argsort(ids, kind="stable"), kind="stable")
        root = np.sort(ids)[_roots(len(ids), rank[one], rank[two])][rank]
        links = np.bincount(np.r_[one, two], minlength=len(ids))
        kept = links > 0
        return pa.table({"id": ids[kept].astype(np.int64), "root": root[kept].astype(np.int64), "links": links[kept].astype(np.int64)})
    return search


def link_vectors(vectors: DataFrame, least: float = MIN_COSINE, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """(id, n_links, component_id, kept) for every vector of ``vectors``.

    Only vectors with the same label and length are compared. A vector that is
    null, zero or has a null or non-finite component links with nothing, as does one
    without a label. Rows that repeat an id are one vector, the least of them.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.*")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)) \
        .withColumn("size", F.size("vector"))
    counts = usable.groupBy("label", "size").agg(F.ceil(F.count("*") / shard_vectors).cast("int").alias("shards"))
    dealt = usable.join(counts, ["label", "size"]).withColumn("shard", F.pmod(F.xxhash64("id"), "shards").cast("int"))
    shards = written(dealt.groupBy("label", "size", "shard").applyInArrow(_indexed, _SHARDS), "vector-shards")
    # A shard goes into one group with each shard of its label, itself included; a group never holds more than two.
    other = F.explode(F.expr("sequence(0, shards - 1)"))
    pairs = shards.withColumn("other", other).select(
        "label", "size", F.least("shard", "other").alias("low"), F.greatest("shard", "other").alias("high"), "shard", "index")
    found = written(pairs.groupBy("label", "size", "low", "high").applyInArrow(_linked(least), _LINKS), "vector-links")
    components = connected_components(found, "id", "root")
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    joined = rows.select("id").join(links, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
    component = F.coalesce("component", "id")
    return joined.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         component.alias("component_id"), (component == F.col("id")).alias("kept"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and classes of all embeddings."""
    return link_vectors(read(spark, tables_dir, "embeddings"))
