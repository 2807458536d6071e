"""Near-duplicate vectors by a pruned neighbour graph over overlapping shards.

Equal vectors are one node of the graph, so copies cost no comparisons.

1. Cluster centres are fitted on a bounded sample of each label, and every vector
   joins the shards of its nearest few centres, so neighbours share one.  There are
   more centres for more vectors, so shards keep their size.
2. Each shard links vectors in range and prunes robustly: a link goes if a
   nearer neighbour is nearer to its end.  What stays still joins all that is in
   range of each other.  The shards' adjacency lists are united.
3. Following the united links as far as they lead gives each vector's surroundings,
   and inside them all pairs are checked in full, in blocks.
4. A sample of vectors is compared with all others.  If any link is missing, the
   search is repeated with more overlap.

Shards and surroundings are cut into blocks, so no task has to hold a whole one,
and tasks return links that survive pruning or counts, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import Scratch, connected_components
from pitwall.llm.near_duplicates import groups

SIMILARITY = 0.93
OVERLAP = 3
#: Vectors of a block; each is sent once for every block of its group, so small blocks cost disk.
BLOCK_VECTORS = 1024
#: Vectors that centres are fitted on, the fewest of them for each centre, and audited vectors.
SAMPLE, SAMPLED_PER_CENTRE, AUDITED = 20_000, 5, 256
#: Vectors for each centre among all, as long as the sample can tell so many centres apart.
PER_CENTRE = 250

Centres = dict[tuple[int, int], np.ndarray]


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, dims, unit) of the vectors that can be compared: no nulls, finite, not zero."""
    unit = F.transform("embedding", lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(unit, F.lit(0.0), lambda total, x: total + x * x))
    usable = F.col("norm").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < float("inf"))
    return (
        vectors.where("label IS NOT NULL AND embedding IS NOT NULL AND vec_id IS NOT NULL")
        .select("vec_id", F.col("label").cast("long").alias("label"), F.size("embedding").cast("long").alias("dims"), unit.alias("x"), norm.alias("norm"))
        .where(usable & ~F.isnan("norm"))
        .select("vec_id", "label", "dims", F.transform("x", lambda x: x / F.col("norm")).alias("unit"))
    )


def fit_centres(vectors: DataFrame) -> Centres:
    """Centres by label and dimension, fitted on at most ``SAMPLE`` vectors in the order of a hash."""
    rows = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()
    per_centre = max(SAMPLED_PER_CENTRE, PER_CENTRE * len(rows) // max(1, vectors.count()))
    centres: Centres = {}
    for key, group in rows.groupby(["label", "dims"]):
        points = np.stack(group["unit"].to_numpy())
        chosen = points[: max(1, len(points) // per_centre)].copy()
        for _ in range(5):
            nearest = (points @ chosen.T).argmax(axis=1)
            for c in np.unique(nearest):
                total = points[nearest == c].sum(axis=0)
                chosen[c] = total / max(np.linalg.norm(total), 1e-12)
        centres[key] = chosen
    return centres


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy().reshape(len(whole), -1)


def assign_shards(vectors: DataFrame, centres: Centres, overlap: int) -> DataFrame:
    """One row for each vector and each of its ``overlap`` nearest centres (``shard``)."""
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, dims = (batch.column(c).to_numpy() for c in ("label", "dims"))
            for key in {*zip(labels.tolist(), dims.tolist())}:
                rows = np.flatnonzero((labels == key[0]) & (dims == key[1]))
                part = batch.take(pa.array(rows))
                near = np.zeros((len(rows), 1), dtype=np.int64)
                if key in shared.value:
                    near = np.argsort(-(matrix(part.column("unit")) @ shared.value[key].T), axis=1)[:, :overlap]
                again = part.take(pa.array(np.repeat(np.arange(len(rows)), near.shape[1])))
                yield again.append_column("shard", pa.array(near.ravel().astype(np.int64)))

    return vectors.mapInArrow(assign, f"{', '.join(f'{c} {t}' for c, t in vectors.dtypes)}, shard long")


def blocked(vectors: DataFrame, keys: list[str], *carried: str) -> DataFrame:
    """Deal each group's vectors to blocks so that any two of them meet in exactly one."""
    sizes = vectors.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    dealt = vectors.join(sizes, keys).withColumn("part", part)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select(
        *keys, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "vec_id", "unit", *carried
    )
    return dealt.repartition(*keys, "low", "high").sortWithinPartitions(*keys, "low", "high")


def in_range(group: pa.Table, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, cosines, and which pairs of a block are links that this block has to report."""
    units, part = matrix(group.column("unit")), group.column("part").to_numpy()
    cosines = units @ units.T
    linked = cosines >= similarity
    np.fill_diagonal(linked, False)
    if group.column("low")[0] != group.column("high")[0]:
        linked &= part[:, None] != part[None, :]
    return group.column("vec_id").to_numpy(), cosines, linked


def pruned_links(vectors: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) in range that no nearer neighbour makes redundant."""
    keys = ["label", "dims", "shard"]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, [*keys, "low", "high"]):
            ids, cosines, linked = in_range(group, similarity)
            found = []
            for a in np.flatnonzero(linked.any(axis=1)):
                left = np.flatnonzero(linked[a])
                left = left[np.argsort(-cosines[a, left], kind="stable")]
                while len(left):
                    nearest, left = left[0], left[1:]
                    found.append((ids[a], ids[nearest]))
                    left = left[cosines[nearest, left] <= cosines[a, left]]
            if found:
                a, b = np.array(found).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return blocked(vectors, keys).mapInArrow(links, "a long, b long").distinct()


def count_links(members: DataFrame, similarity: float) -> DataFrame:
    """(vec_id, n): how many other vectors each node's are linked with, ``copies`` for each node in range,
    over all pairs within each ``component``."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["component", "low", "high"]):
            ids, _, linked = in_range(group, similarity)
            n = linked @ group.column("copies").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(n)], names=["vec_id", "n"])

    per_block = blocked(members, ["component"], "copies").mapInArrow(counts, "vec_id long, n long")
    copies = members.select("vec_id", (F.col("copies") - 1).alias("n"))
    return per_block.unionByName(copies).groupBy("vec_id").agg(F.sum("n").alias("n"))


def audit(vectors: DataFrame, counted: DataFrame, similarity: float) -> float:
    """The share of links found, over at most ``AUDITED`` vectors compared with all others."""
    sample = vectors.orderBy(F.xxhash64("vec_id", F.lit(1))).limit(AUDITED).toPandas()
    if sample.empty:
        return 1.0
    shared = vectors.sparkSession.sparkContext.broadcast(sample)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = {k: (g["vec_id"].to_numpy(), np.stack(g["unit"].to_numpy())) for k, g in shared.value.groupby(["label", "dims"])}
        for batch in batches:
            labels, dims, ids = (batch.column(c).to_numpy() for c in ("label", "dims", "vec_id"))
            for key, (queries, units) in asked.items():
                rows = np.flatnonzero((labels == key[0]) & (dims == key[1]))
                if len(rows):
                    near = units @ matrix(batch.column("unit").take(pa.array(rows))).T >= similarity
                    near &= queries[:, None] != ids[rows][None, :]
                    yield pa.RecordBatch.from_arrays([pa.array(queries), pa.array(near.sum(axis=1).astype(np.int64))], names=["vec_id", "n"])

    true = vectors.mapInArrow(compare, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n"))
    n, found = true.join(counted, "vec_id", "left").agg(F.sum("n"), F.sum(F.coalesce("n_links", F.lit(0)))).first()
    return found / n if n else 1.0


def vector_groups(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors of one label and dimension are linked if their cosine is at least
    ``similarity``.  A component is named by its smallest vec_id, which is kept.
    Vectors that are null, zero, not finite or hold nulls, and rows without label,
    link with nothing and are kept; so are rows without vec_id, whose component is
    null.  An empty table gives an empty one.
    """
    scratch = Scratch(vectors.sparkSession, "vector-groups")
    units = scratch.store(unit_vectors(vectors), "units")
    same = ["label", "dims", "unit"]
    nodes = units.groupBy(*same).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    nodes = scratch.store(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    held = units.join(nodes.withColumnRenamed("vec_id", "first"), same).select("vec_id", "node", "first")
    held = scratch.store(held, "held")
    copies = held.where("vec_id <> first").select(F.col("first").alias("a"), F.col("vec_id").alias("b"))
    centres, overlap = fit_centres(nodes.select("vec_id", *same)), OVERLAP
    most = max([1, *map(len, centres.values())])
    while True:
        links = pruned_links(assign_shards(nodes.select("vec_id", *same), centres, overlap), similarity)
        graph = scratch.store(links.unionByName(copies), f"links-{overlap}")
        joined = connected_components(graph, scratch, f"groups-{overlap}").withColumnRenamed("id", "vec_id")
        members = nodes.join(joined, "vec_id").select(F.col("node").alias("vec_id"), "unit", "copies", "component")
        per_node = count_links(members, similarity).withColumnRenamed("vec_id", "node")
        per_vector = held.join(per_node, "node").groupBy("vec_id").agg(F.sum("n").alias("n_links"))
        counted = scratch.store(per_vector.join(joined, "vec_id"), f"counted-{overlap}")
        if overlap >= most or audit(units, counted, similarity) >= 1.0:
            break
        overlap *= 2
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(counted, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return vector_groups(spark.read.parquet(f"{root}/embeddings.parquet"))
