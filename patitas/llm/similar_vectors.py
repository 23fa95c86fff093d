"""Links vectors of one label and length that point in nearly the same direction, by product quantisation.

Each vector length has an index, fitted on a bounded sample: coarse centroids split the vectors into
inverted lists, and a codebook for each subspace encodes what is left of a vector
beside its centroid. Every vector is indexed in its own list and searched in each
list whose border lies within the distance of a link, however the vectors are spread.
A search sums table
lookups over the codes; a vector survives if its quantisation error leaves room
for a link, so this step drops no true one. Survivors are compared exactly, in
double precision.

Equal vectors are folded into one first. Neighbouring lists form a region of about
``BLOCK`` vectors of a label. A vector travels once to each region it is searched in, not
once to each list, and only to its own region and later ones: the task that finds a link
counts it for both ends. Regions that hold more are cut into blocks.

Edge cases: a vector that is null, zero, or holds a
null or non-finite component links with nothing, nor does one without a label;
repeated rows count as vectors of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patitas.llm.store import stored
from patitas.llm.words import forest, runs
from patitas.operators.components import connected_components

COSINE = 0.93
#: Most vectors that an index is fitted on.
SAMPLE = 20_000
#: Vectors per inverted list aimed at, and most lists.
LIST = 1000
LISTS = 4096
#: Vectors in a block, and most components of them all.
BLOCK = 16_384
CELLS = 1 << 23
SUBSPACES = 16
CODES = 256


def _kmeans(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centre = x[rng.choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(rounds):
        home = (0.5 * (centre**2).sum(1) - x @ centre.T).argmin(1)
        total = np.zeros_like(centre)
        np.add.at(total, home, x)
        n = np.bincount(home, minlength=len(centre))
        centre[n > 0] = total[n > 0] / n[n > 0, None]
    return centre


def _neighbours(x: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """``rows`` of ``x`` in an order that keeps near ones together, by halving them along their widest axis."""
    if len(rows) < 3:
        return rows
    rows = rows[np.argsort(x[rows, x[rows].var(0).argmax()], kind="stable")]
    half = len(rows) // 2
    return np.concatenate([_neighbours(x, rows[:half]), _neighbours(x, rows[half:])])


@dataclass
class Quantiser:
    """Coarse centroids and residual codebooks for unit vectors."""

    centroids: np.ndarray
    books: list[np.ndarray]
    radius: float  # greatest distance of two linked unit vectors

    @classmethod
    def fit(cls, x: np.ndarray, lists: int, cosine: float) -> Quantiser:
        rng = np.random.default_rng(5)
        centroids = _kmeans(x, lists, rng)
        centroids = centroids[_neighbours(centroids, np.arange(len(centroids)))]
        rest = x - centroids[cls.distances(x, centroids).argmin(1)]
        parts = np.array_split(rest, min(SUBSPACES, x.shape[1]), axis=1)
        return cls(centroids, [_kmeans(p, CODES, rng) for p in parts], float(np.sqrt(2 - 2 * cosine)))

    @classmethod
    def plain(cls, size: int, cosine: float) -> Quantiser:
        """One list and one code: all vectors are compared exactly."""
        zero = np.zeros((1, size))
        return cls(zero, [zero], float(np.sqrt(2 - 2 * cosine)))

    @staticmethod
    def distances(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
        """Squared distance of every row to every centre."""
        return np.maximum((x**2).sum(1)[:, None] + (centre**2).sum(1)[None] - 2 * x @ centre.T, 0)

    def split(self, x: np.ndarray) -> list[np.ndarray]:
        return np.array_split(x, len(self.books), axis=1)

    @cached_property
    def apart(self) -> np.ndarray:
        return np.sqrt(self.distances(self.centroids, self.centroids))

    def probes(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Home list of each vector, and which lists to search for its partners."""
        d = self.distances(x, self.centroids)
        home = d.argmin(1)
        # The border is (d - d[home]) / (2 * apart) away; the rest is room for rounding.
        return home, d - d[np.arange(len(x)), home][:, None] <= 2 * self.apart[home] * self.radius + 1e-6

    def encode(self, x: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of vectors beside their centroids, and the least product with an encoded one that leaves room for a link."""
        rest = x - self.centroids[home]
        codes = np.stack([self.distances(p, b).argmin(1) for p, b in zip(self.split(rest), self.books)], 1)
        near = np.concatenate([b[codes[:, i]] for i, b in enumerate(self.books)], 1)
        error = np.sqrt(((rest - near) ** 2).sum(1))
        size = ((self.centroids[home] + near) ** 2).sum(1)
        return codes, (1 + size - (self.radius + error + 1e-4) ** 2) / 2

    def lookup(self, queries: np.ndarray, codes: np.ndarray, home: np.ndarray) -> np.ndarray:
        """Product of each encoded vector with each query, summed from one table per subspace and one of the lists."""
        total = (self.centroids @ queries.T).astype(np.float32)[home]
        for i, (part, book) in enumerate(zip(self.split(queries), self.books)):
            total += (book @ part.T).astype(np.float32)[codes[:, i]]
        return total


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)  # keeps very large and small components in range
    return x / np.sqrt((x**2).sum(1, keepdims=True))


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of one vector length each."""
    for b in batches:
        size = b.column("embedding").value_lengths().to_numpy(zero_copy_only=False)
        for n in np.unique(size):
            yield b if (size == n).all() else b.filter(pa.array(size == n))


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each label and vector."""
    for b in _by_length(batches):
        x = _matrix(b.column("embedding")) + 0.0  # -0 is 0
        labels = b.column("label").cast(pa.string()).to_pylist()
        keys = [hashlib.md5(f"{len(row)}:{name}:".encode() + row.tobytes()).digest() for name, row in zip(labels, x)]
        yield pa.RecordBatch.from_arrays([*b.columns, pa.array(keys, pa.binary())], names=[*b.schema.names, "key"])


def _dealt(batches: Iterator[pa.RecordBatch], fitted: dict[int, Quantiser], cosine: float) -> Iterator[pa.RecordBatch]:
    """Each vector once as a point of its region and once as a query of its own and every later region to search."""
    for whole in _by_length(batches):
        size = len(whole.column("embedding")[0])
        index = fitted.get(size) or Quantiser.plain(size, cosine)
        lists = len(index.centroids)
        for i in range(0, whole.num_rows, 2048):
            b = whole.slice(i, 2048)
            home, near = index.probes(_unit(_matrix(b.column("embedding"))))
            regions = np.minimum(b.column("regions").to_numpy(), lists)
            own = home * regions // lists
            row, region = [np.arange(len(home))], [own]
            for n in np.unique(regions):
                some = np.flatnonzero(regions == n)
                first = -(-np.arange(n) * lists // n)
                at, part = np.nonzero(np.logical_or.reduceat(near[some], first, axis=1))
                later = part >= own[some[at]]
                row.append(some[at[later]])
                region.append(part[later])
            row, region = np.concatenate(row), np.concatenate(region)
            query = np.arange(len(row)) >= len(home)
            yield pa.RecordBatch.from_arrays(
                [
                    b.column("key").take(pa.array(row)),
                    b.column("label").take(pa.array(row)),
                    pa.array(np.full(len(row), size)),
                    pa.array(region),
                    pa.array(query),
                    pa.array(region == own[row]),
                ],
                names=["key", "label", "size", "region", "query", "own"],
            )


def _searched(batches: Iterator[pa.RecordBatch], fitted: dict[int, Quantiser], cosine: float) -> Iterator[pa.RecordBatch]:
    """Links of each task's queries with its points, and the root of every vector linked there."""
    for task in runs(batches, "task"):
        task = task.combine_chunks()
        query = task["query"].to_numpy()
        if query.all() or not query.any():
            continue
        x = _unit(_matrix(task["embedding"].combine_chunks()))
        index = fitted.get(x.shape[1]) or Quantiser.plain(x.shape[1], cosine)
        own, copies = task["own"].to_numpy(), task["copies"].to_numpy()
        known, place = np.unique(task["key"].to_numpy(), return_inverse=True)
        lists = np.concatenate([index.distances(x[i : i + 2048], index.centroids).argmin(1) for i in range(0, len(x), 2048)])
        order = np.argsort(lists, kind="stable")
        points, queries = order[~query[order]], order[query[order]]
        codes, least = index.encode(x[points], lists[points])
        links = np.zeros(len(known), np.int64)
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i in range(0, len(queries), 64):
            q = queries[i : i + 64]
            part = np.flatnonzero(index.probes(x[q])[1].any(0)[lists[points]])
            maybe = index.lookup(x[q], codes[part], lists[points[part]]) >= least[part, None]
            some = np.flatnonzero(maybe.any(1))
            p = points[part[some]]
            # Two vectors of one region meet both ways round; the lesser key's search counts.
            once = ~own[q] | (place[q] < place[p][:, None])
            row, column = np.nonzero(maybe[some] & once & (x[p] @ x[q].T >= cosine))
            one, other = p[row], q[column]
            np.add.at(links, place[one], copies[other])
            np.add.at(links, place[other], copies[one])
            # A spanning forest of these links says all about components.
            ends, at = np.unique(np.concatenate([place[one], place[other]]), return_inverse=True)
            root = forest(at[: len(one)], at[len(one) :], len(ends))
            moved = np.flatnonzero(root != np.arange(len(ends)))
            a.append(ends[moved])
            b.append(ends[root[moved]])
        root = forest(np.concatenate(a), np.concatenate(b), len(known))
        some = links > 0
        if some.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(known[some], pa.binary()), pa.array(known[root[some]], pa.binary()), pa.array(links[some])],
                names=["key", "root", "links"],
            )


def _node(first: Column, key: Column) -> Column:
    """Name of an equal-vector class that sorts by its smallest ``vec_id``, null last."""
    sign = -(1 << 63)  # flipped, so that negative ids sort before others
    number = F.lpad(F.hex(F.coalesce(first, F.lit(0)).bitwiseXOR(F.lit(sign))), 16, "0")
    return F.unhex(F.concat(F.when(first.isNull(), "01").otherwise("00"), number, F.hex(key)))


def _least_id(node: Column) -> Column:
    """The ``vec_id`` that a class is named by."""
    number = F.conv(F.hex(F.substring(node, 2, 8)), 16, 10).cast("decimal(20,0)") - F.lit(str(1 << 63)).cast("decimal(20,0)")
    return F.when(F.hex(F.substring(node, 1, 1)) == "00", number.cast("bigint"))


def link_vectors(vectors: DataFrame, cosine: float = COSINE, sample: int = SAMPLE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vec_id``, ``embedding``, ``label``."""
    spark = vectors.sparkSession
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    sound = F.col("label").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda v: v != 0)
    rows = vectors.select("vec_id", "embedding", "label", F.coalesce(sound, F.lit(False)).alias("sound"))
    alone = F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id")
    rest = rows.filter("not sound").select("vec_id", *alone)
    kinds = dict(rows.dtypes)
    columns = f"vec_id bigint, embedding {kinds['embedding']}, label {kinds['label']}"
    keyed = stored(rows.filter("sound").drop("sound").mapInArrow(_keyed, f"{columns}, key binary"), "keyed")
    classes = stored(
        keyed.groupBy("key").agg(
            F.any_value("label").alias("label"),
            F.any_value("embedding").alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first"),
        )
        .select(F.col("key").alias("vector"), _node(F.col("first"), F.col("key")).alias("key"), "label", "embedding", "copies"),
        "vectors",
    )
    length = F.size("embedding")
    fitted = {}
    # Vectors of a length that one list holds need no index.
    for n, number in classes.groupBy(length.alias("n")).count().filter(F.col("count") > LIST).collect():
        some = classes.filter(length == n).select("key", "embedding").orderBy("key").limit(sample).toArrow()
        fitted[n] = Quantiser.fit(_unit(_matrix(some["embedding"].combine_chunks())), int(min(number / LIST, LISTS)), cosine)
    shared = spark.sparkContext.broadcast(fitted)
    groups = ["label", "size"]
    rows_of = F.greatest(F.least(F.lit(BLOCK), F.floor(F.lit(CELLS) / F.col("size"))), F.lit(1))
    blocks_of = lambda n: F.ceil(n / rows_of)
    sized = classes.select("key", "label", "embedding", length.cast("bigint").alias("size"))
    regions = stored(sized.groupBy(groups).count().select(*groups, blocks_of(F.col("count")).alias("regions")), "regions")
    dealt = stored(
        sized.join(regions, groups).select("key", "label", "embedding", "regions")
        .mapInArrow(
            lambda it: _dealt(it, shared.value, cosine),
            f"key binary, label {kinds['label']}, size bigint, region bigint, query boolean, own boolean",
        ),
        "searches",
    )
    groups.append("region")
    number = F.count_if("query")
    blocks = stored(
        dealt.groupBy(groups).agg(F.count("*").alias("all"), number.alias("queries"))
        .select(*groups, blocks_of(F.col("all") - F.col("queries")).alias("points"), blocks_of(F.col("queries")).alias("queries"))
        .filter("points > 0"),
        "blocks",
    )
    # Points of block i meet queries of block j in task (i, j).
    hashed = F.xxhash64("key")
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.when(F.col("query"), F.col("points")).otherwise(F.col("queries")) - 1))
    tasks = (
        dealt.join(blocks, groups)
        .withColumn("block", F.pmod(hashed, F.when(F.col("query"), F.col("queries")).otherwise(F.col("points"))))
        .withColumn("other", other)
        .withColumn("i", F.when(F.col("query"), F.col("other")).otherwise(F.col("block")))
        .withColumn("j", F.when(F.col("query"), F.col("block")).otherwise(F.col("other")))
        .select("key", "query", "own", F.xxhash64(*groups, "i", "j").alias("task"))
        .join(classes.select("key", "embedding", "copies"), "key")
    )
    found = stored(
        tasks.repartition("task").sortWithinPartitions("task")
        .mapInArrow(lambda it: _searched(it, shared.value, cosine), "key binary, root binary, links bigint"),
        "vector-links",
    )
    roots = connected_components(
        found.select(F.col("key").alias("id")), found.select(F.col("key").alias("u"), F.col("root").alias("v"))
    ).withColumnRenamed("id", "key")
    # A component's smallest class holds its smallest vec_id, so no row has to meet the others of its component.
    linked = (
        classes.select("vector", "key", "copies")
        .join(found.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
        .join(roots, "key", "left")
        .select(
            F.col("vector").alias("key"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            _least_id(F.coalesce("component", "key")).alias("component_id"),
        )
    )
    return (
        keyed.select("vec_id", "key").join(linked, "key").drop("key").unionByName(rest)
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def vector_report(spark: SparkSession, tables: str) -> DataFrame:
    """Links, component and representative of every vector in ``embeddings``."""
    return link_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
