"""Hard negative mining: find rows with a different label that score close to an anchor's positives.

The search is exact and uses the multiway tree in ``gnat``. The root level is distributed: Spark
partitions the rows by root subtree, and routes each anchor only to the subtrees whose distance
ranges overlap one of its annuli. A subtree that is too large for one task, such as one with many
duplicates, is split into shards. Each shard builds a local index and searches it for batches of
anchors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from basketcast.llm import gnat
from basketcast.llm.arrays import lengths_to_offsets
from basketcast.llm.batches import Batches, Columns, collect_arrays, map_batches
from basketcast.llm.gnat import (
    HIGHEST,
    LOWEST,
    QueryBlock,
    VectorSpace,
    Split,
    GnatIndex,
)
from basketcast.llm.scratch import scratch_tables
from basketcast.operators.running import top_n_per_group
from basketcast.sources.workspace import materialize

LABEL_BUCKETS = 256
ANCHORS_PER_BLOCK = 2048
MATCH_SCHEMA = "row long, window int, match_id long, score long"


@dataclass(frozen=True)
class MiningConfig:
    """The number of positives per anchor and negatives per positive, and the negative score window.

    A negative scores between ``low_percent`` and ``high_percent`` of its positive's score: high
    enough to be hard, but not so high that it is likely a mislabelled positive. Each component
    ``x`` is quantized to ``floor(scale * x)``. ``shard_bytes`` sets the size of the vectors held
    per task and does not affect the results.
    """

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = 256
    shard_bytes: int = 64 * 2**20

    def __post_init__(self):
        if min(self.positives, self.negatives, self.scale, self.shard_bytes) < 1:
            raise ValueError("counts, scale and shard size must be positive")
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError("the window must lie within 0 to 100 percent")


def mine_hard_negatives(
    df: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine contrastive training triplets from rows with ``vec_id``, ``embedding`` and ``label``.

    A row's score is its quantized inner product with the anchor. An anchor's positives are the
    top-scoring rows with the same label and a different id. Each positive is paired with the
    top-scoring rows in its score window that have a different label. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and ``negative_score``.
    A positive that scores below 0 has an empty window.

    - Ties are broken by the smaller id. Duplicate rows count separately, as anchors and as matches.
    - Rows are dropped if their id, label, vector or any component is null, if a component is not
      finite, or if the vector's norm is so large that scores might overflow 62 bits.
    - Shorter vectors, including empty ones, are zero-padded.
    - Other columns are ignored, and an empty input produces no triplets.
    """
    with scratch_tables(df.sparkSession) as store:
        points = store(_prepare_valid_rows(df, is_anchor, config.scale))
        search = _NeighborSearch(points, config)
        anchors = points.filter("is_anchor")
        positives = store(search.positives(anchors))
        negatives = search.negatives(anchors.join(positives, "row"))
        positive = col("positives")[col("window")]
        triplets = negatives.join(
            anchors.select("row", "vec_id").join(positives, "row"), "row"
        )
        return materialize(
            triplets.select(
                col("vec_id").alias("anchor_id"),
                positive["match_id"].alias("positive_id"),
                "rank",
                col("match_id").alias("negative_id"),
                positive["score"].alias("positive_score"),
                col("score").alias("negative_score"),
            )
        )


class _NeighborSearch:
    """Searches for positives and negatives in a materialized table of valid rows."""

    def __init__(self, points: DataFrame, config: MiningConfig):
        self.points, self.mining = points, config
        self.label_bucket = pmod(F.hash("label"), lit(LABEL_BUCKETS))
        agg_exprs = count("*"), F.max(size("embedding")), F.max("length")
        buckets, sizes, widths, norms = collect_arrays(
            points.groupBy(self.label_bucket).agg(*agg_exprs)
        )
        self.label_sizes = np.bincount(buckets, sizes, LABEL_BUCKETS)
        self.space = VectorSpace(
            int(widths.max(initial=1)), float(norms.max(initial=1))
        )

    def positives(self, anchors: DataFrame) -> DataFrame:
        """Return each anchor's ``row`` and ``positives``, searching only its label bucket's shards."""
        cell_column = {"cell": self.label_bucket}
        queries = anchors.withColumns(
            cell_column | {"low": lit([LOWEST]), "high": lit([HIGHEST])}
        )
        candidates = self.points.withColumns(cell_column)
        k = self.mining.positives
        matches = self._best(candidates, queries, self.label_sizes, k, same_label=True)
        sorted_matches = sort_array(collect_list(struct("rank", "match_id", "score")))
        return matches.groupBy("row").agg(sorted_matches.alias("positives"))

    def negatives(self, anchors: DataFrame) -> DataFrame:
        """Return the negatives in each positive's score window, as ``MATCH_SCHEMA`` plus ``rank``."""
        space, config = self.space, self.mining
        root, sizes = self._root()

        def scale_scores(percent: int, round_fn) -> Column:
            decimal_scores = col("positives.score").cast("array<decimal(19,0)>")
            return transform(
                decimal_scores,
                lambda score: round_fn(score * percent / 100).cast("long"),
            )

        @arrow_udf("int")
        def assign_subtree(embeddings: pa.Array) -> pa.Array:
            distances = space.between_rows(
                _quantize_embeddings(embeddings, space, config), root.points
            )
            return pa.array(distances.argmin(axis=1), pa.int32())

        def route_queries(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                block = _build_query_block(batch, space, config, 1)
                query_idx = np.arange(len(batch))
                point_distances = block.distances(query_idx, root.points)
                for subtree in np.flatnonzero(sizes):
                    active_idx = block.reach(
                        query_idx, *root.bounds(point_distances, subtree)
                    )
                    yield *batch.take(active_idx).columns, np.full(
                        len(active_idx), subtree
                    )

        queries = anchors.select(
            *self.points.columns,
            scale_scores(config.low_percent, ceil).alias("low"),
            scale_scores(config.high_percent, floor).alias("high"),
        )
        routed = map_batches(
            queries, route_queries, f"{queries.schema.toNullable().toDDL()}, cell int"
        )
        candidates = self.points.withColumn("cell", assign_subtree("embedding"))
        return self._best(candidates, routed, sizes, config.negatives, same_label=False)

    def _root(self) -> tuple[Split, np.ndarray]:
        """Pick root split points from a small sample; compute ranges and subtree sizes on all rows."""
        space, config = self.space, self.mining
        shuffled = self.points.orderBy(xxhash64("vec_id")).select("embedding")
        sample = shuffled.limit(gnat.CANDIDATES_PER_POINT * gnat.DEGREE).toArrow()[
            "embedding"
        ]
        candidates = _quantize_embeddings(
            sample if len(sample) else pa.array([[0.0]]), space, config
        )
        points = gnat.farthest_first_traversal(space, candidates, gnat.DEGREE)
        degree = len(points)

        def compute_split_stats(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                split, subtrees = Split.of(
                    space, points, _quantize_embeddings(batch[0], space, config)
                )
                sizes = np.bincount(subtrees, minlength=degree).repeat(degree)
                yield np.arange(degree**2), split.low.ravel(), split.high.ravel(), sizes

        schema = "place int, low double, high double, size long"
        partial_stats = map_batches(
            self.points.select("embedding"), compute_split_stats, schema
        )
        merged = partial_stats.groupBy("place").agg(
            F.min("low"), F.max("high"), F.sum("size")
        )
        flat_idx, *stats = collect_arrays(merged)
        low, high, sizes = (
            np.resize(stat[flat_idx.argsort()], (degree, degree)) for stat in stats
        )
        return Split(points, low, high), sizes[:, 0]

    def _best(
        self,
        candidates: DataFrame,
        queries: DataFrame,
        cell_sizes: np.ndarray,
        k: int,
        same_label: bool,
    ) -> DataFrame:
        """Return the top ``k`` matches for each window, among the candidates in the query's ``cell``.

        ``cell_sizes`` holds each cell's row count. A query is replicated to every shard of its cell.
        """
        space, config = self.space, self.mining
        rows_per_shard = math.ceil(config.shard_bytes / (8 * space.width))
        shard_offsets = lengths_to_offsets(
            np.ceil(cell_sizes / rows_per_shard).astype(int)
        ).tolist()
        start, end = (lit(np.array(shard_offsets))[col("cell") + i] for i in (0, 1))
        data_cols = "vec_id", "label", "embedding"
        candidate_shard = start + pmod(xxhash64("row"), end - start)
        query_shards = explode(sequence(start, end - 1))
        combined = candidates.select(
            *data_cols, candidate_shard.alias("shard")
        ).unionByName(
            queries.select(
                *data_cols, query_shards.alias("shard"), "row", "low", "high"
            ),
            allowMissingColumns=True,
        )
        shards = combined.repartitionById(
            max(shard_offsets[-1], 1), col("shard").cast("int")
        )

        def search_partition(batches: Batches) -> Iterator[Columns]:
            return _search_shard(batches, space, config, k, same_label)

        matches = map_batches(
            shards.sortWithinPartitions(isnotnull("row")),
            search_partition,
            MATCH_SCHEMA,
        )
        return top_n_per_group(
            matches, ("row", "window"), [desc("score"), "match_id"], k, "rank"
        )


def _search_shard(
    batches: Batches, space: VectorSpace, config: MiningConfig, k: int, same_label: bool
) -> Iterator[Columns]:
    """Index the shard's candidate rows, which must come first, then run the queries that follow."""
    buffered, tree = [], None
    for batch in batches:
        buffered += [batch[: batch["row"].null_count]] if tree is None else []
        for start in range(batch["row"].null_count, len(batch), ANCHORS_PER_BLOCK):
            if tree is None:
                candidates = pa.Table.from_batches(buffered).sort_by("vec_id")
                tree = GnatIndex(
                    space, _quantize_embeddings(candidates["embedding"], space, config)
                )
                ids, distinct_labels = (
                    candidates["vec_id"].to_numpy(),
                    candidates["label"].unique(),
                )
                labels = pc.index_in(candidates["label"], distinct_labels).to_numpy()

            anchors = batch[start : start + ANCHORS_PER_BLOCK]
            anchor_ids = anchors["vec_id"].to_numpy()
            anchor_labels = (
                pc.index_in(anchors["label"], distinct_labels).fill_null(-1).to_numpy()
            )

            def is_eligible(query_idx: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
                labels_match = anchor_labels[query_idx] == labels[row_idx]
                return (
                    labels_match & (anchor_ids[query_idx] != ids[row_idx])
                    if same_label
                    else ~labels_match
                )

            block = _build_query_block(anchors, space, config, k)
            tree.search(block, is_eligible)
            query_idx, window_idx, row_idx, scores = block.results()
            yield anchors["row"].take(query_idx), window_idx, ids[row_idx], scores


def _prepare_valid_rows(df: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Drop invalid rows, and add a unique ``row`` id and ``length``, a bound on the quantized norm."""
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    norm_bound = scale * sqrt(squared_norm) + sqrt(size("embedding"))
    projected = df.select(
        col("vec_id").cast("long"),
        "label",
        "embedding",
        is_anchor.alias("is_anchor"),
        norm_bound.alias("length"),
        monotonically_increasing_id().alias("row"),
    )
    # Spark orders NaN above every number, so this also drops vectors with non-finite components.
    norm_in_range = col("length") < math.sqrt(HIGHEST)
    return projected.filter(isnotnull("vec_id") & isnotnull("label") & norm_in_range)


def _build_query_block(
    anchors: pa.RecordBatch, space: VectorSpace, config: MiningConfig, k: int
) -> QueryBlock:
    """Build a query block, padding with empty windows so that all queries have the same number."""
    num_windows = pc.max(pc.list_value_length(anchors["low"])).as_py()
    low = _to_padded_matrix(anchors["low"], num_windows, HIGHEST)
    high = _to_padded_matrix(anchors["high"], num_windows, LOWEST)
    return QueryBlock(
        space, _quantize_embeddings(anchors["embedding"], space, config), low, high, k
    )


def _quantize_embeddings(
    embeddings: pa.Array, space: VectorSpace, config: MiningConfig
) -> np.ndarray:
    scaled = config.scale * _to_padded_matrix(embeddings, space.width, 0.0)
    return np.floor(scaled, out=scaled).astype(space.dtype, copy=False)


def _to_padded_matrix(
    lists: pa.Array, width: int, fill_value: float | int
) -> np.ndarray:
    """Convert a list column to a matrix, padding each row to ``width`` with ``fill_value``."""
    matrix = np.full((len(lists), width), fill_value)
    has_value = np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(lists).to_numpy()
    return matrix
