"""An exact Jaccard self-join of documents on word shingles (Xiao, Wang, Lin and Yu, 2008).

With shingles ordered rarest first, two sets can only be similar if their prefixes overlap within
the smaller set's *indexing prefix* (``core`` in column names): the shorter prefix that suffices for
matching a set of the same size. Pages that share only a template have no template shingles in their
indexing prefixes, so they are never paired. Candidate pairs go through length, positional and
suffix filters, and are then verified once each.

Text is tokenized on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.
A text shorter than the shingle width forms a single shingle. A null or empty text has an empty set
and matches nothing, not even other empty texts.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_sort,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sha2,
    struct,
    when,
)

from basketcast.llm.arrays import unpack_binary
from basketcast.llm.batches import Batches, Columns, map_batches
from basketcast.llm.components import connected_components
from basketcast.llm.corpus import (
    DOC_KEY,
    doc_id_sort_key,
    join_results,
    select_keyed_docs,
)
from basketcast.llm.joins import prefilter
from basketcast.llm.scratch import Materializer, scratch_tables
from basketcast.llm.shingle_sets import build_shingle_sets
from basketcast.operators.skew import salted_join
from basketcast.sources.workspace import materialize

LEADERS_PER_NODE = 2
SUFFIX_DEPTH = 2


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Find connected components of documents linked by at least ``percent`` Jaccard similarity.

    For each input row, returns ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the
    smallest id in the component, or null if all are null), ``component_size``, and ``first``, which
    is true for exactly one row per component, one with that id. Repeated rows are treated like any
    other duplicates.

    The components match those of the full join exactly, but n near-duplicates take about n
    comparisons instead of n squared, since pairs already known to be connected are skipped.
    """
    _validate_parameters(width, percent)
    with scratch_tables(docs.sparkSession) as store:
        sets = store(build_shingle_sets(docs, width, percent))
        roots = _find_components(sets, percent, store)
        members = store(_with_root(sets.select("node", *DOC_KEY, "size"), roots))
        representative = F.min(struct(doc_id_sort_key(), "text_hash", "node"))
        components = members.groupBy("root").agg(
            F.min("doc_id").alias("component_id"),
            count("*").alias("component_size"),
            representative["node"].alias("first"),
        )
        result = salted_join(members, components, ["root"], "inner").select(
            *DOC_KEY,
            col("size").alias("n_shingles"),
            "component_id",
            "component_size",
            (col("node") == col("first")).alias("first"),
        )
        return materialize(result)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Deduplicate ``docs``, keeping each row that ``jaccard_components`` marks ``first``, unchanged."""
    duplicates = jaccard_components(docs, width, percent).filter(
        col("component_size") > 1
    )
    dedup_flags = duplicates.groupBy(*DOC_KEY).agg(
        F.max("first").alias("first"), count("*").alias("n")
    )
    joined, flags_col = join_results(docs, dedup_flags, "left")
    joined = joined.select(flags_col.alias("verdict"), struct(docs["*"]).alias("doc"))
    unique_docs = joined.filter(
        "verdict IS NULL OR (verdict.first AND verdict.n = 1)"
    ).select("doc.*")

    repeated_keys = dedup_flags.filter(col("first") & (col("n") > 1))
    if repeated_keys.isEmpty():
        return unique_docs
    joined, flags_col = join_results(docs, repeated_keys, "inner")
    deduplicated = joined.groupBy(flags_col).agg(
        any_value(struct(docs["*"])).alias("doc")
    )
    return unique_docs.union(deduplicated.select("doc.*"))


def similar_pairs(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Return every similar pair of distinct texts as ``doc_id``, ``other_id`` and ``jaccard``.

    Exact duplicates are represented by their smallest id, the ``class_id`` returned by
    ``count_similar_docs``. The output can be quadratic in the size of a near-duplicate cluster; to
    deduplicate, use ``jaccard_components``.
    """
    _validate_parameters(width, percent)
    with scratch_tables(docs.sparkSession) as store:
        sets = store(
            build_shingle_sets(store(_group_exact_duplicates(docs)), width, percent)
        )
        edges = _find_all_edges(sets, percent, store)
        for node_col, id_col in (("node", "one_id"), ("other", "two_id")):
            edges = salted_join(
                edges, sets.select("node", "doc_id").toDF(node_col, id_col), [node_col]
            )
        sorted_ids = array_sort(array("one_id", "two_id"))
        endpoints = sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id")
        return materialize(edges.select(*endpoints, "jaccard"))


def count_similar_docs(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` and ``n_links``, the number of rows similar to it.

    A class is a group of exact duplicates, identified by their smallest id, or null if all are null.
    Exact duplicates are counted without being expanded into pairs; distinct texts cost the same as
    in ``similar_pairs``. A row with no words has a count of zero, regardless of its class.
    """
    _validate_parameters(width, percent)
    digest = coalesce(sha2("text", 256), lit("")).alias("digest")
    with scratch_tables(docs.sparkSession) as store:
        distinct_texts = store(_group_exact_duplicates(docs))
        sets = store(build_shingle_sets(distinct_texts, width, percent))
        joined, set_info = join_results(
            distinct_texts, sets.select(*DOC_KEY, "node", "size"), "inner"
        )
        fields = (set_info[name].alias(name) for name in ("node", "size"))
        classes = store(joined.select(digest, "doc_id", "copies", *fields))

        edges = store(_find_all_edges(sets, percent, store).drop("jaccard"))
        weights = classes.select("node", "copies").toDF("other", "copies")
        symmetric_edges = salted_join(
            edges.union(edges.select("other", "node")), weights, ["other"]
        )
        inter_class_counts = symmetric_edges.groupBy("node").agg(
            F.sum("copies").alias("outside")
        )
        intra_class_count = when(col("size") > 0, col("copies") - 1).otherwise(0)
        class_counts = classes.join(inter_class_counts, "node", "left").select(
            "digest",
            col("doc_id").alias("class_id"),
            (intra_class_count + coalesce("outside", lit(0))).alias("n_links"),
        )
        members = select_keyed_docs(docs).select("doc_id", digest)
        return materialize(
            salted_join(members, class_counts, ["digest"], "inner").drop("digest")
        )


def hamming_lower_bound(
    left: np.ndarray, right: np.ndarray, depth: int = SUFFIX_DEPTH
) -> int:
    """Return a lower bound on the Hamming distance between two sorted sets (the suffix filter).

    Both sets are recursively partitioned around a pivot. The size difference on each side counts
    elements that cannot be shared.
    """
    if depth == 0 or len(left) == 0 or len(right) == 0:
        return abs(len(left) - len(right))
    mid = len(left) // 2
    split_idx = int(right.searchsorted(left[mid]))
    pivot_found = int(split_idx < len(right) and right[split_idx] == left[mid])
    below_pivot = hamming_lower_bound(left[:mid], right[:split_idx], depth - 1)
    return (
        below_pivot
        + 1
        - pivot_found
        + hamming_lower_bound(
            left[mid + 1 :], right[split_idx + pivot_found :], depth - 1
        )
    )


def _group_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return each distinct ``text`` with its smallest ``doc_id`` and its row count, ``copies``."""
    agg_exprs = F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    return select_keyed_docs(docs).groupBy("text").agg(*agg_exprs)


def _find_all_edges(sets: DataFrame, percent: int, store: Materializer) -> DataFrame:
    postings = _prefix_postings(sets.withColumn("root", col("node")))
    return _verify(
        store(
            _distinct_undirected_pairs(_candidate_pairs(postings, postings, percent))
        ),
        sets,
        percent,
    )


def _find_components(sets: DataFrame, percent: int, store: Materializer) -> DataFrame:
    """Return the ``root`` of each ``node`` that is not the smallest in its component.

    For each prefix shingle, one leader set is compared with the others, which connects most
    duplicates in linear time. This repeats while it substantially reduces the remaining candidates.
    A final exhaustive pass then compares the candidate pairs that are still in different components.
    """
    postings = probes = _prefix_postings(sets.withColumn("root", col("node")))
    checked_pairs = edges = sets.select("node", col("node").alias("other")).limit(0)
    prev_remaining, exhaustive = math.inf, False
    while True:
        if exhaustive:
            pairs = _candidate_pairs(postings, probes, percent)
        else:
            pairs = _top_candidates_per_node(
                _candidate_pairs(postings, _select_leaders(probes), percent)
            )
        pairs = store(
            _distinct_undirected_pairs(pairs).join(
                checked_pairs, ["node", "other"], "left_anti"
            )
        )
        checked_pairs = checked_pairs.union(pairs)
        edges = edges.union(store(_verify(pairs, sets, percent).drop("jaccard")))
        roots = connected_components(edges, store)
        if exhaustive:
            return roots

        postings = store(
            _multi_component_postings(
                _prefix_postings(_with_root(sets.drop("shared"), roots)), percent
            )
        )
        probes = postings.filter(col("root") != col("largest"))
        candidate_count = when(_in_indexing_prefix(percent), col("postings")).otherwise(
            col("cores")
        )
        num_postings, remaining = postings.agg(
            count("*"), F.sum(when(col("root") != col("largest"), candidate_count))
        ).first()
        if not remaining:
            return roots
        exhaustive = remaining <= 4 * num_postings or remaining > 0.9 * prev_remaining
        prev_remaining = remaining


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _prefix_postings(sets: DataFrame) -> DataFrame:
    """Explode prefixes into one row per ``shingle``; ``rest`` counts the shingles from it onward."""
    prefixes = sets.select("node", "root", "size", "n_shared", posexplode("prefix"))
    suffix_length = (col("n_shared") - col("pos")).alias("rest")
    return prefixes.select(
        col("col").alias("shingle"), "node", "root", "size", suffix_length
    )


def _in_indexing_prefix(percent: int) -> Column:
    return _meets_jaccard_threshold(col("rest"), 2 * col("size"), percent)


def _select_leaders(postings: DataFrame) -> DataFrame:
    """For each shingle, select the set where it occurs relatively earliest, the likeliest original."""
    relative_position = 1 - col("rest") / col("size")
    leader = F.min(struct(relative_position, "node", "root", "size", "rest")).alias(
        "leader"
    )
    return postings.groupBy("shingle").agg(leader).select("shingle", "leader.*")


def _multi_component_postings(postings: DataFrame, percent: int) -> DataFrame:
    """Keep postings of shingles that span several components, and add the ``largest`` of those."""
    shingle_stats = (
        postings.groupBy("shingle", "root")
        .agg(
            count("*").alias("count"),
            count_if(_in_indexing_prefix(percent)).alias("cores"),
        )
        .groupBy("shingle")
        .agg(
            F.max(struct("count", "root"))["root"].alias("largest"),
            F.sum("count").alias("postings"),
            F.sum("cores").alias("cores"),
            count("*").alias("groups"),
        )
        .filter((col("groups") > 1) & (col("cores") > 0))
    )
    return salted_join(postings, shingle_stats.drop("groups"), ["shingle"], "inner")


def meetings(postings: DataFrame, probes: DataFrame, percent: int) -> DataFrame:
    """Join postings to probes on ``shingle`` where it is in the indexing prefix of either side."""
    is_indexed = _in_indexing_prefix(percent)
    probe = struct("node", "root", "size", "rest").alias("probe")
    join_flag = explode(when(is_indexed, lit([True, False])).otherwise(lit([True])))
    probes = probes.select("shingle", join_flag.alias("core"), probe)
    return salted_join(
        postings.withColumn("core", is_indexed), probes, ["shingle", "core"], "inner"
    )


def _candidate_pairs(postings: DataFrame, probes: DataFrame, percent: int) -> DataFrame:
    """Return cross-component pairs that share a shingle and pass the length and positional filters."""
    size, probe = col("size"), col("probe")
    length_filter = 100 * least(size, probe["size"]) >= percent * greatest(
        size, probe["size"]
    )
    positional_filter = _meets_jaccard_threshold(
        least("rest", probe["rest"]), size + probe["size"], percent
    )
    candidates = meetings(postings, probes, percent)
    candidates = candidates.filter(
        (col("root") != probe["root"]) & length_filter & positional_filter
    )
    return candidates.select("node", probe["node"].alias("other"))


def _top_candidates_per_node(pairs: DataFrame) -> DataFrame:
    """Keep the ``LEADERS_PER_NODE`` most frequent candidates for each node."""
    window = Window.partitionBy("node").orderBy(desc("count"), "other")
    ranked = (
        pairs.groupBy("node", "other")
        .count()
        .withColumn("n", row_number().over(window))
    )
    return ranked.filter(col("n") <= LEADERS_PER_NODE)


def _distinct_undirected_pairs(pairs: DataFrame) -> DataFrame:
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return pairs.select(*endpoints).distinct()


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with their exact ``jaccard`` similarity."""
    pairs_with_sets = pairs
    for key in ("node", "other"):
        side = sets.select("node", "size", "shared").toDF(
            key, f"{key}_size", f"{key}_set"
        )
        pairs_with_sets = salted_join(
            pairs_with_sets, prefilter(side, pairs, [key]), [key], "inner", census=pairs
        )

    def verify_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            left_sets, right_sets = (
                _unpack_rank_arrays(batch[name]) for name in ("node_set", "other_set")
            )
            total_sizes = batch["node_size"].to_numpy() + batch["other_size"].to_numpy()
            overlaps = np.zeros(len(batch), np.int64)
            for i, (left, right, total_size) in enumerate(
                zip(left_sets, right_sets, total_sizes.tolist())
            ):
                max_overlap = (
                    len(left) + len(right) - hamming_lower_bound(left, right)
                ) // 2
                if _meets_jaccard_threshold(max_overlap, total_size, percent):
                    overlaps[i] = (
                        right.take(right.searchsorted(left), mode="clip") == left
                    ).sum()
            match_idx = np.flatnonzero(
                _meets_jaccard_threshold(overlaps, total_sizes, percent)
            )
            jaccard = overlaps / (total_sizes - overlaps)
            yield batch["node"].take(match_idx), batch["other"].take(
                match_idx
            ), jaccard[match_idx]

    return map_batches(
        pairs_with_sets, verify_batches, "node long, other long, jaccard double"
    )


def _unpack_rank_arrays(column) -> list[np.ndarray]:
    ranks, offsets = unpack_binary(column, np.int64)
    return np.split(ranks, offsets[1:-1])


def _meets_jaccard_threshold(
    overlap, total_size, percent: int
) -> Column | np.ndarray | bool:
    return 100 * overlap >= percent * (total_size - overlap)


def _validate_parameters(width: int, percent: int) -> None:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need at least one word, and percent must be from 1 to 100"
        )
