"""Near-duplicate line removal using an exact set-similarity join.

Each line is represented by its token set: words split on ASCII whitespace, with A-Z lowercased.
Lines with identical sets are first deduplicated to the earliest occurrence. The rest are joined on
prefixes of their rarest tokens, pruned by length, positional and bitmap filters, and verified
against their actual tokens (Xiao, Wang, Lin and Yu, 2008).

A single earlier match is enough to remove a line, so each line is first verified against its best
candidate only. The few lines left unresolved are then checked against all their candidates. Both
searches terminate early, so a line with thousands of variants never generates all pairs.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline_outer,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
)

from basketcast.llm.batches import Batches, Columns, map_batches
from basketcast.llm.corpus import (
    DOC_KEY,
    WORD_PATTERN,
    bind_once,
    doc_id_sort_key,
    join_results,
    select_keyed_docs,
    text_column,
    extract_words,
)
from basketcast.llm.joins import prefilter
from basketcast.llm.line_postings import (
    POSTING,
    SET,
    build_postings,
    find_initial_candidates,
    is_near_duplicate,
    passes_filters,
)
from basketcast.llm.line_signatures import compute_line_signatures
from basketcast.llm.scratch import Materializer, scratch_tables
from basketcast.operators.skew import SHARD, salted_join, salt_hot_keys
from basketcast.sources.workspace import materialize

LINE_POSITION_COLUMNS = ("doc_order", "text_hash", "line")


def deduplicate_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Remove each line whose Jaccard similarity to an earlier line is at least ``percent``.

    Lines are split on line feeds and ordered by ``doc_id``, then by position in the text. Matching
    is against the original input, so a removed line can still cause later lines to be removed.
    Returns all rows with the updated ``text``, ``n_lines`` (non-blank lines) and ``n_removed``.

    Blank lines are always kept, and null text stays null. Different texts with the same id are
    ordered by hash. Duplicate rows are treated as one document, but all are returned.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    joined, result = join_results(
        docs, _find_retained_lines(select_keyed_docs(docs), percent), "left"
    )

    def rewrite_text(lines: Column) -> Column:
        indices = sequence(lit(0), size(lines) - 1)
        blank_indices = F.filter(indices, lambda i: ~lines[i].rlike(WORD_PATTERN))
        retained_indices = coalesce(result["kept"], array())

        def build_output(blank_indices: Column) -> Column:
            output_lines = transform(
                sort_array(concat(retained_indices, blank_indices)), lambda i: lines[i]
            )
            n_lines = coalesce(
                array_size(lines) - array_size(blank_indices), lit(0)
            ).cast("long")
            return struct(
                array_join(output_lines, "\n").alias("text"),
                n_lines.alias("n_lines"),
                (n_lines - size(retained_indices)).alias("n_removed"),
            )

        return bind_once(blank_indices, build_output)

    rewritten = bind_once(split(text_column(), "\n"), rewrite_text).alias("new")
    doc = col("doc")
    for name in ("text", "n_lines", "n_removed"):
        doc = doc.withField(name, col("new")[name])
    with_rewritten = joined.select(struct(docs["*"]).alias("doc"), rewritten)
    return with_rewritten.select(doc.alias("doc")).select("doc.*")


def _find_retained_lines(docs: DataFrame, percent: int) -> DataFrame:
    """Return the indices of retained non-blank lines as ``kept``, for each document that has any."""
    with scratch_tables(docs.sparkSession) as store:
        signatures = compute_line_signatures(docs, percent).withColumn(
            "doc_order", doc_id_sort_key()
        )
        first_occurrence = F.min(
            struct(*LINE_POSITION_COLUMNS, "doc_id", "prefix")
        ).alias("first")
        lines = store(
            signatures.groupBy(*SET).agg(first_occurrence).select(*SET, "first.*")
        )

        candidates = store(find_initial_candidates(lines, percent))
        candidates_by_line = candidates.filter(col("other").isNotNull()).groupBy(
            "set_id"
        )
        best_pairs = store(
            candidates_by_line.agg(min_by("other", "distance").alias("other"))
        )
        texts = _fetch_line_texts(_explode_set_ids(best_pairs), lines, docs, store)
        duplicates = store(_verify_pairs(best_pairs, texts, percent))
        if (
            unresolved := store(candidates.join(duplicates, "set_id", "left_anti"))
        ).count():
            duplicates = duplicates.union(
                _resolve_ambiguous_lines(unresolved, lines, docs, percent, store)
            )

        retained = lines.join(duplicates, "set_id", "left_anti")
        return materialize(
            retained.groupBy(*DOC_KEY).agg(collect_list("line").alias("kept"))
        )


def _resolve_ambiguous_lines(
    unresolved: DataFrame,
    lines: DataFrame,
    docs: DataFrame,
    percent: int,
    store: Materializer,
) -> DataFrame:
    """Return the ``set_id`` of unresolved lines that match any candidate, initial or not."""
    pairs = store(unresolved.select("set_id", "other").dropna().distinct())
    probes = unresolved.filter("more").select(*POSTING)
    if not probes.count():
        return _verify_pairs(
            pairs,
            _fetch_line_texts(_explode_set_ids(pairs), lines, docs, store),
            percent,
        )

    probe, candidate = col("mine"), col("theirs")
    is_candidate = passes_filters(probe, candidate, percent)
    postings = store(prefilter(build_postings(lines, percent), probes, ["key"]))
    postings, replicated_probes = salt_hot_keys(
        _postings_as_struct(postings, "theirs"),
        _postings_as_struct(probes, "mine"),
        ["key"],
    )
    candidates = store(
        _semi_join_postings(postings, replicated_probes, is_candidate).select(
            "theirs.*"
        )
    )

    required_ids = (
        _explode_set_ids(pairs)
        .union(probes.select("set_id"))
        .union(candidates.select("set_id"))
    )
    texts = _fetch_line_texts(required_ids, lines, docs, store)
    lowercased = translate(col("line").cast("string"), ascii_uppercase, ascii_lowercase)
    token_sets = texts.select(
        "set_id", "place", array_distinct(extract_words(lowercased)).alias("tokens")
    )
    candidates, replicated_probes = salt_hot_keys(
        _postings_as_struct(candidates.join(token_sets, "set_id"), "theirs"),
        _postings_as_struct(probes.distinct().join(token_sets, "set_id"), "mine"),
        ["key"],
        census=candidates,
    )
    total_size = size(probe["tokens"]).cast("long") + size(candidate["tokens"])
    symmetric_diff_size = total_size - 2 * size(
        array_intersect(probe["tokens"], candidate["tokens"])
    )
    is_match = (
        is_candidate
        & (candidate["place"] < probe["place"])
        & is_near_duplicate(symmetric_diff_size, total_size, percent)
    )
    duplicates = _semi_join_postings(replicated_probes, candidates, is_match).select(
        "mine.set_id"
    )
    return duplicates.union(_verify_pairs(pairs, texts, percent))


def _postings_as_struct(postings: DataFrame, alias: str) -> DataFrame:
    return postings.select("key", struct("*").alias(alias))


def _semi_join_postings(
    left: DataFrame, right: DataFrame, condition: Column
) -> DataFrame:
    """Left semi join on key, shard and ``condition``, stopping at each row's first match."""
    right = right.withColumnsRenamed({"key": "other_key", SHARD: "other_shard"})
    keys_match = (col("key") == col("other_key")) & (col(SHARD) == col("other_shard"))
    return left.join(right, keys_match & condition, "left_semi")


def _explode_set_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("set_id", "other")).alias("set_id"))


def _verify_pairs(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Return the ``set_id`` of each pair whose ``other`` line is an earlier near-duplicate."""
    probe_texts = texts.toDF("set_id", "my_place", "mine")
    candidate_texts = texts.toDF("other", "place", "theirs")
    joined = salted_join(pairs, probe_texts, ["set_id"], "inner")
    joined = salted_join(joined, candidate_texts, ["other"], "inner", census=pairs)
    earlier_pairs = joined.filter(col("place") < col("my_place"))

    def verify_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            text_pairs = zip(batch["mine"].to_pylist(), batch["theirs"].to_pylist())
            token_sets = (
                (set(a.lower().split()), set(b.lower().split())) for a, b in text_pairs
            )
            is_match = [
                is_near_duplicate(len(a ^ b), len(a) + len(b), percent)
                for a, b in token_sets
            ]
            yield [batch["set_id"].filter(is_match)]

    return map_batches(
        earlier_pairs.select("set_id", "mine", "theirs"), verify_batches, "set_id long"
    )


def _fetch_line_texts(
    set_ids: DataFrame, lines: DataFrame, docs: DataFrame, store: Materializer
) -> DataFrame:
    """Look up the position (``place``) and raw bytes (``line``) for each requested ``set_id``."""
    requested = prefilter(lines, set_ids, ["set_id"]).join(
        set_ids.distinct(), "set_id", "left_semi"
    )
    requested = store(requested.select("set_id", "doc_id", *LINE_POSITION_COLUMNS))
    line_ref = struct("set_id", struct(*LINE_POSITION_COLUMNS).alias("place"))
    refs_per_doc = requested.groupBy(*DOC_KEY).agg(
        collect_list(line_ref).alias("wanted")
    )
    joined, result = join_results(
        prefilter(docs, requested, DOC_KEY), refs_per_doc, "inner"
    )

    def extract_lines(doc_lines: Column) -> Column:
        return transform(
            result["wanted"],
            lambda ref: ref.withField("line", doc_lines[ref.place.line].cast("binary")),
        )

    return store(
        joined.select(
            inline_outer(bind_once(split("text", "\n"), extract_lines))
        ).distinct()
    )
