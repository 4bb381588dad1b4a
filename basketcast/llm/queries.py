"""Jobs that run each operator on the tables in a data directory and return row-level results.

Jobs that can be expressed in SQL are followed by a DuckDB reference query, which omits the columns
produced by a learned model.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size, sort_array

from basketcast.llm.context_mixing import fit_mixing_model, score_texts
from basketcast.llm.corpus import (
    in_fold,
    read_table,
    read_texts,
    count_span_words,
    extract_words,
)
from basketcast.llm.decontamination import find_contamination
from basketcast.llm.hard_negatives import mine_hard_negatives
from basketcast.llm.jaccard_join import jaccard_components
from basketcast.llm.language import fit_language_references, identify_language
from basketcast.llm.line_dedup import deduplicate_lines
from basketcast.llm.packing import pack_documents
from basketcast.llm.page_differencing import extract_main_text
from basketcast.llm.quality import apply_quality_rules, fit_quality_rules
from basketcast.llm.resampling import (
    draw,
    fit_importance_model,
    with_importance_weights,
)
from basketcast.llm.scratch import scratch_tables
from basketcast.llm.substring_dedup import deduplicate_substrings
from basketcast.llm.token_counts import count_tokens
from basketcast.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from basketcast.llm.unigrams import unigram_scores

TOKENIZER_FILE = "word_bpe_49k.json"
COUNTING_TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.7
ANCHOR_ID_MODULUS = 50

# Each model's held-out test fold, excluded from training, as arguments to ``in_fold``.
TOXICITY_TEST_FOLD = (3, 1)
LANGUAGE_TEST_FOLD = (4, 2)
SCORING_TEST_FOLD = (7, 2)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram from a benchmark item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination = find_contamination(read_texts(spark, data_dir), benchmark)
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        count_span_words("spans").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
sizes AS (SELECT DISTINCT least(len(words), 10) AS n FROM texts WHERE is_item AND len(words) > 0),
windows AS (
    SELECT is_item, id, n, unnest(range(1, len(words) - n + 2)) AS start, unnest(
        [array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM texts JOIN sizes ON NOT is_item OR n = least(len(words), 10)),
hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.n)) AS place
    FROM windows d JOIN windows i USING (phrase) WHERE i.is_item AND NOT d.is_item),
found AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id) WHERE NOT is_item
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return packing_layout(read_texts(spark, data_dir))


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and replace each piece's token ids with their checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    checksum = crc32("ids").alias("ids_crc32")
    pieces = pack_documents(
        docs, _resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and count toxic passages, training on 2/3 of the labels."""
    return score_toxicity(
        read_texts(spark, data_dir), toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        in_fold(*TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents outside the test fold."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return fit_toxicity_model(docs, labels.filter(~in_fold(*TOXICITY_TEST_FOLD)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, using references fitted on 3/4 of the documents."""
    docs = read_texts(spark, data_dir).withColumn(
        "held_out", in_fold(*LANGUAGE_TEST_FOLD)
    )
    references = fit_language_references(docs.filter(~col("held_out")))
    predictions = identify_language(docs, references)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, filter result and the learned rule it fails, if any."""
    docs = read_texts(spark, data_dir)
    rules = fit_quality_rules(docs, read_table(spark, data_dir, "labels"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_quality_rules(docs, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rule"
    )


QUALITY_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS phrase
    FROM texts),
repeats AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM repeats) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with context-mixing and unigram models trained on 6/7 of the corpus."""
    held_out = in_fold(*SCORING_TEST_FOLD).alias("held_out")
    docs = read_texts(spark, data_dir).select("doc_id", held_out, "text")
    train_docs = docs.filter(~col("held_out"))
    # Inside this block, the shuffle files of the texts are deleted as soon as scoring finishes.
    with scratch_tables(spark):
        scored = unigram_scores(
            score_texts(docs, fit_mixing_model(train_docs)), train_docs
        )
    count_columns = ["n_tokens", "n_known", "train_tokens"]
    return scored.select(
        "doc_id", "held_out", *count_columns, "base_score", "score", "bits_per_byte"
    )


LANGUAGE_MODEL_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out,
      unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' end')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT n FROM totals) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT n + v + 1 FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicate lines: those at least 80% similar to an earlier line in the corpus."""
    return deduplicate_lines(read_texts(spark, data_dir).select("doc_id", "text"))


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 50-word spans and return the removed word count and a digest of the rest."""
    digest = sha2(array_join(extract_words(col("text")), " "), 256)
    return deduplicate_substrings(read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        count_span_words("spans").alias("n_removed"),
        digest.alias("kept_sha256"),
    )


DEDUPLICATED_SUBSTRINGS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS start,
        unnest([array_to_string(words[i:i + 49], ' ') FOR i IN range(1, len(words) - 48)]) AS phrase
    FROM texts),
repeats AS (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
removed AS (SELECT doc_id, unnest(range(start, start + 50)) AS place FROM repeats),
placed AS (
    SELECT doc_id, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word FROM texts),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page.

    Also counts the lines removed for being shared with neighbouring pages or based on markup.
    """
    texts = extract_main_text(read_texts(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_shared", "n_marked")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 75% Jaccard similarity of 5-word shingles."""
    components = jaccard_components(read_texts(spark, data_dir))
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 4], ' ')
        FOR i IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0]) AS members
    FROM texts),
postings AS (SELECT doc_id, len(members) AS n, unnest(members) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))),
reach AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.other)
SELECT doc_id, len(members) AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM sets JOIN reach USING (doc_id) GROUP BY ALL
"""


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by similarity to the benchmark and rank it in a 5% weighted sample."""
    docs = read_texts(spark, data_dir)
    model = fit_importance_model(docs, read_table(spark, data_dir, "benchmark"))
    ranked = draw(with_importance_weights(docs, model))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


RESAMPLED_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT is_target, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_target, doc_id, text FROM documents
          UNION ALL SELECT true, NULL, text FROM benchmark)),
grams AS (
    SELECT is_target, doc_id, unnest(
        [array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS gram
    FROM texts, range(1, 4) sizes (n)),
features AS MATERIALIZED (SELECT is_target, doc_id, crc32(gram) % 10000 AS bucket FROM grams),
counts AS (
    SELECT bucket, count(*) FILTER (is_target)::DOUBLE AS t, count(*)::DOUBLE - t AS s
    FROM features GROUP BY bucket),
gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000)
                                   / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts),
weights AS (
    SELECT doc_id, count(*) AS n, sum(gain)::BIGINT AS total
    FROM features JOIN gains USING (bucket) WHERE NOT is_target GROUP BY doc_id),
scores AS (
    SELECT doc_id, len(words) >= 20 AS eligible, coalesce(n, 0) AS n_features,
        coalesce(total, 0) AS weight, weight + floor(-1000 * ln(-ln(
            (('0x' || sha256('42:' || doc_id)[1:8])::BIGINT + 0.5::DOUBLE) / 4294967296)))::BIGINT
            AS score
    FROM texts LEFT JOIN weights USING (doc_id) WHERE NOT is_target)
SELECT doc_id, n_features, weight, score, CASE
    WHEN eligible AND row_number() OVER best <= 5 * count(*) OVER (PARTITION BY eligible) // 100
    THEN row_number() OVER best END AS rank
FROM scores WINDOW best AS (PARTITION BY eligible ORDER BY score DESC, doc_id)
"""


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 positives, each with 3 hard negatives, for every 50th embedding."""
    return mine_training_triples(read_table(spark, data_dir, "embeddings"))


def mine_training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine triples from all rows, using the rows whose id is a multiple of 50 as anchors."""
    return mine_hard_negatives(embeddings, col("vec_id") % ANCHOR_ID_MODULUS == 0)


HARD_NEGATIVES_SQL = """
WITH points AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS alike,
        list_dot_product(a.v, b.v)::BIGINT AS score
    FROM points a JOIN points b ON a.vec_id <> b.vec_id WHERE a.vec_id % 50 = 0),
positives AS (
    FROM scores WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT anchor_id, p.vec_id AS positive_id, row_number() OVER (
        PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INT AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.alike AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
QUALIFY rank <= 3
"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's bytes and byte-level BPE tokens, and whether it has more than 512."""
    counts = count_tokens(
        read_texts(spark, data_dir), _resolve_tokenizer_path(COUNTING_TOKENIZER_FILE)
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
