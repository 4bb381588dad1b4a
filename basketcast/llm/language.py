"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases that occur in a language's reference text,
using a suffix automaton that takes one transition per byte. The phrase count times the bits needed
to encode a pointer into the reference estimates the cross-entropy. The language with the lowest
cross-entropy is predicted.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    shiftright,
    size,
    xxhash64,
)

from basketcast.llm.arrays import parent_indices
from basketcast.llm.batches import Columns, with_computed_columns
from basketcast.llm.corpus import text_column
from basketcast.sources.workspace import materialize

UNDETERMINED = "und"
LETTER = r"\p{L}"
LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

EXCERPT_CHARS = 128

# Texts are split into lanes of this many bytes so that thousands can be parsed in one vectorized
# pass. Counts are then corrected at lane boundaries, so this value only affects performance.
LANE_BYTES = 512
BATCH_BYTES = 4 * 2**20
# A phrase is encoded as its position in the reference (or a literal byte) plus its length.
LITERALS, LENGTH_BITS = 256, 4

Automaton = tuple[bytes, np.ndarray]


def fit_language_references(
    docs: DataFrame, excerpts: int = 1000, total_excerpts: int | None = None
) -> dict[str, bytes]:
    """Build a reference text per ``lang`` from at most ``excerpts`` excerpts of up to 128 characters.

    Excerpts are sampled from as many distinct texts as possible. Sampling is by text hash, so
    duplicates count once. Rows with a null ``lang`` or no letters are ignored.

    Model size grows with the number of languages. Set ``total_excerpts`` to cap it: the longest
    references are then truncated evenly until the total number of excerpts is within the limit.
    """
    texts = docs.select(col("lang").cast("string"), text_column().alias("text"))
    texts = texts.filter(col("lang").isNotNull() & col("text").rlike(LETTER))
    texts = texts.withColumn("draw", xxhash64("text"))
    slot = pmod("draw", lit(excerpts)).alias("slot")
    sampled_hashes = texts.groupBy("lang", slot).agg(F.min("draw").alias("draw"))
    sampled_hashes = materialize(
        _limit_per_language(sampled_hashes, excerpts, total_excerpts, "draw").select(
            "lang", "draw"
        )
    )

    sampled_texts = texts.join(
        broadcast(sampled_hashes), ["lang", "draw"], "left_semi"
    ).distinct()
    excerpt_array = regexp_extract_all("text", lit(f"(?s).{{1,{EXCERPT_CHARS}}}"), 0)
    candidates = sampled_texts.withColumn("cut", excerpt_array).withColumn(
        "parts", size("cut")
    )
    excerpt_rank = pmod(shiftright("draw", 1) + col("pos"), "parts").alias("turn")
    candidates = candidates.select("lang", "draw", "parts", posexplode("cut"))
    candidates = candidates.select("lang", "draw", excerpt_rank, "col")
    selected = _limit_per_language(candidates, excerpts, total_excerpts, "turn", "draw")

    table, references = selected.toArrow(), {}
    for lang, excerpt in zip(table["lang"].to_pylist(), normalize_texts(table["col"])):
        references.setdefault(lang, []).append(excerpt)
    return {lang: b"\n".join(references[lang]) for lang in sorted(references)}


def identify_language(docs: DataFrame, references: Mapping[str, bytes]) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to each row, based only on its text.

    ``score`` is the normalized probability (0 to 1) of the predicted language, assuming that each
    additional phrase halves a language's odds. Ties are broken by language sort order. If the text
    is null or has no letters, or ``references`` is empty, the result is ``und`` with score 0 and
    null ``bits_per_byte``.
    """
    languages = sorted(references)
    automata = [build_suffix_automaton(references[lang]) for lang in languages]
    automata = docs.sparkSession.sparkContext.broadcast(automata)
    phrase_bits = np.array(
        [
            math.log2(len(references[lang]) + LITERALS) + LENGTH_BITS
            for lang in languages
        ]
    )

    def predict_batch(texts: pa.Array) -> Columns:
        if not languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
            )
        normalized = normalize_texts(texts)
        bits = count_phrases(normalized, automata.value) * phrase_bits[:, None]
        min_bits = bits.min(axis=0)
        scores = 1 / np.exp2((min_bits - bits) / phrase_bits.mean()).sum(axis=0)
        has_letter = pc.match_substring_regex(texts, LETTER).fill_null(False)
        return (
            pc.if_else(
                has_letter, pa.array(languages).take(bits.argmin(axis=0)), UNDETERMINED
            ),
            pc.if_else(has_letter, scores, 0.0),
            pc.if_else(has_letter, min_bits / [len(text) for text in normalized], None),
        )

    schema = "lang_pred string, score double, bits_per_byte double"
    return with_computed_columns(docs, predict_batch, schema, BATCH_BYTES)


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase each text, collapse runs of ASCII non-letters to one space, and pad with spaces."""
    lowercased = pc.utf8_lower(texts.fill_null("")).cast(pa.binary()).to_pylist()
    return [
        b" %b " % b" ".join(text.translate(LETTERS_ONLY).split()) for text in lowercased
    ]


def build_suffix_automaton(reference: bytes) -> Automaton:
    """Build the suffix automaton of ``reference`` (Blumer et al., 1985), with start state 0.

    Returns a byte-to-symbol translation table (0 for bytes not in the reference) and the edges as
    an array of three rows: source state, symbol and target state.
    """
    alphabet = bytes(sorted(set(reference)))
    symbol_table = bytes(alphabet.find(byte) + 1 for byte in range(256))
    edges = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for symbol in reference.translate(symbol_table):
        state, last = last, len(edges)
        edges.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = edges[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = suffix_links[state]
    edge_list = [
        (state, *edge)
        for state, outgoing in enumerate(edges)
        for edge in outgoing.items()
    ]
    return symbol_table, np.array(edge_list, np.int32).reshape(-1, 3).T.copy()


def count_phrases(texts: list[bytes], automata: list[Automaton]) -> np.ndarray:
    """Return phrase counts with one row per automaton and one column per normalized text."""
    lengths = np.array([len(text) for text in texts])
    padding = -lengths % LANE_BYTES
    padded = b"".join(
        text + bytes(count) for text, count in zip(texts, padding.tolist())
    )
    transposed = np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES).T.tobytes()
    text_indices = parent_indices((lengths + padding) // LANE_BYTES)
    continuation_lanes = np.flatnonzero(text_indices[1:] == text_indices[:-1]) + 1

    counts = []
    for symbol_table, edges in automata:
        table, width = _build_transition_table(symbol_table, edges)
        states, lane_counts = np.zeros((2, len(text_indices)), np.int32)
        for symbols in np.frombuffer(
            transposed.translate(symbol_table), np.uint8
        ).reshape(LANE_BYTES, -1):
            states = table.take(states + symbols)
            lane_counts += states < width * width
        corrections = _lane_boundary_corrections(
            table,
            width,
            padded.translate(symbol_table),
            states.tolist(),
            continuation_lanes,
        )
        lane_counts[continuation_lanes] += np.fromiter(corrections, np.int32)
        # Padding bytes are not in the alphabet, so each was counted as a phrase. Subtract them.
        counts.append(np.bincount(text_indices, lane_counts, len(texts)) - padding)
    return np.array(counts)


def _lane_boundary_corrections(
    table: np.ndarray,
    width: int,
    symbols: bytes,
    end_states: list[int],
    lanes: np.ndarray,
) -> Iterator[int]:
    """Yield the change in each lane's phrase count when resumed from the previous lane's end state.

    The resumed parse and the parse restarted at the lane boundary advance in lockstep until they
    reach the same state, after which they are identical. This usually takes only a few phrases.
    """
    transitions = memoryview(table)
    phrase_start_limit = int(width * width)
    for lane in lanes.tolist():
        resumed = end_states[lane - 1]
        restarted = 0
        correction = 0
        for symbol in symbols[lane * LANE_BYTES : (lane + 1) * LANE_BYTES]:
            resumed = transitions[resumed + symbol]
            restarted = transitions[restarted + symbol]
            if resumed == restarted:
                break
            correction += (resumed < phrase_start_limit) - (
                restarted < phrase_start_limit
            )
        else:
            end_states[lane] = resumed
        yield correction


def _build_transition_table(
    symbol_table: bytes, edges: np.ndarray
) -> tuple[np.ndarray, int]:
    """Build a flat table that maps a row offset plus a symbol to the next row offset.

    Row ``s`` represents a phrase that has just started with symbol ``s``, and every missing edge
    leads to one of these rows. The remaining rows are the automaton's states. Returns the table and
    its row width.
    """
    width, (source, symbol, target) = max(symbol_table) + 1, edges
    restart_offsets = np.arange(width, dtype=np.int32) * width
    table = np.tile(restart_offsets, (width + target.max(initial=0) + 1, 1))
    table[width + source, symbol] = (width + target) * width
    table[symbol[source == 0]] = table[width + target[source == 0]]
    return table.ravel(), width


def _limit_per_language(
    df: DataFrame, per_language: int, total: int | None, *order: str
) -> DataFrame:
    """Keep the first ``per_language`` rows of each language, reduced evenly to fit within ``total``."""
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    ranked = df.withColumn("place", row_number).filter(col("place") <= per_language)
    ranked = ranked.orderBy("place", "lang")
    return ranked if total is None else ranked.limit(total)
