"""Test jobs with no SQL equivalent against naive references. All texts and pages are synthetic."""

import math
import random
import re
import zlib
from bisect import bisect
from collections import Counter
from itertools import accumulate, combinations

import pytest

from basketcast.llm import language, queries, toxicity
from tests.compare import index_by_key
from tests.llm.corpora import documents, prose, table, words
from tests.llm.test_language import SYLLABLES_BY_LANGUAGE, count_phrases_brute_force
from tests.llm.test_toxicity import INSULTS

EDGE_CASE_TEXTS = [None, "", " \n", "12 ?!", "Solo", "ZWACK, zwack!"]
WORD_COST, SIGNIFICANCE = 0.02, 0.005


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def terms_by_word(text: str | None) -> list[set[bytes]]:
    text_words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").lower().encode())
    return [{word[:size] for size in toxicity.TERM_BYTES} for word in text_words]


def posterior_log_odds(n_toxic: int, n_clean: int, base_rate: float) -> float:
    """Return a term's log-odds relative to the base rate, applying Bayes' rule one text at a time."""
    beta_counts = [toxicity.CLEAN_PSEUDO_COUNT, toxicity.TOXIC_PSEUDO_COUNT]
    p_toxic_term = toxicity.MIN_TOXIC_TERM_SHARE
    for label in [1] * n_toxic + [0] * n_clean:
        joint_prob = p_toxic_term * beta_counts[label] / sum(beta_counts)
        p_toxic_term = joint_prob / (
            joint_prob + (1 - p_toxic_term) * (base_rate if label else 1 - base_rate)
        )
        beta_counts[label] += 1
    rate = (
        p_toxic_term * beta_counts[1] / sum(beta_counts)
        + (1 - p_toxic_term) * base_rate
    )
    return math.log(rate / (1 - rate) * (1 - base_rate) / base_rate)


def fit_reference_toxicity_model(
    examples: list[tuple[str, int]],
) -> tuple[dict[bytes, float], float]:
    clean, toxic = counts = Counter(), Counter()
    for text, label in examples:
        counts[label].update(set().union(*terms_by_word(text)))
    base_rate = toxic.total() / (toxic.total() + clean.total())
    min_odds = toxicity.MIN_ODDS_RATIO * base_rate / (1 - base_rate)
    candidate_terms = [
        term for term in toxic if toxic[term] >= max(2, (clean[term] - 1) * min_odds)
    ]
    log_odds = {
        term: posterior_log_odds(toxic[term], clean[term], base_rate)
        for term in candidate_terms
    }
    null_scores = [max(log_odds.values())]
    for term in candidate_terms:
        null_scores += [
            posterior_log_odds(toxic[term], clean[term] - 1, base_rate)
        ] * clean[term]

    def decay_residual(step: int) -> float:
        expm1_sum = sum(math.expm1(step * 1e-9 * score) for score in null_scores)
        n_clean_words = clean.total() / len(toxicity.TERM_BYTES)
        return expm1_sum / n_clean_words - math.expm1(step * 1e-9 * WORD_COST)

    decay_rate = 1e-9 * bisect(
        range(round(toxicity.MAX_DECAY_RATE * 1e9)), 0, key=decay_residual
    )
    return {
        term: score for term, score in log_odds.items() if score > WORD_COST
    }, decay_rate


def segment_scores(word_scores: list[float]) -> list[float]:
    """Return maximal segment scores by taking the maximum subarray and recursing on both sides."""
    prefix_sums = [0, *accumulate(word_scores)]
    ranges = [
        (prefix_sums[b] - prefix_sums[a], a, b)
        for a, b in combinations(range(len(prefix_sums)), 2)
    ]
    best, a, b = max(ranges, default=(0, 0, 0))
    return (
        [best, *segment_scores(word_scores[:a]), *segment_scores(word_scores[b:])]
        if best > 0
        else []
    )


def test_toxicity_scores_match_brute_force(spark, tmp_path):
    rng, texts = random.Random(8), []
    for doc_id in range(240):
        doc_words = words(rng, 120) + rng.choices(
            INSULTS, k=3 * (doc_id % 5 == 0) + (doc_id % 97 == 1)
        )
        texts.append(" ".join(rng.sample(doc_words, len(doc_words))))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(len(texts))]
    texts += [*EDGE_CASE_TEXTS, "zwack " * 4 + prose(rng, 1100) + " grumpfer" * 4]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    actual = index_by_key(queries.toxicity_scores(spark, str(tmp_path)), "doc_id")

    log_odds, decay_rate = fit_reference_toxicity_model(
        [(texts[n], label) for n, label in labels if assign_fold(n, 3) != 1]
    )
    for doc_id, text in enumerate(texts):
        word_scores = [
            max(log_odds.get(t, 0) for t in terms) - WORD_COST
            for terms in terms_by_word(text)
        ]
        log_trials = math.log1p(decay_rate * WORD_COST * len(word_scores))
        normalized_scores = sorted(
            (decay_rate * s - log_trials for s in segment_scores(word_scores)),
            reverse=True,
        )
        cumulative_scores = accumulate(
            normalized_scores[:1] + [s for s in normalized_scores[1:] if s > 1]
        )
        e_values = (
            math.exp(-total)
            * max((2 * total) ** k / math.factorial(k) / math.factorial(k + 1), 1)
            for k, total in enumerate(cumulative_scores)
        )
        score = SIGNIFICANCE / (SIGNIFICANCE + min(e_values, default=math.inf))
        n_passages = sum(math.exp(-s) <= SIGNIFICANCE for s in normalized_scores)
        expected = (
            assign_fold(doc_id, 3) == 1,
            pytest.approx(score, rel=1e-5),
            score >= 0.7,
            n_passages,
        )
        assert actual[doc_id][1:] == expected
    assert len(actual) == len(texts) and {
        row.n_passages for row in actual.values()
    } == {0, 1, 2}


def test_document_languages_match_brute_force_substring_search(spark, tmp_path):
    rng = random.Random(9)
    rows = [
        (prose(rng, rng.choice([2, 40, 400]), SYLLABLES_BY_LANGUAGE[lang]), lang)
        for lang in [*SYLLABLES_BY_LANGUAGE] * 12
    ]
    rows += [
        (text, None)
        for text in [
            *EDGE_CASE_TEXTS,
            prose(rng, 9, sum(SYLLABLES_BY_LANGUAGE.values(), [])),
        ]
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    documents(spark, rows, ", lang string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = index_by_key(queries.document_languages(spark, str(tmp_path)), "doc_id")

    train_rows = [row for row in rows if assign_fold(row[0], 4) != 2]
    references = language.fit_language_references(
        documents(spark, train_rows, ", lang string")
    )
    phrase_costs = {
        lang: math.log2(len(text) + 256) + 4 for lang, text in references.items()
    }
    mean_cost = sum(phrase_costs.values()) / len(phrase_costs)
    for doc_id, text, _ in rows:
        expected = "und", 0, None
        if doc_words := re.findall(r"[^\W\d_]+", (text or "").lower()):
            normalized = " ".join(["", *doc_words, ""]).encode()
            bits = {
                lang: count_phrases_brute_force(normalized, references[lang])
                * phrase_costs[lang]
                for lang in references
            }
            best_lang = min(bits, key=bits.get)
            confidence = 1 / sum(
                0.5 ** ((lang_bits - bits[best_lang]) / mean_cost)
                for lang_bits in bits.values()
            )
            expected = (
                best_lang,
                pytest.approx(confidence),
                pytest.approx(bits[best_lang] / len(normalized)),
            )
        assert actual[doc_id][1:] == (assign_fold(doc_id, 4) == 2, *expected)
    assert len(actual) == len(rows)


def longest_shared_lines(left: list[str], right: list[str]) -> set[str]:
    subsequences = (
        lines for size in range(len(left), -1, -1) for lines in combinations(left, size)
    )
    return set(
        next(
            seq
            for seq in subsequences
            if list(seq) == [line for line in right if line in seq]
        )
    )


def test_page_texts_match_brute_force_lcs_with_nearest_pages(large_scale, tmp_path):
    rng, pages = random.Random(10), []
    for page_id in range(60):
        lines = [
            "Welcome",
            *(f"Offer {n}" for n in range(4) if rng.random() < 0.6),
            "Hours",
            "Map",
        ]
        lines.insert(rng.choice([0, len(lines)]), "A banner that moves")
        lines.insert(rng.randrange(len(lines)), f"Story {page_id}")
        host = f"site{rng.randrange(3) if page_id else 9}.example"
        pages.append((host, f"/{rng.choice('abc')}/{page_id}", page_id, lines))
    rows = [
        (
            page_id,
            f"https://{host}{path}",
            "".join(f"<div>{line}</div>" for line in lines),
        )
        for host, path, page_id, lines in pages
    ]
    rows += [(60, None, "<div>Welcome</div>"), (61, "https://site0.example/a/3x", None)]
    schema = "page_id long, url string, html string"
    table(large_scale, rows, schema).write.parquet(f"{tmp_path}/pages.parquet")
    actual = index_by_key(queries.page_texts(large_scale, str(tmp_path)), "page_id")

    pages.sort()
    expected = {60: "Welcome", 61: ""}
    for index, (host, path, page_id, lines) in enumerate(pages):
        neighbors = [
            page
            for i, page in enumerate(pages)
            if abs(i - index) == 1 and page[0] == host
        ]
        nearest = [page for page in neighbors if page[1][:3] == path[:3]] or neighbors
        shared_lines = [longest_shared_lines(lines, page[-1]) for page in nearest] or [
            set()
        ]
        expected[page_id] = "\n\n".join(
            x for x in lines if x not in set.intersection(*shared_lines)
        )
    assert {page_id: row.text for page_id, row in actual.items()} == expected
