import math
import random
from collections import Counter, defaultdict
from itertools import product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import quality, queries
from ledgerflow.llm.blocks import TokenizedBlock
from ledgerflow.llm.corpus import read_corpus
from ledgerflow.llm.kneser_ney import NgramModel
from ledgerflow.llm.vocabulary import NUM_WORD_SHAPES, TEXT_END, TEXT_START
from ledgerflow.operators.joins import BROADCAST_LIMIT_CONF_KEY
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import make_edge_case_rows, documents, generate_text, words_in


def reference_quality_stats(text):
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeated = {start + offset for start in starts for offset in range(3)}
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    counts = (
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return len(words), *counts, failed


def extract_trigrams(tokens):
    padded = [TEXT_START, TEXT_START, *tokens, TEXT_END]
    return list(zip(padded, padded[1:], padded[2:]))


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts):
        counts = {
            3: Counter(gram for tokens in texts for gram in extract_trigrams(tokens))
        }
        for order in (2, 1):
            counts[order] = Counter()
            for gram, n in counts[order + 1].items():
                counts[order][gram[1:]] += n if gram[1] == TEXT_START else 1
        self.outcomes = {*range(NUM_WORD_SHAPES), *(gram[0] for gram in counts[1])}
        self.kept = Counter()
        self.total = Counter()
        self.freed = Counter()
        for gram_counts in counts.values():
            discounts = [
                self.discount(Counter(gram_counts.values()), n) for n in (1, 2, 3)
            ]
            for gram, n in gram_counts.items():
                self.kept[gram] = n - discounts[min(n, 3) - 1]
                self.total[gram[:-1]] += n
                self.freed[gram[:-1]] += discounts[min(n, 3) - 1]

    @staticmethod
    def discount(count_freq, n):
        if count_freq[1] and count_freq[n]:
            estimate = (
                n
                - (n + 1)
                * count_freq[1]
                / (count_freq[1] + 2 * count_freq[2])
                * count_freq[n + 1]
                / count_freq[n]
            )
            if 0 < estimate < n:
                return estimate
        return n / 2

    def probability(self, gram):
        if not gram:
            return 1 / len(self.outcomes)
        backoff_prob = self.probability(gram[1:])
        total = self.total[gram[:-1]]
        return (
            (self.kept[gram] + self.freed[gram[:-1]] * backoff_prob) / total
            if total
            else backoff_prob
        )

    def perplexity(self, tokens):
        return math.exp(
            -np.mean([math.log(self.probability(g)) for g in extract_trigrams(tokens)])
        )


def test_perplexity_matches_reference_model_across_broadcast_limits(spark, configure):
    rows = [
        (i, generate_text(i, i % 90), ["en", None][i % 2], "web") for i in range(160)
    ]
    model = NgramModel.fit(
        quality.to_model_input(documents(spark, rows[:120])), shard_entries=2500
    )
    texts_df = quality.to_model_input(
        documents(spark, [*rows, (999, "new tongue", "xx", "web")])
    )

    tokens_by_key = {}
    training_texts = defaultdict(list)
    for row in texts_df.collect():
        token_ids = model.vocabulary.tokens(
            TokenizedBlock(pa.array([row.text])), np.array([row.language])
        )
        tokens_by_key[row.language, row.text_hash] = token_ids.tolist()
        if row.doc_id < 120:
            training_texts[row.language].append(token_ids.tolist())
    references = {
        language: ReferenceKneserNeyModel(texts)
        for language, texts in training_texts.items()
    }
    expected = {
        key: references[key[0]].perplexity(tokens)
        for key, tokens in tokens_by_key.items()
        if key[0] in references
    }
    for language, reference in references.items():
        context = training_texts[language][5][:2]
        assert sum(
            reference.probability((*context, w)) for w in reference.outcomes
        ) == pytest.approx(1)

    assert model.shard_count > 1
    for limit in ("100000000", "30000", "0"):
        configure({BROADCAST_LIMIT_CONF_KEY: limit})
        actual = {row[:2]: row[2] for row in model.perplexities(texts_df).collect()}
        assert [actual.pop(key) for key in tokens_by_key if key not in expected] == [
            None
        ]
        assert actual == pytest.approx(expected, rel=1e-5)


def test_edge_case_statistics_match_reference(spark, without_broadcasts):
    evaluated_df = quality.evaluate_quality(documents(spark, make_edge_case_rows()))
    rows = collect_sorted_rows(
        evaluated_df, "doc_id", *quality.STATISTIC_COLUMNS, "base_failed", "kept"
    )
    expected = [
        (row[0], *reference_quality_stats(row[1])) for row in make_edge_case_rows()
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert not any(failed and kept for *_, failed, kept in rows)


def test_perplexity_bounds_reject_both_extremes_and_keep_duplicated_prose(spark):
    # The menu and noise are synthetic, deliberately low-quality texts.
    menu = " | ".join(f"item{i}" for i in range(100))
    fragments = ["7", "Q", "?", ";", "~", "." * 3, "x" * 9]
    noise = " ".join(map("".join, product(*(["", fragment] for fragment in fragments))))
    clean_rows = [(i, generate_text(min(i, 200), 150)) for i in range(300)]
    model = NgramModel.fit(
        quality.to_model_input(documents(spark, [*clean_rows[:200], (900, menu)]))
    )
    docs_df = documents(spark, [*clean_rows, (900, menu), (901, noise)])

    rejected_rows = (
        quality.evaluate_quality(docs_df, model=model).filter("NOT kept").collect()
    )
    assert {row.doc_id: row.perplexity > row.upper for row in rejected_rows} == {
        900: False,
        901: True,
    }
    filtered_df = quality.drop_low_quality(docs_df.filter("doc_id != 901"))
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [(i,) for i in range(300)]


def test_near_duplicates_are_kept_and_do_not_shift_perplexity_bounds(spark):
    def make_near_duplicate(seed):
        words = generate_text(0, 150).split()
        words[seed % 150] = generate_text(seed, 1)
        return " ".join(words)

    # The menu is a synthetic, deliberately low-quality text.
    menu = " | ".join(f"item{i}" for i in range(100))
    rows = [*((i, generate_text(i, 150)) for i in range(200)), (900, menu)]
    duplicates = [(1000 + i, make_near_duplicate(i)) for i in range(200)] + [
        (None, generate_text(1, 150)),
        rows[2],
    ] * 50
    baseline = quality.evaluate_quality(documents(spark, rows)).first()
    results = quality.evaluate_quality(documents(spark, rows + duplicates)).collect()
    assert [row.doc_id for row in results if not row.kept] == [900]
    assert (results[0].lower, results[0].upper) == pytest.approx(
        (baseline.lower, baseline.upper), rel=0.05
    )


def test_rejects_gibberish_with_prose_word_shapes(spark):
    rng = random.Random(0)

    def randomize_letters(word):
        letters = (
            rng.choice(ascii_lowercase) if c in ascii_lowercase else c for c in word
        )
        return "".join(letters) if len(word) > 3 else word

    # The gibberish is synthetic, deliberately corrupted text that preserves each word's shape.
    gibberish = " ".join(map(randomize_letters, generate_text(900, 150).split()))
    rows = [
        *((i, generate_text(i, 150)) for i in range(400)),
        (900, gibberish),
        (901, gibberish),
    ]
    results = quality.evaluate_quality(documents(spark, rows)).collect()
    assert sorted(row.doc_id for row in results if not row.kept) == [900, 901]


def test_word_perplexity_matches_reference_model_trained_on_other_fold(
    spark, without_broadcasts
):
    class OpenVocabularyModel(ReferenceKneserNeyModel):
        def probability(self, gram):
            return super().probability(gram) if gram else 2.0**-64

    texts = [generate_text(i, i % 90) for i in range(160)]
    rows = [*enumerate(texts), (999, generate_text(999, 80), "xx", "web")]
    *results, rare_language_row = (
        quality.evaluate_quality(documents(spark, rows)).sort("doc_id").collect()
    )
    assert rare_language_row.kept and rare_language_row.word_perplexity is None
    for fold in (0, 1):
        training_texts = {
            texts[row.doc_id] for row in results if row.text_hash % 2 != fold
        }
        assert len({word for text in training_texts for word in words_in(text)}) > 1000
        reference = OpenVocabularyModel(map(words_in, training_texts))
        actual = {
            row.doc_id: row.word_perplexity
            for row in results
            if row.text_hash % 2 == fold
        }
        expected = {i: reference.perplexity(words_in(texts[i])) for i in actual}
        assert actual == pytest.approx(expected, rel=1e-5)


def test_query_agrees_with_sample_labels(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir).filter("n_words >= 50")
    labelled_df = verdicts_df.join(read_corpus(spark, sample_dir, "labels"), "doc_id")
    confusion_matrix = Counter(collect_sorted_rows(labelled_df, "quality", "kept"))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]
