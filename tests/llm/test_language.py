"""Tests for language identification on held-out texts."""

import math
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import to_multiset, create_docs_df, edge_case_rows, generate_text
from trackrecord.llm import language, queries
from trackrecord.llm.arrays import mix64

pytestmark = pytest.mark.usefixtures("overlapping")

COLUMNS = "doc_id long, text string, lang string"

# Synthetic languages, two of which share half of their syllables.
SYLLABLES = {
    "aa": "ta ne ri so ku ma le vi",
    "bb": "ta ne ri so sch ung ei ß",
    "cc": "да не ро ви ту ша",
}


def generate_labelled_rows(
    count: int, first: int = 0, num_words: int = 40
) -> list[tuple]:
    languages = list(SYLLABLES)
    return [
        (n, generate_text(num_words, n, SYLLABLES[languages[n % 3]]), languages[n % 3])
        for n in range(first, first + count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(*row, None) for row in edge_case_rows()] + [
        (1, None, "dd"),
        (2, "123", "dd"),
    ]
    return language.train(
        create_docs_df(spark, generate_labelled_rows(300) + invalid_rows, COLUMNS)
    )


def test_sparse_model_classifies_unseen_texts(spark, model):
    rows = generate_labelled_rows(150, first=1000)
    mislabelled_df = create_docs_df(
        spark, [(doc_id, text.upper(), "cc") for doc_id, text, _ in rows], COLUMNS
    )
    assert to_multiset(
        language.identify_language(mislabelled_df, model), "doc_id", "lang_pred"
    ) == to_multiset((n, lang) for n, _, lang in rows)
    assert model.languages == ["aa", "bb", "cc"]
    assert 0 < np.count_nonzero(model.weights) < 3000


def test_identify_language_handles_edge_case_rows(spark, model):
    predictions = language.identify_language(
        create_docs_df(spark, edge_case_rows()), model
    ).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text in edge_case_rows()
    ]
    assert to_multiset(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == to_multiset(expected)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 1 / 3 <= row.score <= 1
        for row in predictions
    )


def test_long_text_is_not_truncated(spark, model):
    text = (
        generate_text(300, 1, SYLLABLES["aa"])
        + " "
        + generate_text(60_000, 2, SYLLABLES["cc"])
    )
    assert (
        language.identify_language(create_docs_df(spark, [(1, text)]), model)
        .first()
        .lang_pred
        == "cc"
    )


def test_filter_keeps_only_requested_languages(spark, model):
    docs_df = create_docs_df(
        spark,
        [*generate_labelled_rows(6, first=600), (7, None, "aa"), (8, "42", "aa")],
        COLUMNS,
    )
    filtered_df = language.filter_by_language(docs_df, model, languages=["aa", "cc"])
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in filtered_df.collect()) == [600, 602, 603, 605]


def test_scores_are_calibrated_when_labels_are_noisy(spark):
    rng = np.random.default_rng(0)
    languages = list(SYLLABLES)
    noisy_rows = [
        (n, text, str(rng.choice(languages)) if rng.random() < 0.3 else lang)
        for n, text, lang in generate_labelled_rows(3000)
    ]
    trained_model = language.train(create_docs_df(spark, noisy_rows[:2000], COLUMNS))
    predictions = language.identify_language(
        create_docs_df(spark, noisy_rows[2000:], COLUMNS), trained_model
    ).collect()
    accuracy = np.mean(
        [row.lang_pred == noisy_rows[row.doc_id][2] for row in predictions]
    )
    assert accuracy > 0.75
    assert np.mean([row.score for row in predictions]) == pytest.approx(
        accuracy, abs=0.06
    )


def test_stronger_l1_penalty_increases_sparsity(spark, model):
    sparser_model = language.train(
        create_docs_df(spark, generate_labelled_rows(300), COLUMNS),
        language.TrainingConfig(l1=0.3),
    )
    assert 0 < np.count_nonzero(sparser_model.weights) < np.count_nonzero(model.weights)


def test_model_without_labels_predicts_undetermined_and_keeps_valid_text(spark):
    docs_df = create_docs_df(spark, [(1, "words", None), (2, None, None)], COLUMNS)
    empty_model = language.train(docs_df)
    assert to_multiset(language.identify_language(docs_df, empty_model)) == to_multiset(
        [(1, "und", 0), (2, "und", 0)]
    )
    assert to_multiset(
        language.filter_by_language(docs_df, empty_model), "doc_id"
    ) == to_multiset([(1,)])


def test_handles_empty_input(spark, model):
    assert language.identify_language(create_docs_df(spark, []), model).isEmpty()


def test_ngrams_do_not_cross_document_boundaries():
    _, counts, sizes = language.count_ngrams(pa.array(["aA", "", "b"]), 2, 18)
    assert [
        sorted(doc_counts) for doc_counts in np.split(counts, np.cumsum(sizes)[:-1])
    ] == [[1, 1, 1, 2, 2], [1, 2], [1, 1, 1, 2]]


def test_held_out_accuracy_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = queries.predicted_languages(spark, data_dir).join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.97
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions_df.collect()
    )


def test_scores_match_reference_tf_idf_ftrl_and_softmax(spark):
    docs_df = create_docs_df(spark, generate_labelled_rows(12), COLUMNS)
    config = language.TrainingConfig(epochs=2, shards=1)
    rows = docs_df.select(
        "doc_id",
        "text",
        "lang",
        F.shiftrightunsigned(F.xxhash64("text"), 1).alias("draw"),
    ).collect()
    term_counts = {
        row: dict(zip(*language.count_ngrams(pa.array([row.text]), 3, 18)[:2]))
        for row in rows
    }
    doc_freq = Counter(feature for row in rows for feature in term_counts[row])
    weight_keys = {(feature, row.lang) for row in rows for feature in term_counts[row]}
    z, n = defaultdict(float), defaultdict(float)

    def compute_tf_idf(row) -> dict:
        raw = {
            f: (1 + math.log(count)) * (1 + math.log(13 / (1 + doc_freq[f])))
            for f, count in term_counts[row].items()
        }
        return {
            feature: value / math.hypot(*raw.values()) for feature, value in raw.items()
        }

    def compute_weight(key) -> float:
        soft_thresholded = math.copysign(max(abs(z[key]) - config.l1, 0), z[key])
        return -soft_thresholded / (
            (config.beta + math.sqrt(n[key])) / config.alpha + config.l2
        )

    def predict_proba(x: dict) -> dict:
        exp_logits = {
            lang: math.exp(
                sum(compute_weight((feature, lang)) * x[feature] for feature in x)
            )
            for lang in SYLLABLES
        }
        return {
            lang: exp_logits[lang] / sum(exp_logits.values()) for lang in exp_logits
        }

    for epoch in range(2):
        for row in sorted(rows, key=lambda row: mix64(np.array([row.draw]), epoch)[0]):
            probabilities = predict_proba(x := compute_tf_idf(row))
            for key in (key for key in weight_keys if key[0] in x):
                gradient = (probabilities[key[1]] - (key[1] == row.lang)) * x[key[0]]
                sigma = (
                    math.sqrt(n[key] + gradient**2) - math.sqrt(n[key])
                ) / config.alpha
                z[key], n[key] = (
                    z[key] + gradient - sigma * compute_weight(key),
                    n[key] + gradient**2,
                )
    actual = dict(
        language.identify_language(docs_df, language.train(docs_df, config))
        .select("doc_id", "score")
        .collect()
    )
    assert actual == pytest.approx(
        {row.doc_id: max(predict_proba(compute_tf_idf(row)).values()) for row in rows},
        abs=1e-4,
    )


def test_scales_to_two_hundred_languages(spark):
    # Synthetic languages, each using six syllables sampled from about 500.
    syllables = [
        consonant + vowel + suffix
        for consonant in "bdfgklmnprstvz"
        for vowel in "aeiouy"
        for suffix in "hjqwxc"
    ]
    syllables_by_lang = {
        f"l{i:03}": " ".join(random.Random(i).sample(syllables, 6)) for i in range(200)
    }
    rows = [
        (n, generate_text(30, n, syllables_by_lang[lang]), lang)
        for n, lang in enumerate(11 * list(syllables_by_lang))
    ]
    trained_model = language.train(create_docs_df(spark, rows[200:], COLUMNS))
    predictions = language.identify_language(
        create_docs_df(spark, rows[:200], COLUMNS), trained_model
    ).collect()
    assert np.mean([row.lang_pred == rows[row.doc_id][2] for row in predictions]) > 0.97
    assert (
        len(trained_model.languages) == 200 and len(trained_model.weights) < 200 * 200
    )


def test_duplicates_do_not_change_stratified_sample(spark):
    def sample_with_duplicates(num_duplicates: int) -> Counter:
        df = spark.range(200 + num_duplicates).selectExpr(
            "'aa' AS lang", "abs(xxhash64(least(id, 199))) AS draw"
        )
        return to_multiset(
            language.stratified_sample(df, language.TrainingConfig(max_examples=100))[2]
        )

    assert 70 < len(sample_with_duplicates(0)) < 130 and sample_with_duplicates(
        0
    ) == sample_with_duplicates(500_000)


def test_ties_resolve_to_first_language(spark, model):
    prediction = language.identify_language(
        create_docs_df(spark, [(1, "word")]), replace(model, weights=0 * model.weights)
    ).first()
    assert (prediction.lang_pred, prediction.score) == ("aa", pytest.approx(1 / 3))
