"""Tests for n-gram kernel correctness and language classifier accuracy on unseen texts."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from staygauge.core.frames import create_local_df
from staygauge.llm import queries
from staygauge.llm.language import Spectra, fit_language_model, identify_language
from staygauge.llm.tables import load
from tests.llm.corpus import (
    SYLLABLES,
    collect_sorted,
    create_documents_df,
    generate_language_text,
)
from tests.support import assert_tables_equal

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (generate_language_text(lang, 40, seed), lang)
        for lang in SYLLABLES
        for seed in range(60)
    ]
    return create_local_df(
        spark, [*rows, (None, "xx"), ("123", "xx"), ("ka ki", None)], LABELLED_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples, examples_per_language=50, n_landmarks=30)


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text):
        padded = f" {text.lower()}   "
        return {padded[i : i + n] for i in range(len(text) + 2) for n in (1, 2, 3)}

    texts = ["Banana", "bandana", "", "日本語", "banana banana"]
    ngram_sets = list(map(extract_ngrams, texts))
    spectra = Spectra.of(texts, 3)
    expected = [
        [len(a & b) / np.sqrt(len(a) * len(b)) for b in ngram_sets] for a in ngram_sets
    ]
    np.testing.assert_allclose(spectra.kernel(spectra), expected)


def test_ngram_weights_reproduce_kernel_expansion(model):
    spectra = Spectra.of(
        [generate_language_text(lang, 30, 999) for lang in SYLLABLES], model.max_n
    )
    expansion = (
        spectra.kernel(Spectra.of(model.landmarks, model.max_n)) @ model.coefficients
    )
    np.testing.assert_allclose(
        spectra.times(model.ngram_weights()), expansion, atol=1e-4
    )


def test_classifies_unseen_documents_using_full_text(spark, model):
    languages = [lang for lang in SYLLABLES for _ in range(2_000)]
    texts = [
        generate_language_text(lang, 5, 100 + seed)
        for seed, lang in enumerate(languages)
    ]
    texts.append("ka " * 2_000 + generate_language_text("cc", 50_000, 1))
    result = identify_language(create_documents_df(spark, texts).coalesce(1), model)
    assert model.languages == tuple(SYLLABLES)
    assert collect_sorted(result, "lang_pred") == [*languages, "cc"]


def test_texts_without_letters_are_undetermined_and_unknown_languages_score_low(
    spark, model
):
    result = identify_language(
        create_documents_df(spark, [None, "", "12 + 3 🙂", "日本語のテキストです"]),
        model,
    )
    *undetermined, (_, unknown_language_score) = collect_sorted(
        result, "lang_pred", "score"
    )
    assert undetermined == [("und", 0.0)] * 3
    assert unknown_language_score < 0.5


def test_model_is_invariant_to_duplicates_and_partitioning(examples, model):
    refitted = fit_language_model(examples.union(examples).repartition(5), 50, 30)
    assert refitted.landmarks == model.landmarks
    np.testing.assert_allclose(refitted.coefficients, model.coefficients, atol=1e-6)


def test_rare_labels_do_not_displace_common_languages(spark, examples, model):
    rare_label_rows = [
        (generate_language_text("aa", 9, seed), f"a{seed}") for seed in range(1_000)
    ]
    labelled_df = examples.union(
        create_local_df(spark, rare_label_rows, LABELLED_SCHEMA)
    )
    refitted = fit_language_model(labelled_df, 50, 30, max_languages=3)
    assert (refitted.languages, refitted.landmarks) == (
        model.languages,
        model.landmarks,
    )


def test_model_fitted_without_labels_predicts_undetermined(spark):
    model = fit_language_model(create_local_df(spark, [("ka", None)], LABELLED_SCHEMA))
    assert collect_sorted(
        identify_language(create_documents_df(spark, ["ka"]), model), "lang_pred"
    ) == ["und"]


def test_report_is_accurate_without_held_out_label_leakage(spark, medium_dir, folder):
    docs = load(spark, medium_dir, "documents")
    report = queries.predicted_languages(spark, medium_dir)
    predictions = report.join(docs, "doc_id").toPandas()
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in predictions.doc_id
    ]
    eval_rows = predictions[predictions.held_out & (predictions.lang_pred != "und")]
    assert (eval_rows.lang_pred == eval_rows.lang).mean() >= 0.97
    assert predictions.score.between(0, 1).all()

    relabelled_df = docs.withColumn(
        "lang", F.when(~queries.is_held_out(), docs.lang).otherwise("xx")
    )
    relabelled_df.write.parquet(f"{folder}/documents.parquet")
    assert_tables_equal(
        queries.predicted_languages(spark, folder).drop("score"), report.drop("score")
    )
