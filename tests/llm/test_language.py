"""Tests for language identification: error-correcting codewords, decoding and held-out accuracy."""

import numpy as np
import pytest

from tests.comparison import create_df, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tunelift.llm.language import (
    LanguageModel,
    codewords,
    fit_language_model,
    identify_languages,
)
from tunelift.llm.queries import document_languages

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
# Syllables for each synthetic language.
SYLLABLES = {
    "ka": "ka lo mi ne",
    "ki": "ki lu me na",
    "st": "str schw ung ek",
    "oo": "oo aa uu t",
    "el": "λο γα μη τε",
    "ru": "да ни ко ст",
    "hi": "कि ता ने मो",
    "zh": "山 水 火 木",
}


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    languages = list(SYLLABLES) * 25 + ["ka"] * 300
    rows = [
        (doc_id, prose(doc_id, 40, SYLLABLES[language]), language)
        for doc_id, language in enumerate(languages)
    ]
    rows += [(1000, None, "xx"), (1001, "text", None), (1002, "123", "ka")]
    return fit_language_model(
        with_conflicting_columns(
            create_df(spark, LABELLED_DOCS_SCHEMA, rows), "turn", "shard"
        ),
        sample_rows=240,
    )


@pytest.mark.parametrize("n_languages", [4, 6, 7, 60])
def test_codewords_correct_bit_errors(n_languages):
    codes = codewords(n_languages)
    min_distance = min(
        np.count_nonzero(codes[i] != codes[j])
        for i in range(n_languages)
        for j in range(i)
    )
    assert min_distance >= codes.shape[1] / 4
    decoder = LanguageModel((), codes, np.empty(0), np.ones(codes.shape))
    for language, code in enumerate(codes):
        error_mask = (
            np.random.default_rng(language).permutation(len(code))
            < (min_distance - 1) // 2
        )
        assert (
            decoder.decode(3 * np.where(error_mask, -code, code)).argmax() == language
        )


def test_decoding_downweights_unreliable_bits():
    codes = np.array([[1.0, 1.0], [-1.0, -1.0]])
    margins = np.array([2.0, -3.0])
    assert (
        LanguageModel((), codes, np.empty(0), np.ones((2, 2))).decode(margins).argmax()
        == 1
    )
    assert (
        LanguageModel((), codes, np.empty(0), np.array([[1.5, 0.5]] * 2))
        .decode(margins)
        .argmax()
        == 0
    )


def test_classifies_unseen_documents_using_full_text(spark, model):
    assert model.languages == tuple(sorted(SYLLABLES))
    texts = [prose(-1, 12, syllables).upper() for syllables in SYLLABLES.values()]
    texts.append(
        f"{prose(1, 3, SYLLABLES['ru']) * 50} {prose(2, 20_000, SYLLABLES['st'])}"
    )
    predictions = collect_by_id(identify_languages(documents(spark, texts), model))
    assert [predictions[doc_id]["lang_pred"] for doc_id in range(len(texts))] == [
        *SYLLABLES,
        "st",
    ]
    assert not any(row["ambiguous"] for row in predictions.values())


def test_unknown_script_is_ambiguous(spark, model):
    assert identify_languages(
        documents(spark, ["שלום לכולם בעולם הגדול"]), model
    ).first()["ambiguous"]


def test_handles_edge_case_texts_and_conflicting_columns(spark, model, as_if_large):
    predictions = collect_by_id(
        identify_languages(
            with_conflicting_columns(
                documents(spark, EDGE_CASE_TEXTS), "score", "lang_pred"
            ),
            model,
        )
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        has_letter = any(map(str.isalpha, text or ""))
        assert predictions[doc_id]["lang_pred"] in (
            SYLLABLES if has_letter else ["und"]
        )
        assert (
            0 < predictions[doc_id]["score"] <= 1
            if has_letter
            else predictions[doc_id]["score"] == 0
        )
    assert predictions[9]["score"] == predictions[10]["score"]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], "und"),
        ([(1, "abc", "en")], "en"),
        ([(1, "abc", "en"), (2, "some words", "xx")], "xx"),
    ],
)
def test_handles_empty_or_minimal_training_data(spark, rows, expected):
    fitted_model = fit_language_model(create_df(spark, LABELLED_DOCS_SCHEMA, rows))
    assert (
        identify_languages(documents(spark, ["some words"]), fitted_model).first()[
            "lang_pred"
        ]
        == expected
    )
    assert records(identify_languages(documents(spark, []), fitted_model)) == []


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    predictions = collect_by_id(document_languages(spark, sample_dir))
    held_out = [
        doc
        for doc in read_table_rows(sample_dir, "documents")
        if predictions[doc["doc_id"]]["held_out"]
    ]
    assert len(held_out) > len(predictions) / 5
    assert (
        np.mean(
            [predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out]
        )
        >= 0.98
    )
