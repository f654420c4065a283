"""Tests for language span detection using Viterbi decoding over word scores."""

import numpy as np
import pytest

from barflow.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from barflow.llm.scripts import TokenizedTexts, get_script_table
from barflow.llm.viterbi import viterbi_decode
from tests.llm.corpus import (
    SYLLABLES,
    collect_dicts,
    frame,
    has_clashing_columns,
    make_edge_case_documents,
    make_sentence,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, make_sentence(i, 80, lang), lang) for lang in SYLLABLES for i in range(30)
    ]
    rows += [
        (1, None, "aa"),
        (2, "unlabelled", None),
        (3, "123", "digits"),
        (None, "ba", "aa"),
    ]
    return train_language_model(
        frame(spark, rows, "doc_id text lang"), docs_per_language=20
    )


@pytest.mark.parametrize("steps", [1, 2, 50, 1024, 1025, 2500])
def test_viterbi_score_matches_sequential_reference(steps):
    scores = np.random.default_rng(steps).normal(size=(3, steps))
    best = np.zeros(3)
    for column in scores.T:
        best = column + np.maximum(best, best.max() - 2.5)

    runs = viterbi_decode(scores, 2.5)

    total = sum(scores[label, start:end].sum() for start, end, label in runs)
    assert total - 2.5 * (len(runs) - 1) == pytest.approx(best.max())
    assert [start for start, _, _ in runs] + [steps] == [0] + [
        end for _, end, _ in runs
    ]


def test_tokenizer_splits_on_script_change_but_not_on_vowel_sign():
    words = TokenizedTexts(["İx, abвг 12", "", "हिन्दी AB"], get_script_table())

    assert words.bounds.tolist() == [0, 3, 3, 5]
    assert list(zip(words.start, words.length)) == [
        (0, 2),
        (4, 2),
        (6, 2),
        (0, 6),
        (7, 2),
    ]
    assert words.kind[1] == words.kind[4]


def test_splits_mixed_language_text_into_spans_but_ignores_loanwords(spark, model):
    parts = [
        make_sentence("x", 40, "aa"),
        "😀 " + make_sentence("y", 15, "ii"),
        make_sentence("z", 1, "cy"),
    ]
    loanword_text = f"{parts[0]} kitsipwit {parts[0]}"

    result = collect_dicts(
        identify_languages(
            frame(spark, enumerate([" ".join(parts), loanword_text])), model
        )
    )

    mixed_doc, loanword_doc = sorted(result, key=lambda row: row["doc_id"])
    spans = [
        (mixed_doc["text"][span["start"] : span["end"]], span["lang"])
        for span in mixed_doc["lang_spans"]
    ]
    assert spans == [
        (part.strip("😀 ."), lang) for part, lang in zip(parts, ["aa", "ii", "cy"])
    ]
    letter_counts = [sum(map(str.isalpha, part)) for part in parts]
    assert (mixed_doc["lang_pred"], mixed_doc["score"]) == (
        "aa",
        pytest.approx(letter_counts[0] / sum(letter_counts)),
    )
    assert [span["lang"] for span in loanword_doc["lang_spans"]] == ["aa"]


def test_handles_edge_case_documents(spark, model):
    rows = [*make_edge_case_documents(), (1, "日本語")]

    result = collect_dicts(
        identify_languages(with_clashing_columns(frame(spark, rows)), model)
    )

    assert model.languages == ("aa", "cy", "ii")
    assert len(result) == len(rows) and all(map(has_clashing_columns, result))
    for row in result:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (model.languages if has_letter else ["und"])
        assert 0 <= row["score"] <= (has_letter and row["doc_id"] != 1)


def test_filter_keeps_only_documents_with_identified_language(spark, model):
    rows = enumerate(
        [
            make_sentence("a", 30),
            make_sentence("b", 30, "cy"),
            None,
            "",
            "1234",
            "日本語の文 ba",
        ]
    )

    filtered_df = filter_by_language_score(frame(spark, rows), model)

    assert filtered_df.columns == ["doc_id", "text"]
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 1]


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = train_language_model(frame(spark, [], "doc_id text lang"))

    assert identify_languages(frame(spark, [(1, "word")]), empty_model).first()[2:] == (
        "und",
        0.0,
        [],
    )
