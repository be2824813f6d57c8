import re
from collections import Counter

import pytest

from fundgauge.llm import language
from fundgauge.llm.documents import read_documents
from fundgauge.llm.language import (
    identify_languages,
    filter_known_languages,
    learn_profiles,
)
from fundgauge.llm.queries import predict_languages
from tests.llm.corpora import (
    make_documents_df,
    sort_records,
    make_edge_case_documents,
    collect_sorted_tuples,
)

EXAMPLES = [
    (1, "The quick brown fox jumps over the lazy dog, and then the other one.", "en"),
    (
        2,
        "Der schnelle braune Fuchs springt über den faulen Hund und den anderen.",
        "de",
    ),
    (3, "Nothing is learned from a text without a label.", None),
    (4, None, "fr"),
    (5, "123 ...", "es"),
]


def expected_top_ngrams(text, size):
    padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", (text or "").lower())]
    counts = Counter(
        w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def expected_language_prediction(text, profiles):
    doc_ngrams = expected_top_ngrams(text, 300)
    if not doc_ngrams:
        return "und", 0.0
    distance, best_lang = min(
        (
            sum(
                abs(ngrams.index(g) - i) if g in ngrams else 300
                for i, g in enumerate(doc_ngrams)
            ),
            lang,
        )
        for lang, ngrams in profiles.items()
    )
    return best_lang, 1 - distance / (300 * len(doc_ngrams))


@pytest.fixture(scope="module")
def profiles(spark):
    return learn_profiles(make_documents_df(spark, EXAMPLES, clashing=True), size=100)


def test_profiles_rank_ngrams_of_labelled_texts(profiles):
    assert profiles == {
        lang: expected_top_ngrams(text, 100) for _, text, lang in EXAMPLES[:2]
    }


def test_predictions_minimise_out_of_place_distance_on_edge_cases(spark, profiles):
    records = (
        make_edge_case_documents() + EXAMPLES + [(9, "1 " * 50_000 + "und den Hund")]
    )
    predictions_df = identify_languages(
        make_documents_df(spark, records, clashing=True), profiles
    )
    expected = sort_records(
        (r[0], *expected_language_prediction(r[1], profiles), "row") for r in records
    )
    assert (
        collect_sorted_tuples(predictions_df, "doc_id", "lang_pred", "score", "row")
        == expected
    )


def test_profile_training_does_not_truncate_long_text(spark):
    text = "ab " * 400_000 + "cd " * 400_001
    assert learn_profiles(make_documents_df(spark, [(1, text, "xx")])) == {
        "xx": expected_top_ngrams(text, 500)
    }


def test_breaks_language_ties_alphabetically(spark):
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, "a")]), {"nb": ["a"], "da": ["a"]}
    )
    assert predictions_df.first().lang_pred == "da"


def test_filter_rejects_unknown_scripts_and_fills_labels(spark, profiles):
    docs_df = make_documents_df(
        spark, [*EXAMPLES, (6, "Съешь ещё этих мягких булок", "en")], clashing=True
    )
    filtered_df = filter_known_languages(docs_df, profiles)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "lang") == [
        (1, "en"),
        (2, "de"),
        (3, "en"),
    ]


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    labelled_df = read_documents(spark, sample_dir)
    predictions_df = predict_languages(spark, sample_dir).join(labelled_df, "doc_id")
    held_out = collect_sorted_tuples(
        predictions_df.filter("held_out"), "lang", "lang_pred"
    )
    assert len(held_out) > 150
    assert sum(lang == predicted for lang, predicted in held_out) >= 0.97 * len(
        held_out
    )


def test_empty_table_and_empty_profiles(spark):
    assert learn_profiles(make_documents_df(spark, [])) == {}
    assert identify_languages(make_documents_df(spark, []), {}).isEmpty()
    predictions_df = identify_languages(make_documents_df(spark, EXAMPLES[:1]), {})
    assert collect_sorted_tuples(predictions_df, "lang_pred", "score") == [("und", 0.0)]


def test_rejects_too_many_labels(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="different labels"):
        learn_profiles(make_documents_df(spark, EXAMPLES))
