"""Language identification tests using synthetic languages."""

import random

import numpy as np
import pytest

from gustline.llm import language
from tests.llm.corpora import make_text
from tests.support.comparison import assert_rows_equal
from tests.support.tables import create_df

LABELLED_SCHEMA = "lang string, text string"


@pytest.mark.parametrize("n_languages", [2, 4, 6, 7, 40])
def test_decoding_corrects_bit_errors(n_languages):
    codewords = language.build_codewords(n_languages)
    n_bits = codewords.shape[1]
    min_distance = ((n_bits - codewords @ codewords.T) / 2)[
        np.triu_indices(n_languages, 1)
    ].min()
    assert min_distance >= n_bits / 4 and (np.ptp(codewords, axis=0) == 2).all()
    error_mask = np.arange(n_bits) < (min_distance - 1) // 2
    noise = np.random.default_rng(0).permuted(
        np.tile(error_mask, (n_languages, 1)), axis=1
    )
    model = language.LanguageModel(
        [], codewords, None, np.full(codewords.shape, 1 / n_bits)
    )
    scores = language.decode_margins(model, np.where(noise, -codewords, codewords))
    assert scores.argmax(axis=1).tolist() == list(range(n_languages))


def test_decoding_downweights_unreliable_bits():
    codewords = np.array([[1.0, 1.0], [-1.0, -1.0]])
    for weights, expected_index in (([0.9, 0.1], 0), ([0.1, 0.9], 1)):
        model = language.LanguageModel([], codewords, None, np.array([weights] * 2))
        assert (
            language.decode_margins(model, np.array([[1.0, -1.0]])).argmax()
            == expected_index
        )


def test_mixed_text_is_ambiguous_and_text_without_letters_is_undetermined(spark):
    rows = [(lang, make_text(n, 60, lang)) for n in range(30) for lang in ("xx", "yy")]
    model = language.train_language_model(
        create_df(spark, LABELLED_SCHEMA, [*rows, ("zz", "1"), (None, "a")])
    )
    mixed_text = f"{make_text('m', 100)} {make_text('m', 90, 'yy')}"
    cases = [
        (make_text("new", 20).upper(), "xx", False),
        (make_text("new", 20, "yy"), "yy", False),
        *((text, "und", True) for text in (None, "", "12 – 34 ✓")),
    ]
    texts_df = create_df(
        spark, "text string", [(mixed_text,), *(case[:1] for case in cases)]
    )
    predictions_df = language.identify_language(texts_df, model)
    assert model.languages == ["xx", "yy"]
    unmixed_df = predictions_df.filter(~predictions_df.text.eqNullSafe(mixed_text))
    assert_rows_equal(unmixed_df.select("text", "lang_pred", "ambiguous"), cases)
    assert predictions_df.filter(predictions_df.text == mixed_text).first().ambiguous


def test_learns_many_languages_from_bounded_sample(spark):
    def generate_text(lang, seed):
        letters = random.Random(lang).choices("abcdefghijklmnopqrstuvwxyzαβγ", k=24)
        syllables = list(map("".join, zip(letters[::2], letters[1::2])))
        return "".join(random.Random(seed).choices([*syllables, " ", " "], k=80))

    languages = [f"l{i}" for i in range(12)]
    rows = [
        (lang, generate_text(lang, seed))
        for lang in [*languages, *["l0"] * 6]
        for seed in range(40)
    ]
    model = language.train_language_model(
        create_df(spark, LABELLED_SCHEMA, rows), docs_per_language=20
    )
    held_out_df = create_df(
        spark, LABELLED_SCHEMA, [(lang, generate_text(lang, 99)) for lang in languages]
    )
    predictions_df = language.identify_language(held_out_df, model)
    assert_rows_equal(
        predictions_df.select("lang", "lang_pred"), zip(languages, languages)
    )
    with pytest.raises(ValueError, match="more than 5"):
        language.train_language_model(held_out_df, max_languages=5)


@pytest.mark.parametrize(
    ("rows", "result"), [([], ("und", 0.0)), ([("xx", "ka")], ("xx", 1.0))]
)
def test_fewer_than_two_languages(spark, rows, result):
    model = language.train_language_model(create_df(spark, LABELLED_SCHEMA, rows))
    predictions_df = language.identify_language(
        create_df(spark, "text string", [("any",)]), model
    )
    assert_rows_equal(predictions_df.select("lang_pred", "score"), [result])
