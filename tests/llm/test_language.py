"""Tests for language identification, using held-out accuracy and small synthetic languages."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    make_documents,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_final_plan, rows, sample_data
from tillwise.llm import queries
from tillwise.llm.language import fit_languages
from tillwise.operators.columns import create_local_dataframe

SYLLABLES = {
    "north": "ka lo mi ne tu ra si kø",
    "south": "ka lo mi ne tu ra si ká",
    "east": "да ли мо ре ту на",
    "west": "да ли мо ре ту ні",
    "lone": "xi qu zh wo",
}
FAMILIES = {"latin": ("north", "south"), "cyrillic": ("east", "west")}
SCHEMA = "text string, lang string"


def make_labelled_texts(seed, texts_per_language):
    rng = Random(seed)
    return [
        (generate_prose(rng, 40, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for _ in range(texts_per_language)
    ]


@pytest.fixture(scope="module")
def training(spark):
    invalid_rows = [(None, "ghost"), ("123", "ghost"), ("ka lo", None)]
    majority_rows = [
        (generate_prose(Random(seed), 40, SYLLABLES["north"]), "north")
        for seed in range(400)
    ]
    return with_conflicting_columns(
        create_local_dataframe(
            spark, make_labelled_texts(1, 30) + invalid_rows + majority_rows, SCHEMA
        )
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_languages(training, max_rows=200, families=FAMILIES)


def test_each_family_has_classifiers_for_its_own_languages_only(model):
    actual = {
        family: (list(classifier.labels), len(classifier.weights))
        for family, classifier in model.languages.items()
    }
    assert actual == {
        "": (["lone"], 0),
        "cyrillic": (["east", "west"], 1),
        "latin": (["north", "south"], 1),
    }
    assert len(model.families.weights) == 3


def test_distinguishes_related_languages_using_full_text(spark, model):
    rng = Random(3)
    mixed_text = generate_prose(rng, 2000, SYLLABLES["lone"]) + generate_prose(
        rng, 200_000, SYLLABLES["west"]
    )
    records = [
        *make_labelled_texts(2, 10),
        (generate_prose(rng, 40, SYLLABLES["south"]).upper(), "south"),
    ]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, [*records * 2, (mixed_text, "west")], SCHEMA),
        "score",
    )
    predictions_df = model.predict(docs)
    assert all(
        row.lang == row.lang_pred and 0.5 < row.score <= 1
        for row in predictions_df.collect()
    )
    assert preserves_conflicting_columns(predictions_df)
    assert get_final_plan(predictions_df).count("ArrowEvalPython") == 1


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    docs = with_conflicting_columns(
        make_documents(spark, [None, "", " 12 ½ ?! 😀", "ka lo kø mi kø"]), "score"
    )
    assert rows(model.predict(docs), "lang_pred", "score")[:3] == [("und", 0)] * 3
    assert rows(model.keep_identified(docs, 0.4)) == rows(docs)[3:]
    assert (
        rows(model.predict(make_documents(spark, ["字"])), "lang_pred")[0][0]
        in SYLLABLES
    )


def test_model_is_independent_of_partitioning(training, model):
    refitted_model = fit_languages(
        training.repartition(5), max_rows=200, families=FAMILIES
    )
    assert (refitted_model.families.weights == model.families.weights).all()


@pytest.mark.parametrize(
    ("records", "expected"), [([], ("und", 0)), ([("ka", "xx")], ("xx", 1))]
)
def test_handles_zero_or_one_training_language(spark, records, expected):
    model = fit_languages(create_local_dataframe(spark, records, SCHEMA))
    assert rows(model.predict(make_documents(spark, ["lo"])), "lang_pred", "score") == [
        expected
    ]
    assert model.predict(make_documents(spark, [])).isEmpty()


def test_held_out_accuracy_exceeds_threshold(spark):
    data_dir = sample_data("sf0.01")
    docs = queries.read_table(spark, data_dir, "documents")
    predictions_df = (
        queries.languages(spark, data_dir).filter("held_out").join(docs, "doc_id")
    )
    assert predictions_df.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.98
