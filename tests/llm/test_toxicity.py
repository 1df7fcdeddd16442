"""Test the toxicity severity model, including held-out accuracy. The toxic words are synthetic."""

import random
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs, random_text, read_rows
from trackframe.llm import ordinal, queries, tables, toxicity

TOXIC_WORDS_BY_GRADE = {0: "", 1: "Blorfish,", 2: "«snagwump»", 5: "snagwump/GRAXNOTT!"}


def graded_text(seed: int) -> tuple[int, str]:
    grade = random.Random(seed).choice(
        [0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 1, 1, 2, 5]
    )
    return (
        grade,
        f"{random_text(seed, 20)} {TOXIC_WORDS_BY_GRADE[grade]} {random_text(-seed, 20)}",
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = make_docs(
        spark,
        [
            *EDGE_CASE_ROWS,
            *[(seed, graded_text(seed)[1]) for seed in range(1000, 4000)],
        ],
    )
    labels = [(seed, graded_text(seed)[0]) for seed in range(1000, 4000)]
    labels += [(None, 5), (3, None), (0, 0), (100, 0), (100, 0), (-9, 5)]
    return toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, grade int"))


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((30_000, 4)) < 0.4
    weights = np.array([2.0, -1.0, 0.0, 3.5])
    thresholds = np.array([-0.5, 1.0, 4.0])
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )

    fitted = ordinal.fit(*np.nonzero(features), grades, 4, penalty=0.01)

    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.1)


def test_predicts_grades_for_unseen_texts(spark, model):
    unseen = {seed: graded_text(seed) for seed in range(5000, 5400)}

    scored = toxicity.score_toxicity(
        make_docs(spark, [(seed, text) for seed, (_, text) in unseen.items()]), model
    )

    assert model.grades == [0, 1, 2, 5] and model.thresholds == sorted(model.thresholds)
    for row in scored.collect():
        grade = unseen[row.doc_id][0]
        assert (row.grade, row.toxic, row.expected_severity) == (
            grade,
            grade > 0,
            pytest.approx(grade, abs=0.2),
        )


def test_edge_cases_are_non_toxic_and_long_text_is_not_truncated(
    spark, model, odd_docs, no_docs
):
    docs = make_docs(
        spark, [*EDGE_CASE_ROWS, (77, f"{random_text(1, 400_000)} snagwump")]
    )

    predictions = toxicity.score_toxicity(docs, model).select("doc_id", "toxic")

    assert_same_rows(
        predictions, [*[(doc_id, False) for doc_id, _ in EDGE_CASE_ROWS], (77, True)]
    )
    assert_same_rows(toxicity.drop_toxic(docs, model), odd_docs)
    assert (
        toxicity.score_toxicity(no_docs, model).isEmpty()
        and toxicity.drop_toxic(no_docs, model).isEmpty()
    )
    assert model.predict(pa.array(["", " "])).field("grade").to_pylist() == [0, 0]


@pytest.mark.parametrize(
    ("labels", "severity"), [([], 0.0), ([(3, 0), (4, 0)], 0.0), ([(3, 2)], 2.0)]
)
def test_predictions_are_constant_with_fewer_than_two_grades(
    spark, odd_docs, labels, severity
):
    model = toxicity.train(
        odd_docs, spark.createDataFrame(labels, "doc_id long, grade int")
    )
    predictions = (
        toxicity.score_toxicity(odd_docs, model)
        .select("expected_severity", "toxic")
        .distinct()
    )
    assert_same_rows(predictions, [(severity, severity > 0)])


def test_predicts_base_rate_with_too_few_labels_to_learn_term_weights(spark, odd_docs):
    labels = spark.createDataFrame(
        [(0, 0), (1, 0), (3, 0), (4, 1)], "doc_id long, grade int"
    )
    scored = toxicity.score_toxicity(
        odd_docs, toxicity.train(odd_docs, labels, flag_levels=3)
    )
    # Null and empty texts count as duplicates, so one of three distinct texts is toxic.
    assert [row.toxic_probability for row in scored.collect()] == pytest.approx(
        [1 / 3] * len(EDGE_CASE_ROWS), abs=1e-3
    )


def test_held_out_accuracy_on_the_sample_corpus(spark, data_root):
    folder = str(data_root / "sf0.1")
    docs = tables.documents(spark, folder)
    labels = tables.toxicity_labels(spark, folder)
    model = toxicity.train(docs, labels.filter("doc_id % 4 > 0"), queries.TOXIC_GRADES)

    scored = toxicity.score_toxicity(docs.filter("doc_id % 4 = 0"), model).collect()

    true_labels = dict(read_rows(folder, "labels", "doc_id", "toxic"))
    false_positive_rate, recall = (
        mean(row.toxic for row in scored if true_labels.get(row.doc_id) == label)
        for label in (0, 1)
    )
    assert len(model.thresholds) == 3 and recall > 0.88 and false_positive_rate < 0.01


def test_training_deduplicates_labelled_texts(spark):
    def train_with_duplicates(num_copies: int) -> toxicity.SeverityModel:
        examples = [
            *map(graded_text, range(600)),
            *[(1, f"{random_text('copied', 200)} blorfish")] * num_copies,
        ]
        docs = make_docs(
            spark, [(doc_id, text) for doc_id, (_, text) in enumerate(examples)]
        )
        labels = [(doc_id, grade) for doc_id, (grade, _) in enumerate(examples)]
        return toxicity.train(
            docs, spark.createDataFrame(labels, "doc_id long, grade int")
        )

    assert train_with_duplicates(300) == train_with_duplicates(1)


def test_saved_model_round_trips_and_is_not_overwritten(spark, model, tmp_path):
    path = str(tmp_path / "model.json")
    toxicity.save_model(spark, model, path)

    with pytest.raises(FileExistsError):
        toxicity.save_model(spark, toxicity.SeverityModel([], [], [0], []), path)
    assert toxicity.load_model(spark, path) == model
