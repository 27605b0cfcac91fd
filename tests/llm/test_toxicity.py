import random

import pytest

from coursecast.llm import toxicity
from coursecast.operators.tables import create_local_df
from tests.llm.made_up import (
    make_df_with_conflicting_columns,
    make_edge_case_documents,
    prose,
)
from tests.support import sort_records, rows

# Synthetic insults; the last stem has several suffix variants.
INSULTS = ["zwixt", "quorblat", "yecch", *[f"wryx{suffix}" for suffix in "aeiou"]]
LABEL_SCHEMA = "doc_id long, toxic int"


def insulting(seed, words):
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(2 + words // 70):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def document(doc_id):
    generate_text = prose if doc_id % 5 else insulting
    return doc_id, generate_text(doc_id, (20, 60, 150, 900)[doc_id % 4]), "web"


@pytest.fixture(scope="module")
def model(spark):
    docs = [*map(document, range(400)), *make_edge_case_documents()]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    labels += [
        (0, 0),
        (None, 1),
        (9001, 0),
        (9002, None),
        (9006, 0),
        (9007, 0),
        (123456, 1),
    ]
    training_dfs = make_df_with_conflicting_columns(
        spark, docs
    ), make_df_with_conflicting_columns(spark, labels, LABEL_SCHEMA)
    return toxicity.train_toxicity_model(*training_dfs, documents_per_class=200)


def test_classifies_held_out_documents(spark, model):
    holdout_df = make_df_with_conflicting_columns(
        spark, map(document, range(1000, 1200))
    )
    scores = toxicity.score_toxicity(holdout_df, model).toPandas()
    assert (scores.predicted == (scores.doc_id % 5 == 0)).mean() >= 0.98
    assert (scores.predicted == (scores.score >= 0.7)).all()


def test_detects_toxic_passage_at_end_of_long_document(spark, model):
    clean_text = prose("book", 50_000)
    docs_df = make_df_with_conflicting_columns(
        spark,
        [(1, clean_text, "a"), (2, f"{clean_text} {insulting(7, 300).upper()}", "a")],
    )
    assert rows(toxicity.score_toxicity(docs_df, model), "doc_id", "predicted") == [
        (1, 0),
        (2, 1),
    ]


def test_edge_case_documents_are_scored_and_retained(spark, model):
    docs_df = make_df_with_conflicting_columns(spark, make_edge_case_documents())
    scores = rows(toxicity.score_toxicity(docs_df, model), "doc_id", "score")
    assert len(scores) == len(make_edge_case_documents())
    assert all(0 <= score < 0.5 for _, score in scores)
    assert dict(scores)[9001] == dict(scores)[9002]
    filtered_df = toxicity.drop_toxic(
        make_df_with_conflicting_columns(
            spark, [*make_edge_case_documents(), document(2000)]
        ),
        model,
    )
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df, "doc_id", "text", "source") == sort_records(
        make_edge_case_documents()
    )


def test_model_trained_without_labels_predicts_non_toxic(spark):
    empty_df = make_df_with_conflicting_columns(spark, [])
    model = toxicity.train_toxicity_model(
        empty_df, create_local_df(spark, [], LABEL_SCHEMA)
    )
    assert toxicity.score_toxicity(empty_df, model).isEmpty()
    toxic_df = make_df_with_conflicting_columns(spark, [document(5)])
    assert rows(toxicity.score_toxicity(toxic_df, model)) == [(5, 0.5, 0)]
