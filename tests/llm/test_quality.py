import zlib

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import jobs
from rollbook.llm.quality import (
    QualityModel,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from rollbook.llm.subwords import NUM_BUCKETS, Features
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    columns,
    documents,
    with_doc_ids,
    generate_text,
)
from tests.support import make_df, collect_tuples

# Every fourth text is deliberately corrupted to serve as a low-quality example.
EXAMPLES = [
    (
        n,
        (
            generate_text(n, 30)
            if n % 4
            else generate_text(n, 30).upper().replace(" ", "!! ")
        ),
    )
    for n in range(200)
]
LABELS = [(n, int(n % 4 > 0)) for n in range(160)]


@pytest.fixture
def short_training(monkeypatch):
    monkeypatch.setattr("rollbook.llm.quality.STEPS_PER_ROUND", 300)
    monkeypatch.setattr("rollbook.llm.quality.EXAMPLES_PER_SHARD", 60)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_training_and_scoring_features_match():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [generate_text(1, 80)]
    features = Features.of(pa.array(texts))
    values = np.random.default_rng(0).normal(size=NUM_BUCKETS)
    per_text_bags = [Features.of(pa.array([text])).bag(0) for text in texts]
    assert features.mean(values) == pytest.approx(
        [values[buckets] @ weights for buckets, weights in per_text_bags], abs=1e-6
    )
    assert len(Features.of(pa.array(["é😀"])).bag(0)[0]) == 1 + 1 + 3 + 2 + 1


def test_job_is_accurate_on_held_out_documents(spark, supplied, table):
    scores = jobs.quality_scores(spark, supplied.path).collect()
    label_by_id = dict(columns(table("labels"), "doc_id", "quality"))
    assert sorted(row.doc_id for row in scores) == sorted(
        table("documents")["doc_id"].to_pylist()
    )
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.5)
        for row in scores
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in scores
            if row.held_out and label_by_id.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.95


def test_model_is_independent_of_held_out_labels_and_row_order(spark, short_training):
    def fit_model(examples, labels):
        return jobs.fit_quality_model(
            documents(spark, examples),
            make_df(spark, labels, "doc_id bigint, quality int"),
        )

    flipped_labels = [(doc_id, label ^ is_held_out(doc_id)) for doc_id, label in LABELS]
    assert np.array_equal(
        fit_model(EXAMPLES, LABELS).embeddings,
        fit_model(EXAMPLES[::-1], flipped_labels).embeddings,
    )


def test_handles_edge_case_rows_and_labels(spark, short_training):
    edge_cases = with_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 300_000),
            generate_text(2, 50) + EXAMPLES[0][1] * 500,
        ]
    )
    edge_cases += [(None, "no id"), EXAMPLES[1]]
    labels = [
        *LABELS,
        LABELS[1],
        (170, None),
        (171, 7),
        (None, 1),
        (-5, 0),
        (edge_cases[0][0], 1),
    ]
    docs_df = documents(spark, EXAMPLES + edge_cases)
    model = train_quality_model(
        docs_df, make_df(spark, labels, "doc_id bigint, label int"), max_examples=150
    )
    scored = collect_tuples(
        score_quality(docs_df, QualityModel.from_bytes(model.to_bytes()))
    )
    assert len(scored) == len(EXAMPLES + edge_cases) and all(
        0 <= score <= 1 for _, score, _ in scored
    )

    score_by_id = {doc_id: score for doc_id, score, _ in scored}
    assert all((score_by_id[n] >= 0.5) == (n % 4 > 0) for n in range(160, 200))
    assert (
        score_by_id[edge_cases[0][0]]
        == score_by_id[edge_cases[1][0]]
        == score_by_id[edge_cases[2][0]]
    )
    assert (
        score_by_id[edge_cases[-4][0]] > 0.5 > score_by_id[edge_cases[-3][0]]
    ), "a text counts to its end"
    accepted_df = filter_by_quality(docs_df, model)
    assert accepted_df.columns == docs_df.columns and accepted_df.count() == sum(
        predicted for *_, predicted in scored
    )


def test_empty_training_set_yields_neutral_scores(spark):
    model = train_quality_model(
        documents(spark, []), make_df(spark, LABELS, "doc_id bigint, label int")
    )
    assert collect_tuples(
        score_quality(documents(spark, [(1, "text"), (2, None)]), model)
    ) == [(1, 0.5, 1), (2, 0.5, 1)]
    assert score_quality(documents(spark, []), model).collect() == []
