from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.brute_force import (
    cluster_by_jaccard,
    count_tokens_per_sequence,
    compute_source_targets,
    words,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    columns,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_rows_equal, make_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def run_pipeline_stages(spark, data_dir, rows, labels):
    """Run the pipeline and return the output table of each stage."""
    documents(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    packed_df = corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    stage_outputs = [
        pq.read_table(f"{data_dir}/out/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    assert packed_df.count() == len(stage_outputs[-1])
    assert all(
        output.column_names == documents(spark, [], SCHEMA).columns
        for output in stage_outputs[:-1]
    )
    return stage_outputs


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("rollbook.llm.quality.STEPS_PER_ROUND", 500)
    clean = [generate_text(n, 80) for n in range(120)] + [generate_text(-1, 3_000)]
    # Synthetic texts, deliberately corrupted for this test.
    low_quality = [text.upper().replace(" ", "!! ") for text in clean[:40]]
    duplicates = [text + "\n" for text in clean[:10]] + [
        apply_random_edits(text, 1, 1) for text in clean[5:20]
    ]
    sources = ("a", "b", "c", None)
    rows = [
        (n, text, None, sources[n % 4], None)
        for n, text in enumerate(clean + low_quality + duplicates + EDGE_CASE_TEXTS)
    ]
    labels = [(n, int(n < len(clean))) for n in range(0, len(clean + low_quality), 2)]
    *filtered, packed = run_pipeline_stages(
        spark,
        tmp_path,
        [*rows, rows[50], (None, generate_text(-2, 80), None, "a", None)],
        labels,
    )
    accepted, exact_deduped, near_deduped, mixed = (
        columns(stage, "doc_id", "text", "source") for stage in filtered
    )

    assert (
        set(clean + duplicates)
        <= {text for _, text, _ in accepted}
        <= set(clean + duplicates + EDGE_CASE_TEXTS)
    )
    normalized_texts = {
        "".join(words(text)) for doc_id, text, _ in accepted if doc_id is not None
    }
    assert sorted("".join(words(text)) for _, text, _ in exact_deduped) == sorted(
        normalized_texts
    )
    canonical_ids = [
        doc_id
        for doc_id, _, canonical_id, _ in cluster_by_jaccard(
            [row[:2] for row in exact_deduped]
        )
        if doc_id == canonical_id
    ]
    assert (
        sorted(row[0] for row in near_deduped) == sorted(canonical_ids)
        and len(canonical_ids) <= len(exact_deduped) - 15
    )

    available_tokens, sampled_tokens = (
        Counter(source for _, text, source in stage for _ in words(text))
        for stage in (near_deduped, mixed)
    )
    assert set(mixed) < set(near_deduped) and len(mixed) > len(set(mixed))
    for source, target in compute_source_targets(available_tokens).items():
        assert abs(sampled_tokens[source] - target) <= 128 + max(
            len(words(row[1])) for row in near_deduped if row[2] == source
        )

    first_piece_ids = [
        doc_id for doc_id, piece in columns(packed, "doc_id", "piece") if piece == 0
    ]
    assert sorted(first_piece_ids) == sorted(doc_id for doc_id, *_ in mixed)
    assert (
        max(
            count_tokens_per_sequence(
                columns(packed, "sequence_id", "offset", "length")
            )
        )
        <= 2_048
    )


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        (corpus_pipeline.drop_low_quality, [1, 2, 3, 3, 4, 5, 6, None]),
        (corpus_pipeline.drop_exact_copies, [1, 3, 5, 6]),
        (corpus_pipeline.drop_near_copies, [1, 2, 3, 6]),
        (corpus_pipeline.mix_to_weights, [3, 3, 4, 5, 6]),
        (corpus_pipeline.pack_sequences, [1, 2, 3, 3, 4, 5, *[6] * 98, None]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, stage, ids):
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (4, "a\tb"),
        (5, "A B"),
        (6, "7" * 200_000),
        (None, "no id"),
    ]
    docs_df = documents(spark, [(*row, None, None, None) for row in rows], SCHEMA)
    make_df(spark, [(3, None), (None, 0)], "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_rows_equal(
        stage(spark, docs_df, str(tmp_path)).select("doc_id"),
        [(doc_id,) for doc_id in ids],
    )


def test_resume_runs_only_incomplete_stages(spark, tmp_path, monkeypatch):
    data_dir = str(tmp_path)
    output_dir = tmp_path / "новый corpus"
    calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs_df, sf_dir):
            calls.append(doc_id)
            if calls == [1, 2]:
                docs_df.write.parquet(f"{output_dir}/without_2")
                (output_dir / "without_2" / "_SUCCESS").unlink()
                raise InterruptedError
            return docs_df.filter(docs_df["doc_id"] != doc_id)

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_drop_stage(1), make_drop_stage(2), make_drop_stage(3)],
    )
    spark.range(5).toDF("doc_id").write.parquet(f"{data_dir}/documents.parquet")
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, str(output_dir))
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, data_dir, str(output_dir))
    for _ in range(2):
        assert_rows_equal(
            corpus_pipeline.run(spark, data_dir, str(output_dir), resume=True),
            [(0,), (4,)],
        )
        assert calls == [1, 2, 2, 3]


def test_empty_input(spark, tmp_path):
    assert not any(map(len, run_pipeline_stages(spark, tmp_path, [], [])))
