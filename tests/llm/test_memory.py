import tracemalloc

import numpy as np
import pyarrow as pa

from rollbook.llm import jobs, quality, tokens
from rollbook.llm.subwords import NUM_BUCKETS, Features
from tests.llm.samples import documents, generate_text

# About 1 MB of synthetic text in which every word is unique.
RARE_WORDS = [
    " ".join(f"wörd{text:03}{word:03}" for word in range(900)) for text in range(100)
]


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_feature_extraction_memory_is_bounded_for_large_vocabulary():
    batch = pa.array(RARE_WORDS)
    values = np.random.default_rng(0).normal(size=NUM_BUCKETS)
    expected_means = [
        Features.of(pa.array([text])).mean(values)[0] for text in RARE_WORDS
    ]
    means, peak_bytes = measure_peak_memory(lambda: Features.of(batch).mean(values))
    assert means.tolist() == expected_means
    assert peak_bytes < 2 * Features.of(batch).subwords.nbytes


def test_averaging_does_not_load_all_models_at_once():
    base_model = quality.QualityModel.untrained()
    shards = range(15, -1, -1)
    models = [
        quality.QualityModel(
            base_model.embeddings + shard, base_model.output, base_model.bias
        ).to_bytes()
        for shard in shards
    ]
    shard_models = pa.table({"shard": shards, "model": models})
    averaged, peak_bytes = measure_peak_memory(
        lambda: quality._average_models(shard_models)
    )
    assert (
        quality.QualityModel.from_bytes(averaged["model"][0].as_py()).embeddings == 7.5
    ).all()
    assert peak_bytes < shard_models.nbytes / 2


def test_tokenization_task_releases_word_cache_memory(spark, monkeypatch):
    docs = documents(spark, [])
    allocated_at_release = []
    batch = pa.record_batch({"doc_id": [1], "text": [generate_text(1, 5_000)]})

    class FakeMemoryPool:
        def release_unused(self):
            allocated_at_release.append(pa.total_allocated_bytes())

    monkeypatch.setattr(type(docs), "mapInArrow", lambda df, task, schema: task)
    monkeypatch.setattr(pa, "default_memory_pool", FakeMemoryPool)
    task = tokens.tokenize_and_split(
        docs, tokens.resolve_tokenizer_path(jobs.TOKENIZER), 2_048, 0, by_word=True
    )
    assert sum(map(len, task(iter([batch])))) > 1
    assert allocated_at_release and allocated_at_release[-1] <= allocated_at_release[
        0
    ] < max(allocated_at_release)
