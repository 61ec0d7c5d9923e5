"""Build packed training sequences from raw documents: quality filtering, deduplication, mixing and packing.

Each stage takes the session, the previous stage's output and the input table directory. All stages
but the last return rows from their input with all columns preserved.

Null text is treated as empty and a null source as a separate source; nulls in other columns pass
through. From exact deduplication onward, documents are keyed by id: rows with a null id are dropped
and duplicate rows are reduced to one. Mixing then intentionally upsamples documents under their
original id, and each copy is packed. Texts are never truncated, ties are broken by lowest id, and
empty input produces no sequences.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.corpus import filter_documents_by_id, read_table
from rollbook.llm.exact_dedup import find_exact_duplicates
from rollbook.llm.jaccard_join import jaccard_join
from rollbook.llm.jobs import SOURCE_WEIGHTS, fit_quality_model, pack_documents
from rollbook.llm.mixing import mix_sources, materialize_mix
from rollbook.llm.quality import filter_by_quality
from rollbook.session import new_folder
from rollbook.sources.files import Folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on labelled documents and filter with it. Drops nothing if there are no labels."""
    return filter_by_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest. Null and blank texts form one group."""
    return filter_documents_by_id(docs, find_exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by shingle similarity and keep each cluster's lowest id. Texts with no words are kept."""
    return filter_documents_by_id(
        docs, jaccard_join(docs, count_links=False).filter("doc_id = component_id")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample whole documents to match the source weights. Texts with no words are dropped."""
    return materialize_mix(docs, mix_sources(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, sequence and offset. Empty text yields one token."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, location: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output as a Parquet table under ``location``.

    Reusing a previous run's location is an error unless you ``resume`` that run on the same input.
    On resume, completed stages are read instead of recomputed. An incomplete stage is rewritten next to
    its partial output, as ``<stage>-2`` and so on.
    """
    folder = Folder(spark, location or new_folder(spark, "corpus"))
    if not resume and any(folder.exists(name) for name, _ in STAGES):
        raise FileExistsError(
            f"{folder.path} holds an earlier run. Resume it, or choose a new location."
        )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table_name = _resolve_stage_table_name(folder, name)
        if not folder.exists(table_name):
            stage(spark, docs, sf_dir).write.parquet(f"{folder.path}/{table_name}")
        docs = spark.read.parquet(f"{folder.path}/{table_name}")
    return docs


def _resolve_stage_table_name(folder: Folder, stage_name: str) -> str:
    """Return the name of the stage's completed table, or the next unused name if there is none."""
    candidates = itertools.chain(
        [stage_name], (f"{stage_name}-{attempt}" for attempt in itertools.count(2))
    )
    return next(
        name
        for name in candidates
        if folder.exists(f"{name}/_SUCCESS") or not folder.exists(name)
    )
