"""Jobs that run each corpus operator on a full input table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import mixing, quality, secret_scan, tokens
from rollbook.llm.corpus import measure_corpus, read_table, select_texts
from rollbook.llm.embedding_dedup import find_embedding_duplicates
from rollbook.llm.exact_dedup import find_exact_duplicates
from rollbook.llm.jaccard_join import jaccard_join
from rollbook.llm.packing import pack_pieces
from rollbook.llm.page_archive import archive_pages, read_archived_pages
from rollbook.llm.sharding import assign_shards
from rollbook.llm.substring_dedup import remove_duplicate_substrings
from rollbook.session import new_folder

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0
SEQUENCE_TOKENS = 2_048
BYTES_PER_TOKEN = 4
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
SOURCE_WEIGHTS = (5, 2, 1)


def page_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive ``pages`` and read back each page's payload size, digest, record type and revisit target."""
    archive_dir = new_folder(spark, "archive")
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archived_pages(spark, archive_dir).select(
        "page_id",
        F.coalesce(F.length("payload"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "identity"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), with_ids=False)


def pack_documents(
    docs: DataFrame, with_ids: bool = True, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize, chunk and pack ``docs``. Token ids are shuffled and returned only if ``with_ids`` is set."""
    corpus_size = measure_corpus(docs)
    tokenizer_path = tokens.resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    docs = tokens.coalesce_for_tokenization(docs, corpus_size.bytes)
    chunks_df = tokens.tokenize_and_split(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, by_word=True
    )
    chunks_df = chunks_df.withColumn("ids_crc32", F.crc32("ids"))
    estimated_chunks = corpus_size.rows + corpus_size.bytes // (
        BYTES_PER_TOKEN * SEQUENCE_TOKENS
    )
    return pack_pieces(
        chunks_df if with_ids else chunks_df.drop("ids"),
        SEQUENCE_TOKENS,
        estimated_chunks,
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and connected component at a cosine similarity threshold of 0.9."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by rule, a digest of the rule spans, and all rule and model spans."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.train_secret_model(secret_scan.bootstrap_samples(docs))
    rule_kinds = [rule.kind for rule in secret_scan.RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return secret_scan.find_secrets(docs, model).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        F.sha2(format_spans(filter_spans(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and co-locating identical texts where they fit."""
    records_df = select_texts(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.octet_length("text").cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    return assign_shards(records_df, "text_hash", NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A third of the documents are ``held_out`` from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    scores_df = quality.score_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    return scores_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Train a model to predict ``labels.quality``, excluding the holdout set."""
    return quality.train_quality_model(
        docs, labels.filter(~_is_held_out()).selectExpr("doc_id", "quality AS label")
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier and return per-document removal stats and a digest of what remains."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, count_links: bool = False
) -> DataFrame:
    """Return each document's connected component, using five-word shingles and a Jaccard threshold of 0.75.

    ``count_links`` adds per-document link counts, at a cost quadratic in the size of the largest near-duplicate group.
    """
    return jaccard_join(
        read_table(spark, data_dir, "documents"), count_links=count_links
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix, cycling source weights 5, 2 and 1."""
    return mixing.mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).documents
