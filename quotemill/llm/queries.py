"""Predefined corpus queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.sql import literal, aliased_columns, with_columns
from quotemill.llm import mixing, packing, personal_data, quality, sharding, toxicity
from quotemill.llm.embedding_dedup import find_near_duplicate_vectors
from quotemill.llm.line_dedup import dedup_lines
from quotemill.llm.near_dedup import find_near_duplicates
from quotemill.llm.tables import read_table, get_tokenizer_path
from quotemill.llm.token_counts import count_tokens
from quotemill.session import materialize

SOURCE_WEIGHTS = (1, 2, 3)
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
NUM_SHARDS = 40

TEXT_BYTES = "bigint(coalesce(octet_length(text), 0))"

# Hold out 20% of the ids from training so they can be used for evaluation.
IS_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def build_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix with as many words as ``docs``, source weights 1, 2, 3, 1, ... and at most three epochs per source."""
    return mixing.mix_sources(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS), max_epochs=3
    )


def build_standard_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` into pieces that fit in one sequence, and add a checksum of each piece's token ids."""
    pieces = packing.tokenize_into_pieces(
        docs,
        get_tokenizer_path("word_bpe_49k.json"),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return with_columns(pieces, ids_crc32="crc32(ids)")


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Train a toxicity lexicon on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")
    return toxicity.learn_lexicon(read_table(spark, data_dir, "documents"), labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document, along with its source's target."""
    return build_standard_mix(read_table(spark, data_dir, "documents")).ledger()


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document, and flag documents over the 512-token limit."""
    with_counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path("byte_bpe_50k.json"),
    )
    return with_counts.selectExpr(
        "doc_id",
        f"{TEXT_BYTES} AS n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bits and results under the base and standard policies."""
    evaluated = quality.apply_policy(
        quality.with_quality_metrics(read_table(spark, data_dir, "documents")),
        quality.STANDARD_POLICY,
    )
    base_failed = (
        f"failure_bits & {quality.policy_mask(quality.BASE_POLICY)} <> 0 AS base_failed"
    )
    main_metrics = quality.METRIC_COLUMNS[:5]
    extra_metrics = quality.METRIC_COLUMNS[5:]
    return evaluated.selectExpr(
        "doc_id",
        *main_metrics,
        base_failed,
        "kept",
        "failure_bits",
        "policy",
        *extra_metrics,
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each quality rule affects the number of documents and words kept under each policy."""
    return quality.compute_rule_ablations(
        quality.with_quality_metrics(read_table(spark, data_dir, "documents"))
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's number of matches at cosine similarity >= 0.9, and its connected component."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of each document piece after best-fit packing into 4,096-token sequences."""
    return packing.pack_pieces(
        build_standard_pieces(read_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using three-word shingles and Jaccard similarity >= 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it is in the holdout set."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"),
        train_toxicity_lexicon(spark, data_dir),
    )
    return scored.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        "predicted",
        "size(hits) AS n_hits",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of its base spans."""
    docs_with_spans = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    counts = {
        f"n_{kind}": f"bigint(size(filter(base, span -> span.kind = {literal(kind)})))"
        for kind in personal_data.BASE_PII_KINDS
    }
    digest = f"sha2({personal_data.format_spans('base')}, 256)"
    with_base = with_columns(
        docs_with_spans, base="filter(spans, span -> span.is_base)"
    )
    return with_base.select(
        "doc_id",
        *aliased_columns(
            **counts, base_sha256=digest, spans=personal_data.format_spans("spans")
        ),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 3 of an earlier line, and count the lines removed from each document."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard with 41. The shard key is ``doc_id``."""
    records = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"{TEXT_BYTES} + 16 AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'key' AS law",
    )
    sharded = sharding.assign_shards(materialize(records), NUM_SHARDS)
    return sharded.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", NUM_SHARDS + 1)
    )
