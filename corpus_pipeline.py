"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All but the last preserve
their input columns. The operators in `quotemill.llm` document how they handle nulls, ties and duplicates; empty input
produces empty output at every stage.

    python corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from quotemill.llm import queries
from quotemill.llm.frames import unwrap_doc
from quotemill.llm.line_dedup import dedup_lines
from quotemill.llm.near_dedup import drop_near_duplicates
from quotemill.llm.packing import pack_pieces
from quotemill.llm.tables import read_table
from quotemill.llm.toxicity import drop_toxic
from quotemill.session import build_session, scratch_folder
from quotemill.sources.storage import Storage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labelled data in ``sf_dir``. Keep null and empty texts."""
    return drop_toxic(docs, queries.train_toxicity_lexicon(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute ``n_chars`` for modified texts.

    Documents left without words by deduplication are dropped. Those that were already blank are kept.
    """
    deduped_df = dedup_lines(docs.select("doc_id", "text", struct("*").alias("doc")))
    is_modified = "n_copied_lines + n_similar_lines > 0"
    length_update = (
        {"n_chars": f"IF({is_modified}, length(text), doc.n_chars)"}
        if "n_chars" in docs.columns
        else {}
    )
    return unwrap_doc(
        deduped_df.filter(rf"NOT ({is_modified}) OR text RLIKE '\\S'"),
        text="text",
        **length_update,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster with 80% five-word shingle similarity, and all those without words."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard mixture weights, emitting each document zero to three times. Copies keep their id."""
    return queries.build_standard_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, into chunks with their positions in 4,096-token sequences."""
    return pack_pieces(queries.build_standard_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def _validate_or_record_inputs(storage: Storage, output: str, docs: DataFrame) -> None:
    """Record a hash of the input file paths in ``output``, or raise if a different hash is already recorded."""
    marker = f"{output}/_INPUT"
    digest = hashlib.sha256("\n".join(sorted(docs.inputFiles())).encode()).hexdigest()
    if not storage.exists(marker):
        storage.publish_text(marker, digest)
    elif storage.read_text(marker) != digest:
        raise ValueError(
            f"{output} holds the stages of other documents; choose a new folder"
        )


def _resolve_stage_dir(storage: Storage, base_path: str) -> str:
    """Return the first of ``name``, ``name.2``, ``name.3``, ... that is complete or does not exist."""
    path, attempt = base_path, 1
    while storage.exists(path) and not storage.exists(f"{path}/_SUCCESS"):
        attempt += 1
        path = f"{base_path}.{attempt}"
    return path


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run `STAGES` on the documents in ``sf_dir``, materializing each result as Parquet for the next stage.

    Results go to subdirectories of ``output``, which defaults to a scratch directory. Completed stages are skipped, so
    an interrupted run resumes; an output directory created from different input files is rejected. Nothing is
    overwritten or deleted: if ``mixing`` is partially written, the next attempt writes ``mixing.2``.
    """
    output = output or scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    storage = Storage(spark, output)
    _validate_or_record_inputs(storage, output, docs)
    for name, stage in STAGES:
        path = _resolve_stage_dir(storage, f"{output}/{name}")
        if not storage.exists(path):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "input", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder that gets a subfolder for each stage"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.input, arguments.output)
