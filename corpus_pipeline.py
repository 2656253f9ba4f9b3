"""Filter, deduplicate and tokenize raw documents into training-ready token IDs.

The source directory contains `documents`, `labels` and `benchmark`. Filters run before tokenization, so dropped
documents are never encoded. Each stage is checkpointed to shared storage and read back, so losing an executor only
requires recomputing part of one stage.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared corpus_pipeline.py hdfs:///corpus hdfs:///tokens
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import bpe, decontamination, exact_dedup, quality, simhash
from marketlens.llm.corpus import read_corpus
from marketlens.llm.vocabularies import load_vocabulary
from marketlens.session import build_session
from marketlens.sources.scratch import Scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the source's labels."""
    return quality.drop_low_quality(docs, quality.corpus_quality_model(spark, sf_dir))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical after whitespace normalization, keeping the smallest ID."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 3)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of the 5-word shingles of any benchmark item."""
    return decontamination.drop_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, token count, and digests of the IDs and of the decoded text."""
    return bpe.encode_with_audit(docs, load_vocabulary(bpe.TOKENIZER_FILE))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order over all documents, passing each stage's output to the next.

    Every stage processes the full text, regardless of length, and treats null text as empty. Filters preserve their
    input columns, regardless of names and nulls. Deduplication prefers non-null IDs and collapses identical rows into
    one. Empty input produces empty output.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir), replacing=docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder that holds each input table as <name>.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
