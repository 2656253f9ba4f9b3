"""Exact deduplication by a tree merge of sorted digest runs, using only built-in Spark functions.

Each input partition writes one sorted run of text digests. The runs are then merged in binomial rounds: a partition
exchanges entries only with partitions whose ids differ from its own in one digit, and merges what it receives. Every
level keeps one entry per text, with the smallest id and the duplicate count so far. Entries are routed by digest, so
there are as many trees as partitions and the load is balanced across their roots. No matter how many duplicates a
text has, a task merges at most `fan_in` runs.

To guard against hash collisions, entries merge at each level only if their length and a second, independent hash also
match, and at the end the texts in every group are compared byte for byte.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_replace,
    sha2,
    spark_partition_id,
    unhex,
    xxhash64,
)

from marketlens.llm.corpus import read_corpus
from marketlens.llm.selection import filter_kept_rows, lookup_join, precedence, row_key
from marketlens.operators.joins import skew_join
from marketlens.operators.sizes import get_shuffle_partitions
from marketlens.sources.scratch import Scratch

FAN_IN = 8

_DIGEST_COLUMNS = ("sha256", "length", "second_hash")


class DigestCollisionError(RuntimeError):
    """Two different texts have the same hashes and length, so one would be wrongly dropped as a duplicate."""


def _normalise_text(text_column: str) -> Column:
    return regexp_replace(
        coalesce(text_column, lit("")), r"[\x20\x09-\x0D]+", " "
    ).alias("text")


def _digest(text: str) -> list[Column]:
    parts = (unhex(sha2(text, 256)), octet_length(text), xxhash64(text))
    return [part.alias(name) for part, name in zip(parts, _DIGEST_COLUMNS)]


def merge_runs(runs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Merge entries (`run`, digest columns, `precedence`) into one row per digest with `leader` and `group_size`.

    Each round replaces one base-`fan_in` digit of an entry's run number with that digit of its digest's final run.
    """
    if fan_in < 2 or fan_in & (fan_in - 1):
        raise ValueError("fan_in must be a power of two, at least 2")
    num_bits = max((get_shuffle_partitions(runs) - 1).bit_length(), 1)
    num_partitions = 1 << num_bits
    run = col("run") % num_partitions
    final_run = pmod(F.hash("sha256"), num_partitions)
    runs = runs.select(
        "run",
        *_DIGEST_COLUMNS,
        col("precedence").alias("leader"),
        lit(1).alias("group_size"),
    )
    for shift in range(0, num_bits, fan_in.bit_length() - 1):
        digit_mask = ((fan_in - 1) << shift) % num_partitions
        next_run = run.bitwiseAND(~digit_mask).bitwiseOR(
            final_run.bitwiseAND(digit_mask)
        )
        shuffled = runs.withColumn("run", next_run).repartitionById(
            num_partitions, "run"
        )
        # Spark computes the min of a struct with a sort-based aggregation, so the output is the next sorted run.
        aggregations = (
            F.min("leader").alias("leader"),
            F.sum("group_size").alias("group_size"),
        )
        runs = shuffled.groupBy("run", *_DIGEST_COLUMNS).agg(*aggregations)
    return runs.drop("run")


def _check_digest_collisions(
    docs: DataFrame, duplicates: DataFrame, id_column: str, text_column: str
) -> None:
    """Raise if different texts among the duplicates share a digest. Each task shuffles only one copy of each text."""
    hashed = docs.select(id_column, xxhash64(text_column), text_column).toDF(
        "id", "text_hash", "text"
    )
    with Scratch(docs.sparkSession) as scratch:
        hashes = scratch.keep(duplicates.select("row_key.text_hash").distinct())
        duplicate_docs = lookup_join(
            hashed, hashes, "text_hash", "left_semi", spread_by="id"
        )
        distinct_texts = duplicate_docs.select(_normalise_text("text")).distinct()
        collision = (
            distinct_texts.groupBy(*_digest("text"))
            .count()
            .filter(col("count") > 1)
            .first()
        )
    if collision:
        raise DigestCollisionError(
            f"different texts share the digest {collision.sha256.hex()}"
        )


def _flag_duplicates(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    scratch: Scratch,
    fan_in: int = FAN_IN,
    compare: bool = True,
) -> DataFrame:
    texts = docs.select(
        row_key(id_column, text_column),
        precedence(id_column),
        _normalise_text(text_column),
    )
    entries = texts.select(
        spark_partition_id().alias("run"), *_digest("text"), "row_key", "precedence"
    )
    runs = scratch.keep(entries.sortWithinPartitions(*_DIGEST_COLUMNS))
    duplicate_groups = scratch.keep(
        merge_runs(runs, fan_in).filter(col("group_size") > 1)
    )
    joined = skew_join(runs, duplicate_groups, _DIGEST_COLUMNS, "left")
    if compare:
        _check_digest_collisions(
            docs, joined.filter(col("leader").isNotNull()), id_column, text_column
        )
    representative = coalesce("leader", "precedence")
    return joined.select(
        "row_key",
        representative["id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (representative["place"] == col("precedence.place")).alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
    )


def find_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Return `doc_id`, `keep_id` (the id of the group's kept row), `group_size`, `kept` and `text_sha256` per row.

    Texts of any length are duplicates if they are identical after collapsing each run of ASCII whitespace to one
    space; null is treated as empty. Exactly one row per group is kept: the one with the smallest id, nulls last, with
    ties broken by read order. Repeated rows are each returned and counted. Other columns are ignored, and empty input
    gives empty output.

    The options are `fan_in`, and `compare=False` to skip the collision check and avoid a second scan of the texts.
    """
    flagged = _flag_duplicates(
        docs, id_column, text_column, Scratch(docs.sparkSession), **options
    )
    return flagged.select(col("row_key.id").alias("doc_id"), *flagged.columns[1:])


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, preserving all input columns regardless of their names."""
    with Scratch(docs.sparkSession) as scratch:
        return filter_kept_rows(
            docs,
            _flag_duplicates(docs, id_column, text_column, scratch, **options),
            id_column,
            text_column,
        )


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Map every document in the corpus to the document kept from its exact-duplicate group."""
    return find_exact_duplicates(read_corpus(spark, source, "documents"))
