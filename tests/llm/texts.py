"""Text data and corpus helpers for tests. All words, insults and addresses are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from marketlens.definitions import build_sql_definition
from marketlens.llm.corpus import SCHEMAS
from tests.support import assert_same_rows

SYLLABLES = {
    "north": "bra kor sten vik hul gran skog fjo dal tor".split(),
    "south": "la mi to ne ri sa lu po ca dé".split(),
    "east": "ми ра зо ку ле на ти во се да".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "two  words",
    "  Padded AND Cased  ",
    "a\x00b \x1c\x85\xa0\u2003\u3000 c",
    "한글 😀😀 e\u0301 İstanbul ß \U0001f9ff\U0010ffff\ufffd ▁a▁▁b",
    "it's 'twas we'll I'M ''s 12,345.6",
    "<|endoftext|> <s>x</s> <unk> a <|endoftext|>'s<|endoftext|><|endoftext",
    "!!! ???",
]

# Column names used by the operators, which may collide with input columns.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "label",
    "score",
    "predicted",
    "kept",
    "keep_id",
    "group_size",
    "row",
    "rows",
    "row_key",
    "precedence",
    "run",
    "sha256",
    "length",
    "text_hash",
    "leader",
    "fingerprint",
    "component_id",
    "root",
    "host",
    "path",
    "address",
    "token",
    "rule",
    "verdict",
    "payload",
    "original",
    "ids",
    "n_tokens",
    "leaks",
    "item_id",
    "found",
    "lang_pred",
)


def generate_text(seed: int, num_words: int = 120, language: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def generate_long_text(seed: int = 0, language: str = "north") -> str:
    """Generate a text that exceeds the worker chunk size."""
    return generate_text(seed, 330_000, language)


def documents(
    spark, texts: list[str | None], doc_ids: list[int | None] | None = None
) -> DataFrame:
    """Create a documents DataFrame. IDs default to a sequence starting at 0."""
    table = pa.table(
        {
            "doc_id": pa.array(doc_ids or range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
    )
    return spark.createDataFrame(table)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: lit(f"own {name}")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in rows.columns
        }
    )


def write_corpus(directory: Path, **tables: list[dict]) -> str:
    """Write the corpus as Parquet and return its directory. Omitted values are null and omitted tables are empty."""
    arrow_types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, arrow_types[data_type])
            for column, data_type in map(str.split, ddl.split(","))
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def read_table_rows(source: str | Path, table: str) -> list[dict]:
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


def assert_matches_sql(
    result_df: DataFrame, query_name: str, source: str | Path
) -> None:
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{source}/{table}.parquet'"
        )
    expected = connection.sql(build_sql_definition(query_name))
    assert result_df.columns == list(expected.columns)
    assert_same_rows(result_df.collect(), expected.fetchall())
