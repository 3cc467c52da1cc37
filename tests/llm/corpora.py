"""Small test corpora. All texts, both valid and malformed, are synthetic."""

from collections.abc import Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests import support
from tillwise.llm.queries import TABLE_SCHEMAS
from tillwise.operators.columns import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "word",
    "It's ÉTÉ: ΟΔΟΣ İstanbul STRAßE e\u0301 ﬁn 2024-01-05 ½ ٣",
    "a\xa0b\u3000c\x85d\x1ce\x00f\u200bg",
    "😀👩\u200d👩\u200d👧 漢字かな 한글",
    "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> <|endoftext",
    "aaaaaaa abababab ======== !!! ... we'll 'S  \n\n\n   end  ",
]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "id",
    "hash",
    "owner",
    "shard",
    "draw",
    "label",
    "a.b `c`",
]


def generate_prose(
    rng: Random, num_words: int, syllables: str = "ka lo mi ne tu ra si po de vu"
) -> str:
    """Generate sentences of random words built from the given syllables."""
    syllable_pool = syllables.split()
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        + rng.choice(separators)
        for _ in range(num_words)
    ).strip()


def words_of(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return (text or "").encode().lower().split()


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_local_dataframe(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns with conflicting names, which operators must ignore without failing."""
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def preserves_conflicting_columns(df: DataFrame) -> bool:
    """Return whether the default columns from :func:`with_conflicting_columns` are unchanged."""
    return all(
        row[name] == "mine" for row in df.collect() for name in CONFLICTING_COLUMNS
    )


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write the given rows as Parquet corpus tables. Unspecified tables are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the DuckDB result of ``sql`` on the corpus tables in ``data_dir``."""
    support.assert_matches_sql(df, sql, data_dir, TABLE_SCHEMAS)
