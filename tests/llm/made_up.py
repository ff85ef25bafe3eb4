"""Small test inputs for the corpus operators. All prose, low-quality and corrupted text is synthetic."""

import re
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartlake.llm.tables import SCHEMAS
from chartlake.runtime import create_small_table

_SYLLABLES = (
    "an ble ca do en fi go ha in ju ka lé mo nu or pi que ra sü ti un ve wo ya".split()
)
_FUNCTION_WORDS = "the of and to a in is it".split()

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two words",
        "two  WORDS\n",
        "\n\na\n \na\na \n",
        "a a a a a a",
    ),
    *(
        "É é İ ß",
        "no\xa0break space\x1c\x85",
        "梦 梦梦 🎻\U000e0041",
        "\0",
        "a|b <c> #1 & 100% *$",
        "▁mark ▁",
    ),
]


def generate_prose(seed: int, num_words: int) -> str:
    rng = Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    separators = rng.choices([" ", ", ", ". ", ".\n"], [86, 6, 6, 2], k=num_words)
    return "".join(generate_word() + separator for separator in separators).strip()


def generate_low_quality_text(seed: int, num_words: int) -> str:
    """Generate symbol-heavy, menu-like or all-caps text, depending on the seed."""
    words = generate_prose(seed, num_words).split()
    return (
        " ".join(f"{word}%%%" for word in words),
        " | ".join(words),
        "!! ".join(words).upper(),
    )[seed % 3]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply `num_edits` random word substitutions, deletions or insertions."""
    rng, words = Random(seed), text.split()
    for i in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[position : position + num_deleted] = [f"edit{seed}x{i}"] * num_inserted
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential ids starting at 0."""
    return create_small_table(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("mine") for name in column_names.split()})


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables as Parquet. Tables that are not provided are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
