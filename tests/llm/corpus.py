"""Small synthetic corpora for tests."""

from functools import cache
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aidlens.llm.tokens import read_tokenizer

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "north": "sk ij ø vo ld ka ta ne ør hj".split(),
    "south": "ci ón ll ma que ta ne ez ra ño".split(),
    "east": "ко ни ст ва ро жи ле то да мы".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row row_id key size copy copies count label lot shard words score spans fingerprint cell a.b".split()


def generate_text(rng: Random, n_words: int, language: str = "north") -> str:
    """Generate sentences of random synthetic words."""
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate IDs and rows."""
    rng = Random(0)
    duplicate_row = (9004, generate_text(rng, 40), "north", "b")
    return [
        (9000, None, "north", "a"),
        (9001, "", None, None),
        (9002, " \n\t ", "north", "a"),
        (9003, generate_text(rng, 40_000), "north", "a"),
        *[duplicate_row] * 3,
        (9005, generate_text(rng, 30), None, "b"),
        (9005, generate_text(rng, 30), "north", None),
        (None, generate_text(rng, 20), "north", "a"),
        (None, None, None, None),
        (-7, "123 ... 😀", "north", "b"),
        (9006, "k" * 5000, "north", "b"),
    ]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 2) -> DataFrame:
    """Create a DataFrame from tuples of ID, text and, optionally, language and source."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add map-typed columns whose names collide with the operators' internal columns or require quoting."""
    return df.select(
        "*",
        *[
            F.create_map(F.lit("own"), F.lit(name)).alias(name)
            for name in CONFLICTING_COLUMNS
        ],
    )


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


def tokenize(text: str | None, end_id: int) -> list[int]:
    """Return the token IDs of the full text, followed by `end_id`."""
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, end_id]
