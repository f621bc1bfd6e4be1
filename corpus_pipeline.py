"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the last return
the `documents` schema, so stages can be skipped or run independently.

Every stage processes texts without truncation and returns no rows for empty input. All but the last pass extra
columns through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.llm.jaccard import jaccard_join
from aidlens.llm.language import fit_language_model, filter_by_language_score
from aidlens.llm.mixing import Mixture, mix_sources
from aidlens.llm.packing import pack_documents
from aidlens.llm.pii import bootstrap_tagger, redact_personal_data
from aidlens.llm.tables import read_corpus_table
from aidlens.sources.outputs import OutputFolder
from aidlens.sources.tables import repartition_small_scan

END_ID = 2


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters, or in which no language accounts for at least half of the words.

    Null and empty texts are dropped. Rows with a null `lang` are scored but excluded from training, so the result is
    empty if no row is labelled. Duplicate rows are kept or dropped together; nulls in other columns have no effect.
    """
    return filter_by_language_score(
        repartition_small_scan(docs), fit_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, linked by Jaccard similarity >= 0.8 on five-word shingles.

    Null IDs sort last and ties are broken by hash, so duplicate rows are reduced to one. Null and blank texts never
    match and are all kept; nulls in other columns have no effect.
    """
    return jaccard_join(docs).one_of_each_class()


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars`.

    All rows are kept, including duplicates. Overlapping spans are merged. Empty and null texts are unchanged, and a
    null text has a null `n_chars`; nulls in other columns have no effect.
    """
    redacted = redact_personal_data(docs, bootstrap_tagger(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights, and shuffle them into shards.

    A null source is treated as its own source, and null and blank texts are dropped. Duplicate rows and rows with a
    null ID count as separate documents, ordered by a seeded hash.
    """
    return mix_sources(docs, Mixture(whole_documents=True)).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token IDs of each document occurrence into cost-balanced sequences, returning one row per chunk.

    Null and empty texts yield only the end token, and long texts are split. Duplicate rows are numbered by `copy`,
    rows with a null ID are also packed, and length ties are broken by hash. Only `doc_id` and `text` are used.
    """
    return pack_documents(docs, END_ID)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("pii", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each output as Parquet under the stage name for the next stage to read."""
    output = OutputFolder(spark, output_dir, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.write_table(name, stage(spark, docs, sf_dir))
    return docs
