"""Schemas and reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from aidlens.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema; columns missing from the files are read as null."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
