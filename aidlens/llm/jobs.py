"""Jobs that apply the corpus operators to the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.llm import pii_patterns
from aidlens.llm.jaccard import jaccard_join
from aidlens.llm.language import fit_language_model, identify_languages
from aidlens.llm.minhash import Forest
from aidlens.llm.mixing import Mixture, mix_sources
from aidlens.llm.multi_index import build_index
from aidlens.llm.packing import Packing, pack_documents
from aidlens.llm.pii import bootstrap_tagger, find_personal_data
from aidlens.llm.quality import fit_grade_model, grade_documents
from aidlens.llm.rows import sample_by_hash
from aidlens.llm.simhash import BlockTables, fingerprint_texts, with_near_counts
from aidlens.llm.tables import read_corpus_table
from aidlens.llm.token_store import read_documents, write_token_store
from aidlens.operators.counting import broadcast_if_small
from aidlens.sources.tables import repartition_small_scan
from aidlens.sources.workspace import checkpoint_counted, new_temp_path

TOXIC, POOR, GOOD = range(3)


def is_held_out() -> Column:
    """Check whether a document is in the deterministic 20% holdout set, which is used only for evaluation.

    Rows with a null `doc_id` are in neither the training set nor the holdout set.
    """
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect personally identifiable information (PII) in all documents.

    Returns one row per document with the span count for each pattern, a hash of those spans, and all spans (including
    the tagger's) formatted as `kind:start:end`.
    """
    documents = read_corpus_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return find_personal_data(
        repartition_small_scan(documents), bootstrap_tagger(documents)
    ).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii_patterns.KINDS
        ],
        F.sha2(format_spans(filter_spans(*pii_patterns.KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, forest: Forest = Forest()
) -> DataFrame:
    """Cluster all documents into classes of exact and near duplicates.

    Returns one row per document with its class ID, match count, class size and whether it is the class representative.
    """
    texts = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return jaccard_join(repartition_small_scan(texts), forest).classes()


def fingerprint_neighbours(
    spark: SparkSession, data_dir: str, tables: BlockTables = BlockTables()
) -> DataFrame:
    """Compute each document's SimHash fingerprint and count the other documents with a similar fingerprint."""
    return with_near_counts(
        fingerprint_texts(read_corpus_table(spark, data_dir, "documents")), tables
    )


def nearest_neighbours(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    query_every: int = 100,
    recall: float = 0.98,
) -> DataFrame:
    """Index all embeddings and find the nearest neighbours of those whose ID is divisible by `query_every`.

    The search depth is calibrated against brute-force search to reach the target recall. Returns one row per neighbour.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = build_index(vectors)
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return index.search(queries, k, index.candidates_for(queries, k, recall))


def quality_grades(
    spark: SparkSession, data_dir: str, max_ratings: int = 8000
) -> DataFrame:
    """Grade all documents as 0 (toxic), 1 (poor) or 2 (good) with a model trained on up to `max_ratings` labels.

    Returns one row per document with its expected grade, the probability that it is good and the resulting `keep` flag.
    A row of the `labels` table is used only if it determines the grade and its document is not in the holdout set.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    non_toxic_grade = F.when(F.col("quality") == 0, POOR).when(
        F.col("quality") == 1, GOOD
    )
    grade = F.when(F.col("toxic") == 1, TOXIC).when(
        F.col("toxic") == 0, non_toxic_grade
    )
    ratings = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", grade.alias("grade"))
    )
    ratings, n_ratings = checkpoint_counted(ratings.dropna().distinct())
    sampled = sample_by_hash(
        ratings, F.xxhash64("doc_id", "grade"), n_ratings, max_ratings
    )
    model = fit_grade_model(
        documents.join(broadcast_if_small(sampled, max_ratings), "doc_id"), max_ratings
    )
    graded = grade_documents(repartition_small_scan(documents), model, GOOD)
    return graded.select("doc_id", "expected_grade", "tail_probability", "keep")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document with a model trained on the non-holdout documents.

    Returns one row per document with its holdout flag, predicted language, the fraction of words in that language and
    the number of language switches between consecutive words.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        repartition_small_scan(documents),
        fit_language_model(documents.filter(~is_held_out())),
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "n_switches"
    )


def token_store_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    end_id: int = 1,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write the token IDs of all documents as wavelet-matrix shards and read them back.

    Returns one row per stored document with its start offset in the corpus, token count and token checksum.
    """
    path = output_dir or new_temp_path(spark, "token_store")
    write_token_store(
        read_corpus_table(spark, data_dir, "documents"), path, end_id, tokenizer
    )
    return read_documents(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    end_id: int = 2,
    packing: Packing = Packing(),
    tokenizer: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences with balanced training cost.

    Returns one row per document chunk with its offsets in the document and the sequence, its checksum and its cost.
    """
    chunks = pack_documents(
        repartition_small_scan(read_corpus_table(spark, data_dir, "documents")),
        end_id,
        packing,
        tokenizer,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "cost",
    )


def source_mix(
    spark: SparkSession, data_dir: str, mixture: Mixture = Mixture()
) -> DataFrame:
    """Mix all document sources according to their target weights.

    Returns one row per document with its word count, its source's size and target, the words sampled and their shards.
    """
    return mix_sources(read_corpus_table(spark, data_dir, "documents"), mixture).usage()


JOBS = {
    job.__name__: job
    for job in (
        *(
            personal_data_report,
            near_duplicate_classes,
            fingerprint_neighbours,
            nearest_neighbours,
        ),
        *(
            quality_grades,
            language_predictions,
            token_store_build,
            packed_pieces,
            source_mix,
        ),
    )
}
