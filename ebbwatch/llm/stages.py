"""Pipeline stages from raw documents to packed training sequences, each taking (spark, documents, data_dir).

Every stage except the last filters rows and preserves the input columns. Null, empty and long texts,
duplicate rows and empty tables are handled by each stage's underlying operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbwatch.llm.decontamination import detect_contamination
from ebbwatch.llm.frames import nest_columns, unnest_columns
from ebbwatch.llm.jaccard_join import JoinSettings, drop_near_duplicates
from ebbwatch.llm.language_id import identify_languages, train_language_profiles
from ebbwatch.llm.packing import pack_pieces
from ebbwatch.llm.quality import train_quality_model, score_quality
from ebbwatch.llm.queries import SEQUENCE_LIMITS, build_document_pieces, read_table

# Low enough to keep texts that mix two or three known languages.
MIN_LANGUAGE_SCORE = 0.3


def keep_good_quality(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Train a quality classifier on the input and drop the documents it rejects, including those without words."""
    model = train_quality_model(documents.select("doc_id", "text"))
    return unnest_columns(
        score_quality(_nest_with_text(documents), model).filter("keep"), []
    )


def keep_known_languages(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that have no letters or do not confidently match a language seen in the labelled rows.

    Filtering uses the prediction rather than the document's own label, which may be null. If no language
    profile can be trained, all documents containing a letter are kept.
    """
    profiles = train_language_profiles(documents.select("doc_id", "text", "lang"))
    if not profiles.languages:
        return documents.filter(col("text").rlike(r"\p{L}"))
    predictions = identify_languages(_nest_with_text(documents), profiles)
    return unnest_columns(predictions.filter(col("score") >= MIN_LANGUAGE_SCORE), [])


def keep_one_of_each_group(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate at Jaccard similarity >= 0.8 on five-word shingles, keeping the lowest id in each cluster."""
    return drop_near_duplicates(documents, JoinSettings(shingle_words=5, threshold=0.8))


def keep_uncontaminated(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `data_dir`."""
    annotated = detect_contamination(
        _nest_with_text(documents), read_table(spark, data_dir, "benchmark")
    )
    return unnest_columns(annotated.filter("NOT contaminated"), [])


def pack_for_training(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Split documents into pieces of token ids and assign each piece to a training sequence."""
    return pack_pieces(build_document_pieces(documents), SEQUENCE_LIMITS)


def _nest_with_text(documents: DataFrame) -> DataFrame:
    return nest_columns(documents, text=col("text"))
