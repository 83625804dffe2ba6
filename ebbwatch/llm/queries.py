"""Queries that apply each corpus operator to a full table, all with the signature (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, size, when

from ebbwatch.llm.decontamination import detect_contamination
from ebbwatch.llm.embedding_dedup import cluster_similar_vectors
from ebbwatch.llm.html_extraction import (
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from ebbwatch.llm.jaccard_join import JoinSettings, cluster_similar_documents
from ebbwatch.llm.language_id import identify_languages, train_language_profiles
from ebbwatch.llm.language_model import score_likelihood, train_language_model
from ebbwatch.llm.packing import SequenceLimits, tokenize_and_split, pack_pieces
from ebbwatch.llm.quality import train_quality_model, score_quality
from ebbwatch.llm.sharding import assign_shards
from ebbwatch.llm.tokenizing import Encoder
from ebbwatch.llm.url_filter import ALLOW, BLOCK, Rule, has_word, classify_urls
from ebbwatch.sources.warehouse import Dataset

SHARDS = 40
# Per-record overhead in a shard, excluding the text.
RECORD_BYTES = 16
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LIMITS = SequenceLimits(tokens=2048, segments=256, loss_tokens=2048)
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(Dataset(spark, data_dir).path(name))


def build_document_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents, split them into pieces that fit in a sequence, and add a checksum per piece."""
    pieces = tokenize_and_split(
        documents, Encoder(TOKENIZER_FILE, by_word=True), END_ID, SEQUENCE_LIMITS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "loss_tokens", "ids"
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into shards balanced by row count, and return each document's position and checksum."""
    sharded = assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors within each label at cosine similarity >= 0.93, and flag one per cluster to keep."""
    return cluster_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using an extractor trained on pages whose markup identifies it."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, train_extractor(label_by_markup(pages))).drop(
        "html"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a hidden Markov model and a baseline, using an 80% training split."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(folds=5, fold=1), "text"
    )
    return score_likelihood(
        documents, train_language_model(documents.filter("NOT held_out"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing an edit distance of up to 10% of the item's length."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return detect_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to templates learned from the rules and spam words."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, when(has_word(col("url")), True), URL_RULES).drop("url")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have Jaccard similarity >= 0.85."""
    return cluster_similar_documents(
        read_table(spark, data_dir, "documents"),
        JoinSettings(shingle_words=4, threshold=0.85),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, and return each piece's position and checksum."""
    pieces = build_document_pieces(read_table(spark, data_dir, "documents")).drop("ids")
    packed = pack_pieces(pieces, SEQUENCE_LIMITS)
    return packed.select(*packed.drop("loss_tokens").columns, "loss_tokens")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and count its language spans, using a 75% training split."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(folds=4, fold=2), "text", "lang"
    )
    predictions = identify_languages(
        documents.drop("lang"),
        train_language_profiles(documents.filter("NOT held_out")),
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", size("spans").alias("n_spans")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag, from a model trained on corpus-wide heuristic votes."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(documents, train_quality_model(documents)).drop("text")


def _is_held_out(folds: int, fold: int) -> Column:
    """Return whether a document is held out from training. Documents with a null id never are."""
    return (
        (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold).alias("held_out")
    )
