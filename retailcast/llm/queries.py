"""Predefined queries that each apply one corpus operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.llm.class_model import fit_class_model, score_texts
from retailcast.llm.html_text import extract_text
from retailcast.llm.line_dedup import build_line_index, drop_repeated_lines
from retailcast.llm.lsh_forest import LshForest, group_near_duplicates
from retailcast.llm.packing import pack_pieces
from retailcast.llm.pareto_mix import cycling_weights, mix_sources
from retailcast.llm.pii import detect_and_redact_pii, fit_span_model
from retailcast.llm.pii_rules import KINDS
from retailcast.llm.quality import STATISTICS, apply_quality_rules
from retailcast.llm.spans import format_spans
from retailcast.llm.tables import read_documents, read_pages
from retailcast.llm.tokenizing import tokenize_into_pieces
from retailcast.llm.warc_reader import read_warc
from retailcast.llm.warc_writer import write_warc
from retailcast.runtime import new_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and all visible text of each web page, preserving its layout."""
    return extract_text(read_pages(spark, data_dir)).select(
        "page_id", "url", "title", "text"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics, boilerplate removal counts and pass/fail flags."""
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
        "depleted",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based language model trained on about 6/7 of the corpus.

    A document is held out if the CRC-32 of its id modulo 7 is 2. Documents with a null id are
    never held out.
    """
    hash_bucket = F.crc32(F.col("doc_id").cast("string")) % 7
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", hash_bucket.eqNullSafe(2).alias("held_out")
    )
    model = fit_class_model(docs.filter(~F.col("held_out")))
    return score_texts(docs, model, keep=("doc_id", "held_out")).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with source weights cycling 1, 2, 3."""
    mixed = mix_sources(
        read_documents(spark, data_dir), cycling_weights(SOURCE_WEIGHTS)
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "n_copies", "inclusion"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by two-word shingles at an 80% Jaccard threshold."""
    grouped = group_near_duplicates(
        read_documents(spark, data_dir), LshForest(shingle_words=2)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped frequent lines and a digest of its remaining text."""
    docs = read_documents(spark, data_dir)
    return drop_repeated_lines(docs, build_line_index(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, returning each piece's sequence position and token checksum."""
    pieces = tokenize_into_pieces(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    with_checksums = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_pieces(with_checksums, SEQUENCE_TOKENS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of all documents packed into training sequences of 1,024 tokens."""
    return build_sequence_layout(read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-validated spans."""
    docs = read_documents(spark, data_dir)
    validated_spans = F.filter("spans", lambda span: span.is_certain)
    counts = {
        f"n_{entity_type.name}": F.size("spans")
        - F.size(F.array_remove("spans.kind", entity_type.name))
        for entity_type in KINDS
        if entity_type.is_certain
    }
    return detect_and_redact_pii(docs, fit_span_model(docs)).select(
        "doc_id",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        F.sha2(format_spans(validated_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, read the archives back and return each page's record metadata.

    Archives are written to ``output_dir``, by default a new scratch directory on shared storage.
    """
    warc_dir = output_dir or new_scratch_path(spark, "warc")
    write_warc(read_pages(spark, data_dir), warc_dir)
    return read_warc(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
