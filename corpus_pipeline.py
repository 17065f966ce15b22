"""Clean, deduplicate, resample and pack raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, and all but the last return the ``documents`` table
schema. Extra input columns are dropped regardless of name, and empty input produces empty output.
Text is never truncated, and a null ``lang`` or ``n_chars`` does not affect processing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.llm.line_dedup import build_line_index, drop_repeated_lines
from retailcast.llm.lsh_forest import drop_near_duplicates
from retailcast.llm.packing import pack_pieces
from retailcast.llm.pareto_mix import cycling_weights, mix_sources, repeat_copies
from retailcast.llm.quality import apply_quality_rules
from retailcast.llm.queries import END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, SOURCE_WEIGHTS
from retailcast.llm.tables import DOCUMENT_COLUMNS, read_documents
from retailcast.llm.tokenizing import tokenize_into_pieces
from retailcast.sources.outputs import OutputFolder


def _replace_text(docs: DataFrame, column: str) -> DataFrame:
    updated_df = docs.withColumns(
        {"text": F.col(column), "n_chars": F.length(column).cast("long")}
    )
    return updated_df.select(*DOCUMENT_COLUMNS)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop short, repetitive or boilerplate-heavy documents.

    Rows with null or empty text are dropped. The same rules apply to duplicate rows and to rows
    with a null id or source.
    """
    return _replace_text(apply_quality_rules(docs).filter("kept"), "clean_text")


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but the one with the largest id.

    No rows are dropped, even duplicates or those left empty, and null text becomes an empty
    string. Rows with a null id lose all such shared lines.
    """
    return _replace_text(drop_repeated_lines(docs, build_line_index(docs)), "kept_text")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping each cluster's smallest id.

    Rows with the same id and text are collapsed into one. All other rows with a null id or no
    words are retained.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match source weights that cycle through 1, 2, 3.

    Copies keep their original id. Null sources are grouped as the last source, null text counts as
    zero words, and identical rows get the same sampling decision.
    """
    mixed_df = mix_sources(docs, cycling_weights(SOURCE_WEIGHTS))
    return repeat_copies(mixed_df).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks and assign each a position in a 1,024-token sequence.

    Chunks keep their ``token_ids``, so ``assemble_sequences`` can concatenate them without the
    text. All rows are packed, including duplicates and those with a null id. Null text produces
    only the end-of-document token.
    """
    chunks_df = tokenize_into_pieces(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", F.crc32("token_ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's table is written to ``output_dir``, by default in the cluster's shared folder,
    and read back as the next stage's input.
    """
    output = OutputFolder.at(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = output.write(name, stage(spark, docs, sf_dir))
    return docs
