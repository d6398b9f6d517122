"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact and pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the full
output of the previous stage. All stages but the last preserve the input columns, whatever their
names, and recompute `n_chars` if they modify the text. Empty input produces empty output, and
documents with a null id are ordered last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from mailtide.llm.corpus import WorkingTable, read_table
from mailtide.llm.line_dedup import remove_common_blocks
from mailtide.llm.packing import tokenize_into_pieces, pack_pieces, load_word_tokenizer
from mailtide.llm.personal_data import redact_personal_data
from mailtide.llm.quality import fit_quality_model, score_quality
from mailtide.llm.simhash import drop_near_duplicates
from mailtide.storage.scratch import IterationState, passing_steps


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including all null and empty ones."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    table = WorkingTable(docs, text=col("text"))
    return table.restore(score_quality(table.rows, model).filter("kept"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line blocks that appear in earlier documents, then drop documents with no lines left.

    Null, empty and blank texts have no lines and are also dropped. Duplicate rows do not affect each other.
    """
    table = WorkingTable(docs, doc_id=col("doc_id"), text=col("text"))
    deduplicated_df = remove_common_blocks(table.rows).filter(
        col("n_removed_lines") < col("n_lines")
    )
    return _update_char_count(table.restore(deduplicated_df, "text"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster.

    Duplicate rows collapse to one row. All null, empty and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, distance=3)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with placeholders. No rows are dropped; null text becomes an empty string."""
    return _update_char_count(redact_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 4,096-token sequence.

    Null or empty text yields one piece containing only the EOS token. Duplicate rows are each packed.
    """
    # Use a smaller word cache than the default, because earlier stages have already increased executor memory usage.
    pieces_df = tokenize_into_pieces(
        docs, load_word_tokenizer(), by_word=True, remembered_words=340_000
    )
    packed_df = pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")))
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def _update_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("pii_redaction", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    first_stage, *remaining_stages = (stage for _, stage in STAGES)
    with passing_steps(spark):
        state = IterationState(
            first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
        )
    for stage in remaining_stages:
        with passing_steps(spark):
            state.advance(stage(spark, state.rows, sf_dir))
    return state.rows
