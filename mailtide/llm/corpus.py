"""Helpers for keying documents and joining operator results back to them while preserving their other columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from mailtide.llm.batches import limit_arrow_batch_size
from mailtide.operators.joins import skew_join

# Join key for the narrow tables of operator results. `variant` distinguishes different texts that share an id.
DOC_KEY = ("doc_id", "variant")

# Sentinel id used in the key of documents whose `doc_id` is null.
MAX_DOC_ID = 2**63 - 1

WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def _keyed_columns() -> dict[str, Column]:
    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))
    return {
        "doc_id": doc_id,
        "variant": xxhash64(text_or_empty()),
        "text": text_or_empty(),
    }


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select `DOC_KEY` and `text` with nulls filled, and limit the size of Arrow batches sent to Python workers."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        *[column.alias(name) for name, column in _keyed_columns().items()]
    )


class WorkingTable:
    """Holds a table's columns under temporary aliases in `rows`, alongside an operator's `working_columns`."""

    def __init__(self, table: DataFrame, /, **working_columns: Column):
        self._names = {
            f"_carried_{position}": name for position, name in enumerate(table.columns)
        }
        self.rows = table.select("*", *working_columns.values()).toDF(
            *self._names, *working_columns
        )

    def restore(
        self, df: DataFrame, /, *result_names: str, **computed_columns: Column
    ) -> DataFrame:
        """Select the original columns, then the result columns. A result replaces any column of the same name."""
        result_columns = {
            **{name: col(name) for name in result_names},
            **computed_columns,
        }
        pending, columns = dict(result_columns), []
        for temp_alias, name in self._names.items():
            if name.lower() in pending:
                columns.append(pending.pop(name.lower()).alias(name.lower()))
            elif name.lower() not in result_columns:
                columns.append(col(temp_alias).alias(name))
        return df.select(
            *columns, *[column.alias(name) for name, column in pending.items()]
        )


class DocumentTable(WorkingTable):
    """A document table whose working columns match the output of `select_keyed_text`."""

    def __init__(self, docs: DataFrame):
        super().__init__(docs, **_keyed_columns())

    def beside(self, results_df: DataFrame, how: str = "left") -> DataFrame:
        """Join `results_df`, which must be unique on `DOC_KEY`. This is the only step that shuffles document text."""
        return skew_join(self.rows, results_df, DOC_KEY, how)
