"""Detect near-duplicate documents by clustering SimHash fingerprints within a small Hamming distance."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, nullif, struct

from mailtide.llm.batches import rowwise_arrow_udf
from mailtide.llm.corpus import (
    DOC_KEY,
    MAX_DOC_ID,
    DocumentTable,
    select_keyed_text,
    read_table,
)
from mailtide.llm.hamming import find_hamming_edges
from mailtide.operators.graphs import connected_components
from mailtide.operators.joins import skew_join
from mailtide.storage.scratch import materialize

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash as a long: a bit is set if it is set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lower-cased and every occurrence of a shingle counts. Text shorter than
    `shingle_words` words is a single shingle. Null text or text without words has fingerprint 0.
    """
    return rowwise_arrow_udf(partial(_fingerprint, shingle_words), "long")(
        text.cast("binary")
    )


def _fingerprint(shingle_words: int, text: bytes | None) -> int:
    words = (text or b"").lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted, strict=False)),
        repeat(_HASH_SEED),
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """Add `fingerprint` and `component_id`, the smallest document id in the connected component.

    Two fingerprints are connected if they differ in at most `distance` bits. Texts without words all have
    fingerprint 0, so they form one group. `component_id` is null only if no document in the group has an id.
    """
    table = DocumentTable(docs)
    joined = table.beside(_find_representatives(docs, shingle_words, distance))
    return table.restore(
        joined,
        "fingerprint",
        component_id=nullif(col("leader.doc_id"), lit(MAX_DOC_ID)),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """Deduplicate to one row per group in `near_duplicate_groups`: the smallest id, with ties broken by text hash."""
    table = DocumentTable(docs)
    representatives = _find_representatives(docs, shingle_words, distance).filter(
        col("leader") == struct(*DOC_KEY)
    )
    return table.restore(
        table.beside(representatives.select(*DOC_KEY), "left_semi").dropDuplicates(
            list(DOC_KEY)
        )
    )


def _find_representatives(
    docs: DataFrame, shingle_words: int, distance: int
) -> DataFrame:
    """Return the `fingerprint` and the group representative's key (`leader`) for each `DOC_KEY`.

    Identical fingerprints are collapsed into a single graph node.
    """
    doc_fingerprints = materialize(
        select_keyed_text(docs).select(
            *DOC_KEY, simhash(col("text"), shingle_words).alias("fingerprint")
        )
    )
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*DOC_KEY)).alias("first")
        )
    )
    components = connected_components(find_hamming_edges(nodes, distance)).toDF(
        "fingerprint", "component"
    )
    connected_nodes = materialize(nodes.join(components, "fingerprint"))
    resolved_nodes = skew_join(
        connected_nodes,
        connected_nodes.groupBy("component").agg(F.min("first").alias("leader")),
        "component",
    )
    all_nodes = nodes.join(
        resolved_nodes.select("fingerprint", "leader"), "fingerprint", "left"
    )
    representatives = all_nodes.select(
        "fingerprint", coalesce("leader", "first").alias("leader")
    )
    return skew_join(
        doc_fingerprints.distinct(),
        representatives,
        "fingerprint",
        keys_like=doc_fingerprints,
    )


def run_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    grouped = near_duplicate_groups(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return grouped.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )
