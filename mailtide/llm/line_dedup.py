"""Deduplicate blocks of lines by aligning each document with earlier documents that overlap it.

A rare line pairs a document with the earliest document containing that line, so n copies produce
n - 1 pairs. Each pair is aligned by patience diff over line hashes, in a window around its shared
rare lines. If a rare line remains unmatched, its document is paired with every earlier text containing
the line, and those pairs are aligned in full. Frequent lines do not indicate which documents overlap,
so they generate no pairs and count as common in every document after the first that contains them.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from mailtide.llm.batches import rowwise_arrow_udf
from mailtide.llm.corpus import (
    DOC_KEY,
    WHITE_SPACE,
    DocumentTable,
    select_keyed_text,
    read_table,
)
from mailtide.operators.joins import skew_join
from mailtide.storage.scratch import materialize

_PARTNER_KEY = ("partner_id", "partner_variant")

# First-pass alignment extends this many lines past a pair's outermost shared rare lines, to avoid copying a long
# document in full to every partner. A common line outside the window is aligned with its own earliest document.
_CONTEXT_LINES = 32


def remove_common_blocks(
    docs_df: DataFrame,
    min_block_words: int = 5,
    rare_occurrences: int = 100,
    long_block_bytes: int = 30,
    boilerplate_texts: int = 10,
) -> DataFrame:
    """Remove blocks of lines shared with earlier documents from `text`, unless the match may be coincidental.

    A block is removed if it has at least `min_block_words` words, has at least `long_block_bytes`
    UTF-8 bytes (so a Chinese character counts as three letters), contains a line found in at least
    `boilerplate_texts` distinct texts, or spans the whole document.

    Lines are split on line feeds and trimmed before comparison. Blank lines are not compared and are
    removed only inside a removed block. A line is rare if it occurs at most `rare_occurrences` times
    in the corpus. Documents are compared against the original input, and rows with the same id are not
    deduplicated against each other.

    Adds `n_lines` (non-blank lines), `n_removed_lines` and `removed_blocks` (zero-based, end-exclusive
    line ranges). A null or empty text has no lines; a duplicate of an earlier document becomes empty.
    """
    table = DocumentTable(docs_df)
    joined_df = table.beside(
        _find_common_lines(
            select_keyed_text(docs_df), rare_occurrences, boilerplate_texts
        )
    )
    result_schema = "struct<text: string, lines: long, removed: long, blocks: array<struct<start: int, end: int>>>"
    delete_blocks_udf = rowwise_arrow_udf(
        partial(_delete_blocks, min_block_words, long_block_bytes), result_schema
    )
    return table.restore(
        joined_df.withColumn("cut", delete_blocks_udf("text", "common", "boilerplate")),
        text=col("cut.text"),
        n_lines=col("cut.lines"),
        n_removed_lines=col("cut.removed"),
        removed_blocks=col("cut.blocks"),
    )


def _find_common_lines(
    texts_df: DataFrame, rare_occurrences: int, boilerplate_texts: int
) -> DataFrame:
    """Return the positions of `common` and `boilerplate` lines per `DOC_KEY`, counting non-blank lines only."""
    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(WHITE_SPACE)))
    hashes = transform(array_remove(trimmed, ""), lambda line: xxhash64(line))
    hashes_df = materialize(
        texts_df.select(*DOC_KEY, hashes.alias("hashes")).dropDuplicates(list(DOC_KEY))
    )
    repeated_df = materialize(_find_repeated_lines(hashes_df))
    shared_df = repeated_df.filter(col("partner_id") < col("doc_id"))
    is_rare = col("occurrences") <= rare_occurrences
    aligned_df = materialize(_align_lines(shared_df.filter(is_rare), hashes_df))
    unmatched_df = materialize(
        shared_df.filter(is_rare)
        .join(aligned_df, [*DOC_KEY, "place"], "left_anti")
        .select(*DOC_KEY, "line")
    )
    realigned_df = _align_with_earlier_documents(
        unmatched_df, repeated_df.filter(is_rare), hashes_df
    )
    common_df = aligned_df.union(realigned_df).union(
        shared_df.filter(~is_rare).select(*DOC_KEY, "place")
    )
    boilerplate_df = skew_join(
        shared_df,
        _find_frequent_lines(repeated_df, boilerplate_texts),
        "line",
        "left_semi",
    )
    positions_df = common_df.unionByName(
        boilerplate_df.select(*DOC_KEY, col("place").alias("boilerplate")),
        allowMissingColumns=True,
    )
    return positions_df.groupBy(*DOC_KEY).agg(
        collect_set("place").alias("common"),
        collect_set("boilerplate").alias("boilerplate"),
    )


def _find_frequent_lines(repeated_df: DataFrame, min_texts: int) -> DataFrame:
    """Return each `line` that appears in at least `min_texts` distinct texts."""
    line_variants_df = (
        repeated_df.filter(col("occurrences") >= min_texts)
        .select("line", "variant")
        .distinct()
    )
    return (
        line_variants_df.groupBy("line")
        .count()
        .filter(col("count") >= min_texts)
        .select("line")
    )


def _find_repeated_lines(hashes_df: DataFrame) -> DataFrame:
    """Return each occurrence of a repeated `line`, with the earliest document containing it as the partner.

    Includes the line's first and last position in the partner. A document's first and last lines are
    also emitted under a hash of all its lines. This pairs a duplicate with its original even if
    every individual line appears in a still earlier document.
    """
    ends_df = hashes_df.filter(size("hashes") > 1).withColumn(
        "place", explode(array(lit(0), size("hashes") - 1))
    )
    exploded_df = hashes_df.select(
        *DOC_KEY, posexplode("hashes").alias("place", "line")
    )
    lines_df = exploded_df.union(
        ends_df.select(*DOC_KEY, "place", xxhash64("hashes", "place"))
    )
    stats_df = lines_df.groupBy("line").agg(
        F.count("*").alias("occurrences"),
        F.min(struct(*DOC_KEY, "place")).alias("first"),
        F.min(struct(*DOC_KEY, (-col("place")).alias("negated"))).alias("last"),
    )
    earliest_df = stats_df.filter(col("occurrences") > 1).select(
        "line", "occurrences", "first.*", -col("last.negated")
    )
    partners_df = earliest_df.toDF(
        "line", "occurrences", *_PARTNER_KEY, "partner_first", "partner_last"
    )
    return skew_join(lines_df, partners_df, "line")


def _align_lines(rare_df: DataFrame, hashes_df: DataFrame) -> DataFrame:
    def slice_hashes(first: str, last: str) -> Column:
        return F.slice("hashes", col(first) + 1, col(last) - col(first) + 1)

    pairs_df = rare_df.groupBy(*DOC_KEY, *_PARTNER_KEY).agg(
        greatest(F.min("place") - _CONTEXT_LINES, lit(0)).alias("first"),
        (F.max("place") + _CONTEXT_LINES).alias("last"),
        greatest(F.min("partner_first") - _CONTEXT_LINES, lit(0)).alias(
            "partner_first"
        ),
        (F.max("partner_last") + _CONTEXT_LINES).alias("partner_last"),
    )
    with_earlier_df = skew_join(
        pairs_df,
        hashes_df.toDF(*_PARTNER_KEY, "hashes"),
        _PARTNER_KEY,
        keys_like=rare_df,
    ).select(
        *DOC_KEY,
        "first",
        "last",
        slice_hashes("partner_first", "partner_last").alias("earlier")
    )
    joined_df = skew_join(with_earlier_df, hashes_df, DOC_KEY, keys_like=rare_df)
    positions = rowwise_arrow_udf(_matched_positions, "array<int>")(
        "earlier", slice_hashes("first", "last"), "first"
    )
    return joined_df.select(*DOC_KEY, explode(positions).alias("place"))


def _align_with_earlier_documents(
    unmatched_df: DataFrame, rare_df: DataFrame, hashes_df: DataFrame
) -> DataFrame:
    """Return the line positions that align with any earlier document containing an unmatched line.

    Among identical texts, only the earliest needs to be compared.
    """
    partners_df = rare_df.groupBy("line", col("variant").alias("partner_variant")).agg(
        F.min("doc_id").alias("partner_id")
    )
    earlier_df = unmatched_df.join(partners_df, "line").filter(
        col("partner_id") < col("doc_id")
    )
    pairs_df = materialize(earlier_df.select(*DOC_KEY, *_PARTNER_KEY).distinct())
    with_earlier_df = skew_join(
        pairs_df, hashes_df.toDF(*_PARTNER_KEY, "earlier"), _PARTNER_KEY
    )
    positions = rowwise_arrow_udf(_matched_positions, "array<int>")(
        "earlier", "hashes", lit(0)
    )
    return skew_join(with_earlier_df, hashes_df, DOC_KEY).select(
        *DOC_KEY, explode(positions).alias("place")
    )


def _matched_positions(earlier: list[int], later: list[int], first: int) -> list[int]:
    return [first + position for _, position in patience_matches(earlier, later)]


def patience_matches(
    earlier: Sequence[int], later: Sequence[int]
) -> list[tuple[int, int]]:
    """Return the position pairs in `earlier` and `later` matched by patience diff, ascending in both.

    The common prefix and suffix are matched first. Between them, the longest common subsequence of
    lines that are unique on each side anchors the alignment, and the gaps are aligned in the same way.
    If no line is unique, the least frequent common lines are used as anchors, paired in order of occurrence.
    """
    matches = []
    gaps = [(0, len(earlier), 0, len(later))]
    while gaps:
        left, left_end, right, right_end = gaps.pop()
        while left < left_end and right < right_end and earlier[left] == later[right]:
            matches.append((left, right))
            left, right = left + 1, right + 1
        while (
            left < left_end
            and right < right_end
            and earlier[left_end - 1] == later[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches.append((left_end, right_end))
        anchors = _longest_increasing_subsequence(
            _find_anchors(earlier[left:left_end], later[right:right_end])
        )
        for left_pos, right_pos in [(left + i, right + j) for i, j in anchors]:
            matches.append((left_pos, right_pos))
            gaps.append((left, left_pos, right, right_pos))
            left, right = left_pos + 1, right_pos + 1
        if anchors:
            gaps.append((left, left_end, right, right_end))
    return sorted(matches)


def _find_anchors(
    earlier: Sequence[int], later: Sequence[int]
) -> list[tuple[int, int]]:
    if not earlier or not later:
        return []
    earlier_counts = Counter(earlier)
    later_counts = Counter(later)
    counts = {
        line: max(count, later_counts[line])
        for line, count in earlier_counts.items()
        if line in later_counts
    }
    min_count = min(counts.values(), default=0)
    unmatched = {line: [] for line, count in counts.items() if count == min_count}
    for position in reversed(range(len(later))):
        if later[position] in unmatched:
            unmatched[later[position]].append(position)
    return [
        (position, unmatched[line].pop())
        for position, line in enumerate(earlier)
        if unmatched.get(line)
    ]


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of `pairs` whose second elements increase, using patience sorting."""
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    subsequence, node = [], chains[-1]
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _delete_blocks(
    min_words: int,
    long_bytes: int,
    text: str,
    common: list[int] | None,
    boilerplate: list[int] | None,
) -> tuple[str, int, int, list[tuple]]:
    lines = text.encode().split(b"\n")
    is_common = set(common or ()).__contains__
    nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
    boilerplate_indices = {nonblank_indices[position] for position in boilerplate or ()}

    def is_significant_match(line_indices: list[int]) -> bool:
        return (
            len(line_indices) == len(nonblank_indices)
            or not boilerplate_indices.isdisjoint(line_indices)
            or sum(len(lines[i].strip()) for i in line_indices) >= long_bytes
            or sum(len(lines[i].split(None, min_words)) for i in line_indices)
            >= min_words
        )

    output_lines = []
    blocks = []
    num_removed = 0
    cursor = 0
    for is_common_block, positions in groupby(range(len(nonblank_indices)), is_common):
        line_indices = [nonblank_indices[position] for position in positions]
        if is_common_block and is_significant_match(line_indices):
            output_lines += lines[cursor : line_indices[0]]
            cursor = line_indices[-1] + 1
            blocks.append((line_indices[0], cursor))
            num_removed += len(line_indices)
    return (
        b"\n".join(output_lines + lines[cursor:]).decode(),
        len(nonblank_indices),
        num_removed,
        blocks,
    )


def run_common_line_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line blocks shared with earlier documents and return every document with its removal counts."""
    cleaned_df = remove_common_blocks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    block_count = size("removed_blocks").cast("long").alias("n_removed_blocks")
    return cleaned_df.select(
        "doc_id", "n_lines", "n_removed_lines", block_count, "text"
    )
