"""Set similarity joins that avoid comparing all pairs.

Identical sets are first deduplicated to one canonical set. Candidate pairs of canonical sets are then
generated by an exact prefix filter (Xiao, Wang, Lin and Yu, 2008) or by MinHash LSH, and verified
by computing their exact overlap. No step requires an entire set to fit in one row or one task.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from mailtide.operators.graphs import connected_components
from mailtide.operators.joins import fan_out_join, skew_join
from mailtide.operators.running import rank_by_count
from mailtide.storage.scratch import IterationState, materialize

_PAIR_COLUMNS = ["set_id_a", "size_a", "set_id_b", "size_b"]


@dataclass(frozen=True)
class SimilarityThreshold:
    """The minimum Jaccard similarity, overlap and set size for two sets to count as similar."""

    jaccard: Fraction
    min_shared: int = 1
    min_size: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.jaccard <= 1:
            raise ValueError("jaccard must be above 0 and at most 1")

    def holds(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Check whether a pair meets the overlap and Jaccard thresholds, using exact integer arithmetic."""
        union_size = size_a + size_b - overlap
        return (overlap >= self.min_shared) & (
            overlap * self.jaccard.denominator >= union_size * self.jaccard.numerator
        )


def _suffix_columns(df: DataFrame, suffix: str, *shared_columns: str) -> DataFrame:
    return df.toDF(
        *[name if name in shared_columns else f"{name}_{suffix}" for name in df.columns]
    )


def _is_canonical_order() -> Column:
    """Check that a pair is ordered by size, then set id, so only one of (a, b) and (b, a) passes."""
    size_a, size_b = col("size_a"), col("size_b")
    return (size_a < size_b) | (
        (size_a == size_b) & (col("set_id_a") < col("set_id_b"))
    )


class SimilarSets:
    """Similarity self-join over sets given as a DataFrame of distinct (set id, item) rows.

    Sets with more than `shard_items` items are split into shards of roughly that size.
    """

    def __init__(
        self,
        memberships: DataFrame,
        threshold: SimilarityThreshold,
        shard_items: int = 4_096,
    ):
        self._likeness = threshold
        self._shard_items = shard_items
        state = IterationState(memberships.toDF("set_id", "item"))
        is_eligible = col("size") >= max(threshold.min_size, threshold.min_shared)
        self._sets = materialize(_deduplicate_sets(state.rows, is_eligible))
        self._originals = self._sets.filter(
            is_eligible & (col("set_id") == col("original"))
        ).drop("original")
        self._members = materialize(skew_join(state.rows, self._originals, "set_id"))
        state.discard()

    def exact_pairs(self) -> DataFrame:
        """Return all similar pairs as `set_a`, `set_b`, `shared` and `similarity`, with the lower id first."""
        prefixes = self._prefixes(self._members)
        return self._with_copies(
            self._verified(self._prefix_candidates(prefixes, prefixes))
        )

    def likely_pairs(
        self, num_bands: int = 32, rows_per_band: int = 5, crowd: int = 50
    ) -> DataFrame:
        """Approximate `exact_pairs` using MinHash LSH.

        A pair with similarity s is missed with probability (1 - s**rows_per_band)**num_bands.
        Prefer this when even a set's rarest items are common, which weakens the prefix filter.
        Popular items can also make dissimilar sets collide in one bucket, so buckets with more than
        `crowd` sets skip the self-join and fall back to the prefix filter, which has no false negatives.
        """
        buckets = self._minhash_buckets(num_bands, rows_per_band)
        is_oversized = col("count") > crowd
        candidates = self._bucket_candidates(buckets.filter(~is_oversized))
        fallback_sets = buckets.filter(is_oversized).select("set_id").distinct()
        if not fallback_sets.isEmpty():
            prefixes = self._prefixes(
                materialize(
                    skew_join(self._members, fallback_sets, "set_id", "left_semi")
                )
            )
            candidates = candidates.union(self._prefix_candidates(prefixes, prefixes))
        return self._with_copies(self._verified(candidates))

    def chains(self, crowd: int = 1_000) -> DataFrame:
        """Label each `set_id` with `chain`, its connected component in the similarity graph.

        Only enough edges to connect each component are needed. When more than `crowd` sets share a
        prefix item, each is first compared with a single hub set; further comparisons within the
        largest resulting component are skipped.
        """
        prefixes = self._prefixes(self._members)
        min_set = F.min(struct("set_id", "size"))
        item_stats = prefixes.groupBy("item").agg(
            count("*").alias("sets"), min_set.alias("hub")
        )
        hubs = item_stats.filter(col("sets") > crowd).select("item", "hub.*")
        if hubs.isEmpty():
            edges = self._links(self._prefix_candidates(prefixes, prefixes))
        else:
            hub_pairs = skew_join(
                _suffix_columns(prefixes, "a", "item"),
                _suffix_columns(hubs, "b", "item"),
                "item",
            )
            hub_edges = materialize(self._links(hub_pairs.select(*_PAIR_COLUMNS)))
            dominant, remaining = _split_by_dominant_component(
                prefixes, connected_components(hub_edges)
            )
            candidates = self._prefix_candidates(remaining, prefixes).union(
                self._prefix_candidates(dominant, remaining)
            )
            edges = hub_edges.union(self._links(candidates))
        labelled = skew_join(
            self._sets,
            connected_components(edges).toDF("original", "chain"),
            "original",
            "left",
        )
        return labelled.select("set_id", coalesce("chain", "original").alias("chain"))

    def _prefixes(self, members: DataFrame) -> DataFrame:
        """Return each set's prefix: the items that could be its first match with a similar set, rarest first.

        `rest` is the number of items remaining in the set, including the current one. Items that
        occur in nearly every set sort last, which keeps them out of the prefixes.
        """
        frequencies = (
            members.groupBy("item")
            .agg(count("*").alias("frequency"))
            .filter(col("frequency") > 1)
        )
        # Rank by descending frequency so that items unique to one set can be dropped without changing the ranks.
        shared_items = skew_join(members.drop("copies"), frequencies, "item")
        ranked = rank_by_count(
            shared_items,
            ["set_id"],
            "frequency",
            "item",
            col("size") > self._shard_items,
        )
        suffix_lengths = ranked.select(
            "item", "frequency", "set_id", "size", (col("place") + 1).alias("rest")
        )
        return materialize(
            suffix_lengths.filter(
                self._likeness.holds(col("rest"), col("size"), col("rest"))
            )
        )

    def _prefix_candidates(self, smaller: DataFrame, larger: DataFrame) -> DataFrame:
        """Return pairs that could meet the threshold, assuming the matching prefix item is their first match."""
        index_prefixes = smaller.filter(
            self._likeness.holds(col("rest"), col("size"), col("size"))
        )
        keys = ["item", "frequency"]
        positional_filter = self._likeness.holds(
            least("rest_a", "rest_b"), col("size_a"), col("size_b")
        )
        pairs = fan_out_join(
            _suffix_columns(larger, "b", *keys),
            _suffix_columns(index_prefixes, "a", *keys),
            keys,
            col("frequency"),
        )
        return pairs.filter(_is_canonical_order() & positional_filter).select(
            *_PAIR_COLUMNS
        )

    def _minhash_buckets(self, num_bands: int, rows_per_band: int) -> DataFrame:
        """Assign each set to one LSH bucket per band, dropping singleton buckets; `count` is the bucket size."""
        minhashes = [
            F.min(xxhash64("item", col("band") * rows_per_band + row))
            for row in range(rows_per_band)
        ]
        buckets = materialize(
            self._members.withColumn("band", explode(lit(list(range(num_bands)))))
            .groupBy("set_id", "size", "band")
            .agg(xxhash64(*minhashes).alias("bucket"))
            .drop("band")
        )
        return materialize(
            skew_join(
                buckets,
                buckets.groupBy("bucket").count().filter(col("count") > 1),
                "bucket",
            )
        )

    def _bucket_candidates(self, buckets: DataFrame) -> DataFrame:
        keys = ["bucket", "count"]
        size_filter = self._likeness.holds(col("size_a"), col("size_a"), col("size_b"))
        pairs = _suffix_columns(buckets, "a", *keys).join(
            _suffix_columns(buckets, "b", *keys), keys
        )
        return pairs.filter(_is_canonical_order() & size_filter).select(*_PAIR_COLUMNS)

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, with their exact overlap in `shared`.

        Both sets are hash-partitioned by item into 2**level shards, with the level set by the larger
        one, and only matching shards are intersected. Each set is sharded at every level that a
        similar set could require.
        """

        def shard_level(size: Column) -> Column:
            return greatest(ceil(log2(size / self._shard_items)), lit(0))

        shard_count = F.pow(lit(2), "level").cast("long")
        max_match_size = ceil(col("size") / float(self._likeness.jaccard))
        shards = (
            self._members.withColumn(
                "level",
                explode(
                    sequence(shard_level(col("size")), shard_level(max_match_size))
                ),
            )
            .groupBy(
                "set_id",
                "copies",
                "level",
                pmod(xxhash64("item"), shard_count).alias("shard"),
            )
            .agg(collect_list("item").alias("items"))
        )
        pair_shards = (
            materialize(candidates.distinct())
            .withColumn("level", shard_level(greatest("size_a", "size_b")))
            .withColumn("shard", explode(sequence(lit(0), shard_count - 1)))
        )
        joined = pair_shards
        for side in "ab":
            keys = [f"set_id_{side}", "level", "shard"]
            joined = skew_join(
                joined,
                _suffix_columns(shards, side, "level", "shard"),
                keys,
                keys_like=pair_shards,
            )
        return (
            joined.groupBy(*_PAIR_COLUMNS, "copies_a", "copies_b")
            .agg(F.sum(F.size(array_intersect("items_a", "items_b"))).alias("shared"))
            .filter(self._likeness.holds(col("shared"), col("size_a"), col("size_b")))
        )

    def _links(self, candidates: DataFrame) -> DataFrame:
        return self._verified(candidates).select("set_id_a", "set_id_b")

    def _with_copies(self, verified: DataFrame) -> DataFrame:
        """Expand pairs of canonical sets to all their duplicates, including pairs of identical sets."""
        self_pair_cols = [
            col(name).alias(f"{name}_{side}")
            for side in "ab"
            for name in self._originals.columns
        ]
        self_pairs = self._originals.filter(col("copies") > 1).select(
            *self_pair_cols, col("size").alias("shared")
        )
        copies = self._sets.select(
            col("original").alias("set_id"), "copies", col("set_id").alias("copy")
        )
        pairs = verified.unionByName(self_pairs)
        for side in "ab":
            keys = [f"set_id_{side}", f"copies_{side}"]
            pairs = fan_out_join(
                pairs, _suffix_columns(copies, side), keys, col(f"copies_{side}")
            )
        return pairs.filter(
            (col("set_id_a") != col("set_id_b")) | (col("copy_a") < col("copy_b"))
        ).select(
            least("copy_a", "copy_b").alias("set_a"),
            greatest("copy_a", "copy_b").alias("set_b"),
            "shared",
            (col("shared") / (col("size_a") + col("size_b") - col("shared"))).alias(
                "similarity"
            ),
        )


def _deduplicate_sets(memberships: DataFrame, is_eligible: Column) -> DataFrame:
    """Return each set's `size`, plus the lowest id (`original`) and count (`copies`) of its duplicate group.

    Sets are duplicates if their sizes and 128-bit fingerprints match. Ineligible sets are not deduplicated.
    """
    fingerprint_aggs = [
        bit_xor(xxhash64(lit(seed), "item")).alias(f"print_{seed}") for seed in (0, 1)
    ]
    fingerprints = memberships.groupBy("set_id").agg(
        count("*").alias("size"), *fingerprint_aggs
    )
    fingerprints = fingerprints.withColumn(
        "print_0", when(is_eligible, col("print_0")).otherwise(col("set_id"))
    )
    dedup_keys = ["size", "print_0", "print_1"]
    canonical_sets = fingerprints.groupBy(*dedup_keys).agg(
        F.min("set_id").alias("original"), count("*").alias("copies")
    )
    return skew_join(fingerprints, canonical_sets, dedup_keys).select(
        "set_id", "size", "original", "copies"
    )


def _split_by_dominant_component(
    prefixes: DataFrame, components: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split prefix rows into those in the most frequent component for their item and the remainder."""
    joined = skew_join(
        prefixes, components.toDF("set_id", "component"), "set_id", "left"
    )
    labelled = materialize(
        joined.withColumn("component", coalesce("component", "set_id"))
    )
    component_sizes = labelled.groupBy("item", "component").count()
    dominant = component_sizes.groupBy("item").agg(
        F.max(struct("count", "component"))["component"].alias("largest")
    )
    with_dominant = materialize(skew_join(labelled, dominant, "item"))
    is_dominant = col("component") == col("largest")
    return with_dominant.filter(is_dominant).select(
        *prefixes.columns
    ), with_dominant.filter(~is_dominant).select(*prefixes.columns)
