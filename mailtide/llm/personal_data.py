"""Detect personal data (PII) with fixed rules, then bootstrap from the matches to discover new identifiers.

Rule matches are the seed entities. The words around each seed and candidate token form its lexical
patterns, giving a bipartite graph of patterns and instances (distinct values). Confidence scores
propagate iteratively over that graph, as in Snowball (Agichtein and Gravano, 2000): patterns are
scored by their instances, and instances by the trusted patterns they appear in.

Patterns are learned only from seeds and tokens containing a digit, since ordinary words would overwhelm
the signal. A second scan then applies the trusted patterns to all other tokens.
"""

import math
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    log,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from mailtide.llm.batches import rowwise_arrow_udf, text_chunks
from mailtide.llm.corpus import DOC_KEY, DocumentTable, select_keyed_text, read_table
from mailtide.llm.mentions import (
    IDENTIFIER,
    RULE_KINDS,
    SPARK_TOKEN_PATTERN,
    ContextPatternMatcher,
    find_mentions,
    extract_context_patterns,
)
from mailtide.operators.joins import SkewJoiner, skew_join
from mailtide.operators.shapes import literal_table
from mailtide.settings import MEGABYTE
from mailtide.storage.scratch import IterationState, materialize

KINDS = (*RULE_KINDS, IDENTIFIER)

# One- or two-word cues that precede a credential or personal number. These are the initial trusted patterns.
# Matching ignores case and separators, so "api key" also matches `API_KEY=` and `api-key:`.
CUE_WORDS = (
    *(
        "password",
        "passwd",
        "token",
        "bearer",
        "secret",
        "apikey",
        "api key",
        "access key",
        "secret key",
    ),
    *(
        "ssn",
        "security number",
        "passport",
        "passport number",
        "iban",
        "account number",
    ),
)

_MENTION_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "variant": pa.int64(),
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "instance": pa.int64(),
        "is_seed": pa.bool_(),
        "patterns": pa.list_(pa.string()),
    }
)

_PATTERN_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "variant": pa.int64(),
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "token": pa.string(),
        "confidence": pa.float64(),
        "is_assigned": pa.bool_(),
    }
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Additional seeds, cue words and confidence thresholds for bootstrapping.

    `seeds` are known identifiers that supplement the rule matches. A pattern's confidence is the mean
    confidence of its distinct instances. It is trusted if that closes at least `min_lift` of the gap
    between the base rate (the mean over all instances) and 1, with enough support that the probability
    of any pattern qualifying by chance is below `false_alarm`. Scoring stops when the set of trusted
    patterns converges, or after `rounds` iterations, which limits semantic drift.
    """

    seeds: Collection[str] = ()
    cue_words: Collection[str] = CUE_WORDS
    min_lift: float = 0.5
    false_alarm: float = 0.05
    min_instance_confidence: float = 0.5
    rounds: int = 5


class PatternGraph:
    """Scored pattern-instance graph of a corpus. Values are stored as hashes and contexts are deduplicated.

    `trusted` holds each trusted `pattern` and its `confidence`.
    """

    def __init__(self, docs: DataFrame, config: BootstrapConfig | None = None):
        self._bootstrap = config or BootstrapConfig()
        scan = partial(_scan_mentions, frozenset(self._bootstrap.seeds))
        self._texts = select_keyed_text(docs)
        mentions = self._texts.mapInArrow(scan, from_arrow_schema(_MENTION_SCHEMA))
        self._mentions = materialize(
            mentions.withColumn("context", xxhash64("instance", "patterns"))
        )
        contexts = self._mentions.select(
            "context", "instance", "is_seed", "patterns"
        ).distinct()
        edges = IterationState(
            contexts.withColumn("pattern", explode("patterns")).drop("patterns")
        )
        self._by_pattern = SkewJoiner(edges.rows, "pattern")
        self._by_instance = SkewJoiner(edges.rows, "instance")
        self._evidence_needed = math.log(
            max(edges.count, 1) / self._bootstrap.false_alarm
        )

        cues = [(f"{word} _", 1.0) for word in self._bootstrap.cue_words]
        self._cues = literal_table(
            docs.sparkSession, cues, "pattern string, confidence double"
        )
        self.trusted, self._instances = self._iterate()

    def spans(self) -> DataFrame:
        """Return the `spans` per `DOC_KEY` that match a rule, a trusted pattern or a high-confidence instance."""
        confident_instances = self._instances.where(
            col("confidence") >= self._bootstrap.min_instance_confidence
        )
        pattern_contexts = self._by_pattern.join(
            self.trusted.select("pattern"), "left_semi"
        ).select("context")
        instance_contexts = self._by_instance.join(
            confident_instances.select("instance"), "left_semi"
        ).select("context")
        accepted = skew_join(
            self._mentions.drop("patterns"),
            pattern_contexts.union(instance_contexts).distinct(),
            "context",
            "left_semi",
        )
        sortable_span = struct(
            array_position(lit(list(KINDS)), col("kind")).alias("order"),
            "kind",
            "start",
            "end",
        )
        spans = transform(
            sort_array(collect_set(sortable_span)),
            lambda span: span.dropFields("order"),
        )
        extra_spans = self._further_tokens()
        return (
            accepted.select(extra_spans.columns)
            .union(extra_spans)
            .groupBy(*DOC_KEY)
            .agg(spans.alias("spans"))
        )

    def _further_tokens(self) -> DataFrame:
        """Return the spans of tokens that are not in the graph but match a trusted pattern.

        A token not assigned with = or : may be an ordinary word, as in "the secret garden". It is accepted
        only if its mean confidence over all non-assignment occurrences in the corpus meets the threshold.
        """
        scan = partial(
            _scan_pattern_matches,
            ContextPatternMatcher(dict(self.trusted.collect())),
            frozenset(self._bootstrap.seeds),
        )
        raw_matches = self._texts.mapInArrow(
            scan, from_arrow_schema(_PATTERN_MATCH_SCHEMA)
        )
        matches = materialize(raw_matches.withColumn("token", xxhash64("token")))
        accepted = matches.where("is_assigned")
        ambiguous = matches.where(~col("is_assigned"))
        if not ambiguous.isEmpty():
            tokens = self._texts.select(
                explode(regexp_extract_all("text", lit(SPARK_TOKEN_PATTERN), 0)).alias(
                    "token"
                )
            )
            token_counts = tokens.groupBy(xxhash64("token").alias("token")).count()
            token_scores = matches.groupBy("token").agg(
                F.sum(when(~col("is_assigned"), col("confidence"))).alias("total"),
                count_if("is_assigned").alias("assigned"),
            )
            min_total = (
                col("count") - col("assigned")
            ) * self._bootstrap.min_instance_confidence
            confident_tokens = token_scores.join(token_counts, "token").where(
                col("total") >= min_total
            )
            confirmed = skew_join(
                ambiguous,
                materialize(confident_tokens.select("token")),
                "token",
                "left_semi",
            )
            accepted = accepted.unionByName(confirmed)
        return accepted.select(*DOC_KEY, "kind", "start", "end")

    def _iterate(self) -> tuple[DataFrame, DataFrame]:
        patterns = IterationState(self._cues, digest=bit_xor(xxhash64("pattern")))
        instances = IterationState(
            self._score_instances(patterns.rows), mean=avg("confidence")
        )
        for _ in range(self._bootstrap.rounds):
            previous_metrics = patterns.figures
            patterns.advance(
                self._score_patterns(instances.rows, instances.figures["mean"] or 0.0)
            )
            if patterns.figures == previous_metrics:
                break
            instances.advance(self._score_instances(patterns.rows))
        return patterns.rows, instances.rows

    def _score_instances(self, trusted_patterns: DataFrame) -> DataFrame:
        """Score each instance by averaging the highest trusted-pattern confidence per context. Seeds score 1."""
        edge_confidence = when(col("is_seed"), 1.0).otherwise(
            coalesce("confidence", lit(0.0))
        )
        contexts = (
            self._by_pattern.join(trusted_patterns, "left")
            .groupBy("instance", "context")
            .agg(F.max(edge_confidence).alias("best"))
        )
        return contexts.groupBy("instance").agg(avg("best").alias("confidence"))

    def _score_patterns(self, instances: DataFrame, base_rate: float) -> DataFrame:
        if not 0 < base_rate < 1:
            return self._cues
        distinct_edges = (
            self._by_instance.join(instances)
            .select("pattern", "instance", "confidence")
            .distinct()
        )
        pattern_scores = distinct_edges.groupBy("pattern").agg(
            avg("confidence").alias("confidence"), count("*").alias("support")
        )
        confidence = col("confidence")
        meets_min_lift = confidence >= base_rate + self._bootstrap.min_lift * (
            1 - base_rate
        )
        is_significant = (
            col("support") * _kl_divergence(confidence, base_rate)
            >= self._evidence_needed
        )
        learned_patterns = pattern_scores.where(meets_min_lift & is_significant).drop(
            "support"
        )
        return (
            learned_patterns.union(self._cues)
            .groupBy("pattern")
            .agg(F.max("confidence").alias("confidence"))
        )


def _kl_divergence(rate: Column, base_rate: float) -> Column:
    """Compute the Bernoulli KL divergence D(`rate` || `base_rate`).

    By the Chernoff bound, the mean of n random instances reaches `rate` with probability below exp(-n * D).
    """
    success_term = when(rate > 0, rate * log(rate / base_rate)).otherwise(0)
    return success_term + when(
        rate < 1, (1 - rate) * log((1 - rate) / (1 - base_rate))
    ).otherwise(0)


def _scan_mentions(
    seeds: frozenset[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, MEGABYTE):
        rows = []
        for doc in (
            batch
            if seeds
            else batch.filter(pc.match_substring_regex(batch["text"], "[0-9@]"))
        ).to_pylist():
            *key, text = doc.values()
            for span in find_mentions(text, seeds):
                value = text[span.start : span.end]
                instance_hash = xxhash.xxh3_64_intdigest(value.encode()) >> 1
                is_seed = span.kind != IDENTIFIER or value in seeds
                rows.append(
                    (
                        *key,
                        *span,
                        instance_hash,
                        is_seed,
                        extract_context_patterns(text, span),
                    )
                )
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_MENTION_SCHEMA))
        )


def _scan_pattern_matches(
    frames: ContextPatternMatcher,
    seeds: frozenset[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, MEGABYTE):
        rows = []
        for doc in batch.to_pylist():
            *key, text = doc.values()
            for span, confidence, is_assigned in frames.tokens_in(text, seeds):
                rows.append(
                    (*key, *span, text[span.start : span.end], confidence, is_assigned)
                )
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_PATTERN_MATCH_SCHEMA))
        )


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig | None = None
) -> DataFrame:
    """Add `spans` (`kind`, `start`, `end` in code points, end exclusive), sorted in `KINDS` order, then by start.

    The rules match email addresses, IPv4 addresses, card numbers that pass the Luhn check and
    international phone numbers. Rule matches are always included, and spans of different kinds may overlap.
    Bootstrapping adds spans of kind `identifier`. Null or empty text has no spans.
    """
    table = DocumentTable(docs)
    return table.restore(
        table.beside(PatternGraph(docs, config).spans()),
        spans=coalesce("spans", array()),
    )


def redact_personal_data(
    docs: DataFrame, config: BootstrapConfig | None = None
) -> DataFrame:
    """Replace each `find_personal_data` span in `text` with its kind, e.g. `[EMAIL]`, merging overlapping spans."""
    table = DocumentTable(docs)
    docs_with_spans = table.beside(PatternGraph(docs, config).spans())
    return table.restore(
        docs_with_spans, text=rowwise_arrow_udf(_redact, "string")("text", "spans")
    )


def _redact(text: str, spans: list[dict] | None) -> str:
    parts, cursor = [], 0
    for span in sorted(spans or (), key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def run_personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span counts by kind, a digest of its rule matches, and all its spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *map(count_spans, RULE_KINDS),
        sha2(format_spans(filter_spans(*RULE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(IDENTIFIER),
    )
