"""Detect and redact PII by classifying candidate spans with gradient-boosted trees.

High-recall patterns generate overlapping candidate spans. Spans that match a strict format and pass its validation
are marked `certain`. The rest are scored on format and context features, and redacted if they reach a per-kind
threshold calibrated on held-out examples. The trees are compiled to SQL, so detection is a single projection with
no Python UDFs or shuffle.

Null or empty text has no spans and is left unchanged. Rows are processed independently, so null ids, duplicate rows
and empty DataFrames pass through. Output columns replace existing columns of the same name; all others are preserved.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lead, struct, when, xxhash64

from starforge.llm.corpus import valid_utf8_text
from starforge.llm.expressions import code_points, cut, let, running
from starforge.llm.pii_candidates import FEATURE_ARRAY, PII_KINDS, candidate_spans_sql
from starforge.session import materialize_as_parquet

_TEXT = "make_valid_utf8(coalesce(string(text), ''))"
# Fallback for PII kinds with no held-out candidates to calibrate on.
_DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class PiiDetector:
    """A SQL expression that scores an array named `features`, and the redaction threshold for each PII kind."""

    score: str
    thresholds: dict[str, float]


def train_detector(
    examples: DataFrame,
    max_examples: int = 20_000,
    num_trees: int = 20,
    max_depth: int = 6,
    miss_cost: float = 3.0,
) -> PiiDetector:
    """Train a detector on rows of `text` and `spans`, where each span has a `kind`, `start` and `stop`.

    Up to `max_examples` rows are sampled by text hash. A quarter are held out to choose the thresholds with the
    lowest total cost, where a false negative costs `miss_cost` and a false positive costs 1.
    """
    hashed = examples.select(valid_utf8_text().alias("text"), "spans").withColumn(
        "draw", xxhash64("text")
    )
    candidates = (
        hashed.orderBy("draw")
        .limit(max_examples)
        .selectExpr("*", f"explode({candidate_spans_sql('text')}) AS span")
    )
    is_labelled = "exists(spans, s -> s.kind = span.kind AND s.start = span.start AND s.stop = span.stop)"
    labelled = materialize_as_parquet(
        candidates.filter("NOT span.certain").selectExpr(
            "span.kind",
            f"{FEATURE_ARRAY} AS features",
            f"double(coalesce({is_labelled}, false)) AS label",
            "pmod(draw, 4) = 0 AS held_out",
        )
    )
    training = labelled.filter("NOT held_out").select(
        array_to_vector("features").alias("features"), "label"
    )
    if training.isEmpty():
        return PiiDetector("0D", dict.fromkeys(PII_KINDS, _DEFAULT_THRESHOLD))
    classifier = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.4,
        minInstancesPerNode=5,
        seed=0,
    )
    score_sql = _compile(classifier.fit(training))
    return PiiDetector(
        score_sql,
        _calibrate_thresholds(labelled.filter("held_out"), score_sql, miss_cost),
    )


def detect_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add a `pii` column with the spans to redact in each full text, ordered by start offset.

    Each span has a `kind`, code point offsets `start` and `stop` (exclusive), a `certain` flag and a `score`.
    Spans marked `certain` are always kept. Others are dropped if contained in another span; for identical offsets,
    the highest-scoring span is kept.
    """
    thresholds = ", ".join(
        f"'{kind}', {threshold!r}D" for kind, threshold in detector.thresholds.items()
    )
    score_sql = (
        f"IF(span.certain, 1D, {let({'features': FEATURE_ARRAY}, detector.score)})"
    )
    scored = f"""transform({candidate_spans_sql("source_text")}, span -> named_struct(
        'kind', span.kind, 'start', span.start, 'stop', span.stop, 'certain', span.certain, 'score', {score_sql}))"""
    accepted = f"filter({scored}, span -> span.certain OR span.score >= map({thresholds})[span.kind])"
    sort_key = (
        "struct(span.start, -span.stop, NOT span.certain, -span.score, span AS span)"
    )
    selected = let(
        {
            "source_text": _TEXT,
            "ordered": f"sort_array(transform({accepted}, span -> {sort_key})).span",
            "covered": running("ordered.stop", "greatest({}, {})"),
        },
        "filter(ordered, (span, place) -> span.certain OR span.stop > coalesce(get(covered, place - 1), 0))",
    )
    return docs.withColumn("pii", expr(selected))


def redact(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add `pii` and `redacted` columns, replacing each run of overlapping spans with a tag such as `[EMAIL]`."""
    prev_stop = "coalesce(get(covered, place - 1), 0)"
    segment = f"IF(span.start < {prev_stop}, '', concat({cut('points', prev_stop, 'span.start')}, '[', upper(span.kind), ']'))"
    redacted_sql = let(
        {
            "points": code_points(_TEXT),
            "covered": running("pii.stop", "greatest({}, {})"),
        },
        f"concat(array_join(transform(pii, (span, place) -> {segment}), ''), substring({_TEXT}, array_max(covered) + 1))",
    )
    return detect_pii(docs, detector).withColumn(
        "redacted", expr(f"IF(size(pii) = 0, text, {redacted_sql})")
    )


def _compile(model: GBTClassificationModel) -> str:
    """Compile the model to a SQL expression for the positive-class probability."""
    trees = (
        _compile_node(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    )
    margin = " + ".join(
        f"{weight!r}D * {tree}" for weight, tree in zip(model.treeWeights, trees)
    )
    return f"1 / (1 + exp(-2 * ({margin})))"


def _compile_node(lines: Iterator[str]) -> str:
    """Compile one `toDebugString` node to SQL: a leaf prediction, or `If (feature N <= X)` <node> `Else` <node>."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return f"{float(line.split()[1])!r}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _compile_node(lines)
    next(lines)
    return (
        f"IF(features[{feature}] <= {threshold}D, {left_sql}, {_compile_node(lines)})"
    )


def _calibrate_thresholds(
    held_out: DataFrame, score_sql: str, miss_cost: float
) -> dict[str, float]:
    """Return the lowest-cost threshold for each PII kind, placed midway between adjacent scores."""
    gain_by_score = (
        held_out.selectExpr(
            "kind", "label", f"{let({'features': 'features'}, score_sql)} AS score"
        )
        .groupBy("kind", "score")
        .agg(F.sum(when(col("label") == 1, miss_cost).otherwise(-1.0)).alias("gain"))
    )
    score_window = Window.partitionBy("kind").orderBy(desc("score"))
    cutoffs = gain_by_score.select(
        "kind",
        F.sum("gain").over(score_window).alias("gain"),
        ((col("score") + lead("score", default=0.0).over(score_window)) / 2).alias(
            "threshold"
        ),
    )
    best = (
        cutoffs.groupBy("kind")
        .agg(F.max(struct("gain", "threshold")).alias("cut"))
        .collect()
    )
    # If no cutoff has a positive gain, use a threshold that no score can reach.
    return dict.fromkeys(PII_KINDS, _DEFAULT_THRESHOLD) | {
        kind: cutoff.threshold if cutoff.gain > 0 else 2.0 for kind, cutoff in best
    }
