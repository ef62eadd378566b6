"""Find each word's best match within edit distance 1, without pairwise comparisons.

A word of n characters has 2n + 1 patterns, each with a wildcard either substituted or inserted at one position.
Two words share a pattern if and only if they differ by at most one insertion, deletion or substitution.
The best match can therefore be found by aggregating per pattern and then per word.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, length

from starforge.operators.lookups import lookup

# Length of a SHA-256 hex digest. Patterns at least this long are hashed to limit shuffle size.
_DIGEST_LENGTH = 64


def min_rank_within_one_edit(
    words: DataFrame, by: Sequence[str], word_col: str, rank_col: str
) -> DataFrame:
    """Return the lowest rank within edit distance 1 of each distinct word per `by` group, including its own rank.

    `rank_col` must be numeric and unique. It serves as the word's ID, to avoid repeating the text per pattern.
    """
    vocabulary = words.groupBy(*by, word_col).agg(F.min(rank_col).alias("_own"))
    # Pattern generation is quadratic in word length, so skip words with no other word of similar length.
    with_length = vocabulary.withColumn("_size", length(word_col))
    lengths = (
        with_length.selectExpr(*by, "explode(sequence(_size - 1, _size + 1)) AS _size")
        .groupBy(*by, "_size")
        .count()
    )
    candidates = lookup(
        with_length, lengths.filter("count > 1"), [*by, "_size"], "left_semi"
    )
    # Even steps insert the wildcard; odd steps substitute it for a character.
    steps = candidates.selectExpr(
        "*", f"explode(sequence(0, 2 * length({word_col}))) AS _step"
    )
    wildcards = steps.selectExpr(
        *by,
        "_own",
        "int(_step DIV 2) AS _blank",
        f"left({word_col}, _blank) || substr({word_col}, _blank + 1 + _step % 2) AS _rest",
    )
    patterns = wildcards.withColumn(
        "_rest", expr(f"IF(length(_rest) < {_DIGEST_LENGTH}, _rest, sha2(_rest, 256))")
    )
    join_keys = [*by, "_blank", "_rest"]
    stats = patterns.groupBy(*join_keys).agg(
        F.min("_own").alias("_best"), count("*").alias("_words")
    )
    matches = (
        lookup(patterns, stats.filter("_words > 1"), join_keys)
        .groupBy("_own")
        .agg(F.min("_best").alias("_best"))
    )
    return vocabulary.join(matches, "_own", "left").select(
        *by, word_col, coalesce("_best", "_own").alias(rank_col)
    )
