"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and are stored
as one table with a bit per language in every cell, so one lookup returns all languages that contain an n-gram.
The predicted language is the one with the most hits in the text, after correcting for expected false positives.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, expr, get, lit

from starforge.llm.corpus import valid_utf8_text
from starforge.llm.grams import SPACE, TextNormalizer, hash_ngrams
from starforge.llm.tasks import batched_udf, limit_arrow_batch_size, share
from starforge.session import materialize_as_parquet

UNDETERMINED = "und"
NGRAM_LENGTHS = (2, 4)
MAX_LANGUAGES = 256

CELL_BITS = 20
# One odd multiplier per hash function. Each is below 2^31, so its product with an n-gram hash fits in a Spark long.
PROBES = (0x2C1B3C6D, 0x297A2D39)

_BLOCK_CHARS = 2**16
_COUNT_BATCH_SIZE = 2**22


class LanguageFilters:
    """Bloom filters for all languages. Bit `b` of `planes[p, cell]` belongs to language `8 * p + b`."""

    def __init__(
        self, languages: list[str], planes: np.ndarray, normalizer: TextNormalizer
    ) -> None:
        self.languages = languages
        self._planes = planes
        self._fold = normalizer
        self.false_positive_rates = (self._popcounts(planes) / 2**CELL_BITS) ** len(
            PROBES
        )

    def classify(self, text: str) -> tuple[str, float]:
        """Return the predicted language and its fraction of all hits, corrected for false positives."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        hits, n_lookups = np.zeros(len(self.languages)), 0
        for ngrams in _iter_ngram_blocks(text, self._fold):
            masks = np.uint8(0xFF)
            for multiplier in PROBES:
                masks = masks & self._planes.take(
                    ngrams * np.uint32(multiplier) >> 32 - CELL_BITS, axis=1
                )
            hits += self._popcounts(masks)
            n_lookups += len(ngrams)
        # Solve hits = true_hits + (n_lookups - true_hits) * false positive rate for true_hits.
        true_hits = (hits - n_lookups * self.false_positive_rates).clip(0) / (
            1 - self.false_positive_rates
        )
        best_idx = true_hits.argmax()
        return self.languages[best_idx], (
            float(true_hits[best_idx] / true_hits.sum()) if true_hits[best_idx] else 0.0
        )

    def _popcounts(self, masks: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.count_nonzero(masks[bit // 8] & 1 << bit % 8)
                for bit in range(len(self.languages))
            ]
        )


def train_language_filters(
    examples: DataFrame, min_rate: float = 2e-6, min_rate_ratio: float = 0.25
) -> LanguageFilters:
    """Train the Bloom filters on the full `text` of every row with a non-null `lang`.

    An n-gram is added to a language's filter if its relative frequency in that language is at least `min_rate` and
    at least `min_rate_ratio` times its highest rate in any language. The first threshold bounds the filter's fill
    ratio, and the second excludes quotations and mislabelled text.
    """
    limit_arrow_batch_size(examples.sparkSession)
    normalizer = TextNormalizer()
    labelled_df = examples.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), valid_utf8_text().alias("text")
    )
    partial_counts_df = labelled_df.mapInArrow(
        lambda batches: _count_ngrams(batches, normalizer),
        "lang string, gram long, n long",
    )
    counts_df = materialize_as_parquet(
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals = (
        counts_df.groupBy("lang")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"the examples have more than {MAX_LANGUAGES} languages")
    languages = [row.lang for row in totals]

    table = np.zeros((2**CELL_BITS, -(-len(languages) // 64)), "<i8")
    if languages:
        rates_df = counts_df.withColumn(
            "bit", (array_position(lit(languages), col("lang")) - 1).cast("int")
        )
        rates_df = rates_df.withColumn(
            "rate", col("n") / get(lit([row.n for row in totals]), "bit")
        )
        selected_ngrams_df = (
            rates_df.filter(col("rate") >= min_rate)
            .withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
            .filter(col("rate") >= min_rate_ratio * col("highest"))
        )
        cell_exprs = ", ".join(
            f"shiftright(gram * {multiplier} % {2**32}, {32 - CELL_BITS})"
            for multiplier in PROBES
        )
        cells = (
            selected_ngrams_df.selectExpr(
                f"explode(array({cell_exprs})) AS cell", "bit DIV 64 AS word", "bit"
            )
            .groupBy("cell", "word")
            .agg(expr("bit_or(shiftleft(1L, bit % 64)) AS mask"))
            .toArrow()
        )
        table[cells["cell"].to_numpy(), cells["word"].to_numpy()] = cells[
            "mask"
        ].to_numpy()
    return LanguageFilters(
        languages, table.view(np.uint8).T[: -(-len(languages) // 8)].copy(), normalizer
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and a `score` between 0 and 1 to every row, replacing any columns with those names.

    The prediction depends only on `text`. It is `und` with score 0 if the text is null or has no letters, or if the
    model has no languages. Ties are broken by most training text, then by language name.
    """
    broadcast_filters = share(docs.sparkSession, filters)
    classify_udf = batched_udf(
        docs.sparkSession,
        lambda text: broadcast_filters.value.classify(text),
        "lang string, score double",
    )
    prediction = col("lang_pred")
    return docs.withColumn("lang_pred", classify_udf(valid_utf8_text())).withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def _iter_ngram_blocks(text: str, normalizer: TextNormalizer) -> Iterator[np.ndarray]:
    """Yield the 32-bit hashes of all n-grams in `text`, in blocks of bounded size."""
    points = np.concatenate(
        ([SPACE], normalizer(text)[0], [SPACE]), dtype=np.uint32, casting="unsafe"
    )
    for start in range(0, len(points), _BLOCK_CHARS):
        hashes = [
            hash_ngrams(points[start : start + _BLOCK_CHARS + n - 1], n)
            for n in NGRAM_LENGTHS
        ]
        yield (np.concatenate(hashes) >> 32).astype(np.uint32)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], normalizer: TextNormalizer
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts by language across documents to reduce the shuffle size."""
    buffers, n_buffered = defaultdict(list), 0

    def flush() -> Iterator[pa.RecordBatch]:
        while buffers:
            language, blocks = buffers.popitem()
            ngrams, counts = np.unique(np.concatenate(blocks), return_counts=True)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": ngrams.astype("i8"),
                    "n": counts,
                }
            )

    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            for ngrams in (
                _iter_ngram_blocks(text, normalizer)
                if any(map(str.isalpha, text))
                else ()
            ):
                buffers[language].append(ngrams)
                n_buffered += len(ngrams)
                if n_buffered >= _COUNT_BATCH_SIZE:
                    yield from flush()
                    n_buffered = 0
    yield from flush()
