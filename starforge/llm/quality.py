"""Rule-based document quality filtering with host-level blocking.

If most of a host's documents fail the rules, its passing documents are rejected too. Each host's failure rate is
first shrunk towards the corpus rate, using a beta prior fitted to all hosts, so that a few bad pages do not block
a small host.

Null text has no words and fails. Documents with a null host skip the host check. Every row is evaluated and
counted regardless of its `doc_id`, including duplicates. Empty input returns an empty result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    regexp_replace,
    size,
    try_parse_url,
)

from starforge.llm.corpus import (
    fingerprint,
    join_keys,
    unique_column_name,
    valid_utf8_text,
)
from starforge.llm.expressions import quoted
from starforge.operators.lookups import lookup
from starforge.session import materialize_as_parquet

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
CAPITAL = r"\p{Lu}"

# Maps each rule name to the SQL predicate that is true when a document fails it.
BASE_RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
RULES = BASE_RULES | {
    "symbols": "100 * n_symbols > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "shouting": "100 * n_capitals > 40 * word_chars",
}

# Bounds on the prior strength, as an equivalent number of documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 10_000.0

# A trigram's hash and start offset are packed into one sortable long, with the offset in this many low bits.
_START_BITS = 31


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on failure rates, parameterized by its mean and strength (equivalent sample size)."""

    mean: float
    strength: float

    def shrink(self, failures: Column, documents: Column) -> Column:
        return (failures + self.mean * self.strength) / (documents + self.strength)


def evaluate_documents(
    docs: DataFrame, source_col: str = "source", min_pass_ratio: float = 0.5
) -> DataFrame:
    """Return one row per document with its metrics, `failed_rules`, host status and `kept` flag.

    `source_col` names the column holding a URL or hostname. A host is blocked if its smoothed pass rate is
    below `min_pass_ratio` times the corpus pass rate. Other columns are ignored.
    """
    metrics_df = materialize_as_parquet(compute_document_metrics(docs, source_col))
    hosts_df = evaluate_hosts(metrics_df, min_pass_ratio).select(
        "host", "host_failure_rate", "host_blocked"
    )
    evaluated_df = lookup(metrics_df, hosts_df, "host", "left").fillna(
        {"host_blocked": False}
    )
    return evaluated_df.withColumn(
        "kept", expr("size(failed_rules) = 0 AND NOT host_blocked")
    )


def filter_by_quality(
    docs: DataFrame, source_col: str = "source", min_pass_ratio: float = 0.5
) -> DataFrame:
    """Return the rows that pass `evaluate_documents`, with all columns unchanged."""
    join_key = unique_column_name(docs, "key")
    rejected_df = materialize_as_parquet(
        evaluate_documents(docs, source_col, min_pass_ratio)
        .filter("NOT kept")
        .select("key")
        .distinct()
    )
    return join_keys(
        docs.withColumn(join_key, fingerprint(source_col, "text")),
        rejected_df.toDF(join_key),
        join_key,
        "left_anti",
    ).drop(join_key)


def extract_domain(url_or_host: Column) -> Column:
    """Extract the lowercase host from a URL, stripping a leading `www.`. Non-URL values are treated as hostnames."""
    value = url_or_host.cast("string")
    return regexp_replace(
        lower(coalesce(try_parse_url(value, lit("HOST")), value)), r"^www\.", ""
    )


def compute_document_metrics(docs: DataFrame, source_col: str) -> DataFrame:
    """Count words, symbols and repetitions in each full text and list its failed rules, without a shuffle."""
    text_df = docs.select(
        "doc_id",
        fingerprint(source_col, "text").alias("key"),
        extract_domain(col(source_col)).alias("host"),
        valid_utf8_text().alias("text"),
    )
    # Text is mostly lowercase letters and spaces. Stripping them once speeds up the regex scans for rarer characters.
    tokenized_df = text_df.selectExpr(
        "*",
        "regexp_replace(text, '[a-z ]+', '') AS marks",
        f"regexp_extract_all(text, {quoted(WORD)}, 0) AS words",
        f"filter(split(text, '\n'), line -> line RLIKE {quoted(WORD)}) AS lines",
    )
    metrics_df = _count_repeated_words(tokenized_df).selectExpr(
        "doc_id",
        "key",
        "host",
        "bigint(size(words)) AS n_words",
        "bigint(length(array_join(words, ''))) AS word_chars",
        f"bigint(regexp_count(marks, {quoted(SYMBOL)})) AS n_symbols",
        f"bigint(regexp_count(marks, {quoted(CAPITAL)})) AS n_capitals",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        "n_repeat_words",
    )
    rule_checks = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in RULES.items()
    )
    return metrics_df.withColumn(
        "failed_rules", expr(f"array_compact(array({rule_checks}))")
    )


def _count_repeated_words(tokenized_df: DataFrame) -> DataFrame:
    """Add `n_repeat_words`: the number of `words` covered by a trigram that occurs more than once in the row.

    Sorting makes duplicate trigrams adjacent. All trigrams are first sorted as longs (hash in the high bits, start
    offset in the low bits), and only the few that share a hash are then sorted and compared as strings.
    """

    def filter_duplicates_sql(sorted_array: str, key_template: str) -> str:
        current_key, *adjacent_keys = map(
            key_template.format,
            ("own", f"get({sorted_array}, i - 1)", f"get({sorted_array}, i + 1)"),
        )
        return f"filter({sorted_array}, (own, i) -> {current_key} IN ({', '.join(adjacent_keys)}))"

    packed_hash = (
        f"shiftleft(xxhash64(word, words[i + 1], words[i + 2]), {_START_BITS}) | i"
    )
    trigram_hashes = f"transform(slice(words, 1, greatest(size(words) - 2, 0)), (word, i) -> {packed_hash})"
    candidates = filter_duplicates_sql("hashed", f"shiftright({{}}, {_START_BITS})")
    candidate_starts = (
        f"transform({candidates}, own -> int(own & {2**_START_BITS - 1}))"
    )
    trigram = "concat_ws(' ', words[start], words[start + 1], words[start + 2])"
    candidate_trigrams = f"transform({candidate_starts}, start -> named_struct('gram', {trigram}, 'start', start))"
    covered_count = "aggregate(transform(starts, (start, i) -> least(3, get(starts, i + 1) - start)), 0L, (a, b) -> a + b)"
    return (
        tokenized_df.withColumn("hashed", expr(f"sort_array({trigram_hashes})"))
        .withColumn("windows", expr(f"sort_array({candidate_trigrams})"))
        .withColumn(
            "starts",
            expr(f"sort_array({filter_duplicates_sql('windows', '{}.gram')}.start)"),
        )
        .withColumn("n_repeat_words", expr(covered_count))
        .drop("hashed", "windows", "starts")
    )


def evaluate_hosts(metrics_df: DataFrame, min_pass_ratio: float = 0.5) -> DataFrame:
    """Return each host's `documents` and `failures` counts, smoothed `host_failure_rate` and `host_blocked` flag."""
    hosts_df = materialize_as_parquet(
        metrics_df.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            count("*").alias("documents"),
            count_if(size("failed_rules") > 0).alias("failures"),
        )
    )
    prior = fit_prior(hosts_df)
    failure_rate = prior.shrink(col("failures"), col("documents"))
    return hosts_df.withColumns(
        {
            "host_failure_rate": failure_rate,
            "host_blocked": 1 - failure_rate < min_pass_ratio * (1 - prior.mean),
        }
    )


def fit_prior(hosts_df: DataFrame) -> BetaPrior:
    """Fit the beta prior using the weighted method of moments (Kleinman, 1973).

    The more host failure rates vary beyond sampling noise (overdispersion), the weaker the prior.
    """
    n_hosts, n_docs, n_failures, sum_sq_sizes, weighted_sq_rates = hosts_df.selectExpr(
        "count(*)",
        "sum(documents)",
        "sum(failures)",
        "sum(pow(documents, 2))",
        "sum(pow(failures, 2) / documents)",
    ).first()
    if not n_hosts:
        return BetaPrior(0.0, STRONGEST_PRIOR)
    mean = n_failures / n_docs
    bernoulli_var = mean * (1 - mean)
    excess_var = weighted_sq_rates - n_docs * mean**2 - bernoulli_var * (n_hosts - 1)
    max_excess_var = bernoulli_var * (n_docs - sum_sq_sizes / n_docs - (n_hosts - 1))
    if excess_var <= 0 or max_excess_var <= 0:
        return BetaPrior(mean, STRONGEST_PRIOR)
    return BetaPrior(
        mean, min(max(max_excess_var / excess_var - 1, WEAKEST_PRIOR), STRONGEST_PRIOR)
    )
