"""URL filtering with allowlists and blocklists of any size.

Each URL is expanded into the few lookup expressions that a rule could match: a host suffix combined with a path
prefix. These are equi-joined to the rules on the first four bytes of their SHA-256, and each match is verified
against the full digest. The pages are scanned once and only the rules are ever broadcast. Only Spark's built-in
functions are used.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusworks.llm.columns import bind_once, lower_ascii, unused_column_name
from campusworks.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_SHORT_HASH_BYTES = 4


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a table for ``apply_url_rules`` from a small number of (verdict, host, path) tuples."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(
            rows.cast("array<struct<verdict: string, host: string, path: string>>")
        )
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Match each URL against ``rules``, a table of ``verdict``, ``host`` and ``path``.

    A URL's host runs from its first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased, and
    its path from there to a ``?`` or ``#``. A rule matches its host and all subdomains if its path is a prefix of
    the URL's. The longest rule takes precedence; ties go to the longer host, and then to a block rule.

    Adds ``host``, ``path``, ``rule`` (its host and path, or null) and ``verdict`` (``default`` if no rule matches).

    A URL that is null or lacks ``://`` has an empty host and path, and matches no rule. URLs of any length are
    supported, and duplicate rows get the same verdict. A rule without a host or verdict is ignored, one without
    a path matches every path, and rules are deduplicated. Empty input gives empty output. Existing columns with
    the output names are overwritten.
    """
    url = F.coalesce(url_col, F.lit(""))
    host = lower_ascii(F.regexp_extract(url, _URL_PARTS_PATTERN, 1))
    path = F.regexp_extract(url, _URL_PARTS_PATTERN, 2)
    rules = rules.filter((F.col("host") != "") & F.col("verdict").isNotNull())
    rules = rules.withColumns(
        {"host": lower_ascii(F.col("host")), "path": F.coalesce("path", F.lit(""))}
    )
    # Salt the key with the input partition id so that heavily duplicated rows do not skew a single task.
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(url), F.spark_partition_id())
    urls = pages.select(key, F.struct("*"), host, path).toDF(
        "key", "page", "host", "path"
    )

    candidates = _with_hashes(_build_lookup_expressions(urls, rules)).join(
        _index(rules), "short_hash", "left"
    )
    match = F.get(
        F.filter("listed", lambda rule: rule.digest == F.col("digest")), 0
    ).best
    is_page = F.col("page").isNotNull()
    best_rule_col = unused_column_name(pages)
    confirmed = candidates.filter(is_page | match.isNotNull())
    resolved = confirmed.withColumn(
        best_rule_col, F.max(match).over(Window.partitionBy("key"))
    )
    verdict = F.coalesce(F.col(best_rule_col).verdict, F.lit(default))
    output_columns = {
        "host": host,
        "path": path,
        "rule": F.col(best_rule_col).rule,
        "verdict": verdict,
    }
    return (
        resolved.filter(is_page)
        .select("page.*", best_rule_col)
        .withColumns(output_columns)
        .drop(best_rule_col)
    )


def _index(rules: DataFrame) -> DataFrame:
    """Index rules by ``short_hash``. ``listed`` holds each full digest with its highest-precedence rule, ``best``."""
    precedence = F.struct(
        (F.length("host") + F.length("path")).alias("length"),
        F.length("host").alias("host_length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        F.concat("host", "path").alias("rule"),
        "verdict",
    )
    index = (
        _with_hashes(rules)
        .groupBy("short_hash", "digest")
        .agg(F.max(precedence).alias("best"))
    )
    return materialize(
        index.groupBy("short_hash").agg(
            F.collect_list(F.struct("digest", "best")).alias("listed")
        )
    )


def _with_hashes(expressions: DataFrame) -> DataFrame:
    hashed = expressions.withColumn(
        "digest", F.unhex(F.sha2(F.concat_ws("#", "host", "path"), 256))
    )
    return hashed.withColumn("short_hash", F.substring("digest", 1, _SHORT_HASH_BYTES))


def _build_lookup_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into (host suffix, path prefix) pairs, limited to the lengths that occur in the rules.

    This bounds the number of expressions for a long URL without missing any rule. The ``page`` payload is carried
    on one extra row, whose expression is derived from its key and cannot match a rule.
    """
    label_counts, path_lengths = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()

    def filter_lengths(lengths: list[int], max_length: Column) -> Column:
        return bind_once(
            max_length,
            lambda limit: F.filter(
                F.lit(lengths).cast("array<int>"), lambda length: length <= limit
            ),
        )

    def build_host_suffixes(labels: Column) -> Column:
        return F.transform(
            filter_lengths(label_counts, F.size(labels)),
            lambda n: F.array_join(F.slice(labels, -n, n), "."),
        )

    path_prefixes = F.transform(
        filter_lengths(path_lengths, F.length("path")), lambda n: F.left("path", n)
    )
    sentinel_host = F.array(F.concat(F.lit("#"), F.col("key").cast("string")))
    hosts = F.posexplode(
        F.concat(sentinel_host, bind_once(F.split("host", r"\."), build_host_suffixes))
    ).alias("number", "host")
    is_payload_row = F.col("number") == 0
    paths = F.explode(
        F.when(is_payload_row, F.lit([""])).otherwise(path_prefixes)
    ).alias("path")
    by_host = urls.select("key", "page", "path", hosts)
    return by_host.select(
        "key", F.when(is_payload_row, F.col("page")).alias("page"), "host", paths
    )
