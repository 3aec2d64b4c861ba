"""Dealing documents into shards of bounded size by extendible hashing (Fagin and others, 1979).

A document's address is a hash of its id and text, and a shard holds all addresses that begin with certain
bits. Only a bucket that is too large splits, on its next bit, so when the corpus grows every other shard
keeps its name and its documents. The directory is a table, and everything runs in built-in functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from campusworks.llm.columns import with_lookup_columns
from campusworks.sources.scratch import materialize

# What a number, a date or a flag counts as.
VALUE_BYTES = 8

_ADDRESS_BITS = 62
# A page of the directory looks this many bits further than an even spread of the bytes would need.
_SPARE_BITS = 4
_SHARD_COLUMNS = ("shard_id", "shard_depth", "shard_bytes", "oversized")


def assign_shards(
    docs: DataFrame, max_bytes: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Give each document a shard of at most ``max_bytes``.

    All of a document's own columns count: texts by their UTF-8 bytes, and nested values by those of their JSON.

    Adds ``n_bytes``, ``shard_id`` (in binary, a 1 followed by the shard's address bits), ``shard_depth``
    (the number of those bits), ``shard_bytes`` and ``oversized``.

    No bit separates rows that agree in id and text. If they exceed the limit, or one very long text does,
    they get a shard of their own that is marked ``oversized``. Copies of a text under different ids spread
    like any other rows. A null text has no bytes, a null id is hashed like a value, and an empty table has
    no shards. Columns named like the results are replaced.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    address = F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - _ADDRESS_BITS)
    docs = docs.withColumn(
        "n_bytes",
        sum(map(_field_size_bytes, docs.drop("n_bytes", *_SHARD_COLUMNS).schema)),
    )
    pages = _build_directory(
        materialize(docs.select(address.alias("address"), "n_bytes")), max_bytes
    )

    docs = docs.withColumns({name: F.lit(None) for name in _SHARD_COLUMNS})
    for bits, page in pages:
        docs = with_lookup_columns(
            docs,
            _address_prefix(address, bits),
            page,
            lambda entry: {c: F.coalesce(c, entry[c]) for c in _SHARD_COLUMNS},
        )
    return docs


def write_shards(assigned: DataFrame, folder: str) -> DataFrame:
    """Write the result of ``assign_shards`` as one Parquet file per shard, and return the rows of those files.

    The files lie in ``folder/shard_id=...``. The folder must not exist yet.
    """
    shards = assigned.agg(F.approx_count_distinct("shard_id")).first()[0]
    assigned.repartition(max(shards, 1), "shard_id").write.partitionBy(
        "shard_id"
    ).parquet(folder)
    return assigned.sparkSession.read.schema(assigned.schema).parquet(folder)


def _field_size_bytes(field: StructField) -> Column:
    value = F.col("`" + field.name.replace("`", "``") + "`")
    if isinstance(field.dataType, ArrayType | MapType | StructType | VariantType):
        value = F.to_json(value)
    elif not isinstance(field.dataType, StringType | BinaryType):
        return F.lit(VALUE_BYTES)
    return F.coalesce(F.octet_length(value), F.lit(0)).cast("long")


def _address_prefix(address: Column, bits: int | Column) -> Column:
    """The first bits of an address, behind a 1 that marks how many they are."""
    marked = address.bitwiseOR(F.lit(1 << _ADDRESS_BITS))
    return F.call_function("shiftright", marked, F.lit(_ADDRESS_BITS) - bits)


def _build_directory(sizes: DataFrame, max_bytes: int) -> list[tuple[int, DataFrame]]:
    """The pages of the directory, each with the number of address bits that index it.

    There is a further page only for the buckets that are still too large at the end of the one before, so a
    few deep splits do not double the whole directory.
    """
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    pages = []
    fewest = 0
    bits = (total // max_bytes).bit_length() + _SPARE_BITS
    while True:
        bits = min(bits, _ADDRESS_BITS)
        page = materialize(_build_directory_page(sizes, fewest, bits, max_bytes))
        pages.append((bits, page))
        unsettled = page.filter(F.col("shard_id").isNull())
        if unsettled.isEmpty():
            return pages
        sizes = materialize(
            sizes.join(
                unsettled,
                _address_prefix(F.col("address"), bits) == F.col("key"),
                "left_semi",
            )
        )
        fewest, bits = bits + 1, bits + 2 * _SPARE_BITS


def _build_directory_page(
    sizes: DataFrame, fewest: int, bits: int, max_bytes: int
) -> DataFrame:
    """For each prefix of ``bits`` bits that is in use, the first bucket on its way down that need not split."""
    entries = sizes.groupBy(_address_prefix(F.col("address"), bits).alias("key")).agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.min("address").alias("lowest"),
        F.max("address").alias("highest"),
    )
    ways = entries.withColumn(
        "shard_depth", F.explode(F.sequence(F.lit(fewest), F.lit(bits)))
    )
    ways = materialize(
        ways.withColumn(
            "shard_id", _address_prefix(F.col("lowest"), F.col("shard_depth"))
        )
    )
    buckets = ways.groupBy("shard_id").agg(
        F.sum("n_bytes").alias("shard_bytes"),
        (F.min("lowest") == F.max("highest")).alias("indivisible"),
    )
    settled = materialize(
        buckets.filter((F.col("shard_bytes") <= max_bytes) | F.col("indivisible"))
    )
    bucket = F.when(
        F.col("shard_bytes").isNotNull(),
        F.struct("shard_depth", "shard_id", "shard_bytes"),
    )
    chosen = (
        ways.join(settled, "shard_id", "left")
        .groupBy("key")
        .agg(F.min(bucket).alias("bucket"))
    )
    return chosen.select(
        "key", "bucket.*", (F.col("bucket.shard_bytes") > max_bytes).alias("oversized")
    )
