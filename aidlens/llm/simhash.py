"""SimHash fingerprinting and near-duplicate search, using only Spark SQL functions.

Each term of a text contributes to a weighted sum for each of 64 bits: its weight is added where the term's hash has
a one and subtracted where it has a zero. Texts that share most of their terms then differ in few bits (Charikar, 2002).

When fingerprints are split into bit blocks, two within a Hamming radius differ in at most that many blocks. There is
one table per combination of matching blocks, keyed by those blocks permuted to the front, so every near-duplicate
pair shares a bucket in at least one table (Manku, Jain and Das Sarma, 2007).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidlens.llm.hot_keys import HotKeys
from aidlens.llm.rows import sanitise_text
from aidlens.operators.counting import repeat_rows
from aidlens.sources.workspace import checkpoint

BITS = 64
MAX_TERM_WEIGHT = 32


@dataclass(frozen=True)
class BlockTables:
    """Hash table layout for finding fingerprints within a Hamming distance of `radius`.

    More `blocks` give more tables with longer keys: the default has 20 tables with keys of about 32 bits, which suits
    a few billion fingerprints. Buckets larger than `tile` are split into tiles and compared across multiple tasks.
    """

    radius: int = 3
    blocks: int = 6
    tile: int = 256

    def __post_init__(self):
        if not 0 <= self.radius < self.blocks <= BITS or self.tile < 1:
            raise ValueError(
                f"there must be more blocks than the radius, at most {BITS}, and a positive tile"
            )

    def choices(self) -> list[tuple[tuple[int, int], ...]]:
        """Return the (lowest bit, width) of each block in each table's key."""
        bounds = [BITS * block // self.blocks for block in range(self.blocks + 1)]
        return list(
            combinations(
                [(low, high - low) for low, high in pairwise(bounds)],
                self.blocks - self.radius,
            )
        )

    def keys(self, fingerprint_col: str) -> Column:
        """Return one bucket key per table: the fingerprint's leading bits under that table's block permutation."""

        def build_key_sql(key_blocks: tuple[tuple[int, int], ...]) -> str:
            key_sql = "0L"
            for low, width in key_blocks:
                block_sql = f"shiftrightunsigned(shiftleft({fingerprint_col}, {BITS - low - width}), {BITS - width})"
                key_sql = f"shiftleft({key_sql}, {width}) | {block_sql}"
            return key_sql

        return F.expr(f"array({', '.join(map(build_key_sql, self.choices()))})")

    def first_shared(self, xor_bits: Column) -> Column:
        """Return the index of the first table in which two fingerprints share a key, given their XOR."""
        masks = [
            sum(((1 << width) - 1) << low for low, width in key_blocks)
            for key_blocks in self.choices()
        ]
        signed_masks = [
            F.lit(int.from_bytes(mask.to_bytes(8), signed=True)).cast("long")
            for mask in masks
        ]
        return (
            F.array_position(
                F.array(*[xor_bits.bitwiseAND(mask) for mask in signed_masks]), 0
            )
            - 1
        )


def fingerprint_texts(
    texts: DataFrame, key_cols: Sequence[str] = ("doc_id",), shingle_size: int = 2
) -> DataFrame:
    """Return each row's `key_cols` and the 64-bit SimHash `fingerprint` of its full `text`.

    A term is a shingle of `shingle_size` lowercased words, or fewer at the end of the text. Each occurrence is weighted
    by its byte length, capped at `MAX_TERM_WEIGHT`. This downweights short stop words without corpus statistics, so
    fingerprints are stable across runs. A sum of zero gives a zero bit; null and blank texts give 0.
    Null keys and duplicate rows are preserved, empty input gives no rows, and other columns are ignored. Weights are
    aggregated map-side, so only one row per text is shuffled, regardless of its length.
    """
    rows = texts.select(
        F.struct(*key_cols).alias("keys"), sanitise_text().alias("text")
    )
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\S+"), 0)
    rows = rows.select(
        "keys",
        F.xxhash64("text").alias("digest"),
        F.explode(F.array(words)).alias("words"),
    )
    fields = [f"word{offset}" for offset in range(shingle_size)]
    shifted = [
        F.slice("words", offset + 1, F.size("words")).alias(field)
        for offset, field in enumerate(fields)
    ]
    terms = rows.select(
        "keys",
        "digest",
        F.posexplode_outer(F.arrays_zip(*shifted)).alias("position", "term"),
    )
    word_cols = [F.col("term")[field] for field in fields]
    terms = terms.select(
        "keys",
        "digest",
        (F.zeroifnull("position") == 0).alias("is_first"),
        F.xxhash64(*word_cols).alias("hash"),
        F.least(
            sum(F.zeroifnull(F.octet_length(word)) for word in word_cols),
            F.lit(MAX_TERM_WEIGHT),
        ).alias("weight"),
    )
    # Duplicate rows are aggregated together, which scales the sums but preserves their signs.
    bit_sums = [f"sum(weight * (2 * getbit(hash, {bit}) - 1))" for bit in range(BITS)]
    bits = [
        F.expr(f"shiftleft(bigint({bit_sum} > 0), {bit})")
        for bit, bit_sum in enumerate(bit_sums)
    ]
    fingerprints = terms.groupBy("keys", "digest").agg(
        reduce(lambda acc, bit: acc.bitwiseOR(bit), bits).alias("fingerprint"),
        F.count_if("is_first").alias("copies"),
    )
    return repeat_rows(checkpoint(fingerprints)).select("keys.*", "fingerprint")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts and about 0.5 for unrelated ones."""
    left, right = (
        F.col(column) if isinstance(column, str) else column for column in (left, right)
    )
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def find_near_pairs(
    fingerprints: DataFrame, tables: BlockTables = BlockTables()
) -> DataFrame:
    """Return each distinct pair within the radius once, as `fingerprint` < `neighbour` with its Hamming `distance`."""
    pairs = _build_neighbour_lists(_count_fingerprints(fingerprints), tables).select(
        "fingerprint", F.inline("neighbours")
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("neighbour")))
    return pairs.filter("fingerprint < neighbour").select(
        "fingerprint", "neighbour", distance.alias("distance")
    )


def with_near_counts(
    fingerprints: DataFrame, tables: BlockTables = BlockTables()
) -> DataFrame:
    """Add or replace `n_near`, the number of other rows within the radius, or null if `fingerprint` is null.

    Neighbours are counted within tiles, so a large near-duplicate cluster is never exploded into one row per pair.
    """
    fingerprint_counts = _count_fingerprints(fingerprints)
    n_neighbours = F.aggregate(
        "neighbours.copies", F.lit(0).cast("long"), lambda acc, copies: acc + copies
    )
    near = _build_neighbour_lists(fingerprint_counts, tables).select(
        "fingerprint", n_neighbours.alias("n")
    )
    exact = fingerprint_counts.select("fingerprint", (F.col("copies") - 1).alias("n"))
    totals = checkpoint(
        exact.unionByName(near).groupBy("fingerprint").agg(F.sum("n").alias("n_near"))
    )
    return HotKeys(fingerprint_counts, ["fingerprint"], "copies").join(
        fingerprints.drop("n_near"), totals, "left"
    )


def _count_fingerprints(fingerprints: DataFrame) -> DataFrame:
    return checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.count("*").alias("copies"))
    )


def _build_neighbour_lists(
    fingerprint_counts: DataFrame, tables: BlockTables
) -> DataFrame:
    """Return partial `neighbours` lists (with `copies`) per `fingerprint`; each neighbour is in exactly one of them."""
    bucket_cols = ["table", "key"]
    entries = fingerprint_counts.dropna().select(
        "*", F.posexplode(tables.keys("fingerprint")).alias(*bucket_cols)
    )
    shared_buckets = checkpoint(
        entries.groupBy(*bucket_cols).count().filter("count > 1")
    )
    salt = F.pmod(
        F.xxhash64("fingerprint"), F.ceil(F.col("count") / tables.tile)
    ).alias("part")
    member = F.struct(F.col("fingerprint").alias("neighbour"), "copies")
    candidates = HotKeys(shared_buckets, bucket_cols, "count").join(
        entries, shared_buckets
    )
    parts = checkpoint(
        candidates.groupBy(*bucket_cols, salt).agg(
            F.collect_list(member).alias("members")
        )
    )

    part_ids = parts.select(*bucket_cols, "part")
    tiles = part_ids.join(
        part_ids.withColumnRenamed("part", "other_part"), bucket_cols
    ).join(parts, [*bucket_cols, "part"])
    other_parts = parts.withColumnsRenamed({"part": "other_part", "members": "others"})
    probes = tiles.join(other_parts, [*bucket_cols, "other_part"]).select(
        "table", "others", F.explode("members.neighbour").alias("fingerprint")
    )

    def is_new_neighbour(candidate: Column) -> Column:
        xor_bits = F.col("fingerprint").bitwiseXOR(candidate["neighbour"])
        return F.bit_count(xor_bits).between(1, tables.radius) & (
            tables.first_shared(xor_bits) == F.col("table")
        )

    neighbours = F.explode(F.array(F.filter("others", is_new_neighbour)))
    return probes.select("fingerprint", neighbours.alias("neighbours")).filter(
        F.size("neighbours") > 0
    )
