"""Document fingerprints: one-permutation MinHash with built-in functions only.

Each shingle is hashed once; the hash chooses a bin and competes for its minimum. Empty
bins borrow from a filled bin found by fixed random tries (optimal densification),
and only the low-order bits of each minimum are kept. ``likeness`` corrects the share of
equal bins for the bits that agree by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmesh.llm.common import computed_once, staged, words

SHINGLE_WORDS = 5
BINS = 128
BITS = 8
#: Bits of a hash below its bin number; the largest such value marks an empty bin.
_BELOW = 56
_EMPTY = (1 << _BELOW) - 1

#: Bins that an empty bin tries in turn before it ranks all filled ones.
_TRIES = 8


def with_fingerprint(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Adds ``name``: array of BINS low-order values, empty for a text without words. A
    text of fewer than five words is one shingle. Equal texts get equal fingerprints."""
    w, h, b, f = (f"_{name}_{x}" for x in ("words", "hashes", "bins", "filled"))

    def shingle(i: Column) -> Column:
        return F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)])

    last = F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0))
    # Hashes lose their sign bit, so their order is by bin and then by value.
    hashed = F.transform(F.sequence(F.lit(0), last), lambda i: F.shiftrightunsigned(shingle(i), 1))
    sentinels = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)),
                            lambda i: F.shiftleft(i.cast("long"), _BELOW).bitwiseOR(F.lit(_EMPTY)))

    def bin_of(x: Column) -> Column:
        return F.shiftright(x, _BELOW)

    first_of_bin = F.filter(h, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(h, i - 1))))
    filled = F.transform(b, lambda x: F.when(x.bitwiseAND(F.lit(_EMPTY)) != _EMPTY, x))

    def tried(i: Column, t: int) -> Column:
        return F.get(f, F.pmod(F.xxhash64(i, F.lit(t)), F.lit(BINS)).cast("int"))

    def lender(i: Column) -> Column:
        """The value of the filled bin that comes first in the empty bin's own order."""
        ranked = F.transform(F.filter(f, lambda x: x.isNotNull()), lambda x: F.struct(
            F.xxhash64(i, bin_of(x)).alias("rank"), x.alias("value")))
        return F.array_min(ranked)["value"]

    dense = F.transform(f, lambda x, i: F.coalesce(x, *[tried(i, t) for t in range(_TRIES)], lender(i)))
    low = F.transform(dense, lambda x: x.bitwiseAND(F.lit((1 << BITS) - 1)).cast("int"))
    return (df.withColumn(w, words(text)).withColumn(h, F.sort_array(F.concat(hashed, sentinels)))
            .withColumn(b, first_of_bin).withColumn(f, filled)
            .withColumn(name, F.when(F.size(w) > 0, low).otherwise(F.array().cast("array<int>"))).drop(w, h, b, f))


def packed(fingerprint: Column) -> Column:
    """The low-order values as one lower-case hex string, empty for a text without words."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), BITS // 4, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingle sets, from 0 to 1. Two texts without
    words are alike (1); one without words is unlike any other (0)."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda e: e)) / BINS
    chance = 2.0 ** -BITS
    estimate = F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))
    return (F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0)
            .when((F.size(a) == 0) | (F.size(b) == 0), 0.0).otherwise(estimate))


def with_next(docs: DataFrame, id_col: str, columns: dict[str, Column], ranges: int = 256) -> DataFrame:
    """Each row with ``columns`` of the next row by ascending id; the last row gets those
    of the first.

    Ids are cut into ranges of near-equal counts, so no task orders more than its range.
    The first row of each range is repeated at the end of the range before it."""
    bounds = sorted(set(docs.approxQuantile(id_col, [i / ranges for i in range(1, ranges)], 0.25 / ranges)))
    at = F.size(F.filter(F.lit(bounds).cast("array<double>"), lambda b: b <= F.col(id_col))) if bounds else F.lit(0)
    ranged = docs.withColumn("_range", F.coalesce(at, F.lit(0))).withColumn("_extra", F.lit(False))
    used = sorted(r["_range"] for r in ranged.select("_range").distinct().collect())  # ``ranges`` numbers at most
    if not used:
        return docs.withColumns(columns)
    before = {r: used[i - 1] for i, r in enumerate(used)}
    order = [F.col(id_col), *[c for c in columns.values()]]
    first = (ranged.withColumn("_n", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
             .where("_n = 1").drop("_n"))
    moved = F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), F.col("_range"))
    both = ranged.unionByName(first.withColumn("_range", moved).withColumn("_extra", F.lit(True)))
    window = Window.partitionBy("_range").orderBy("_extra", *order)
    return (both.withColumns({name: F.lead(c).over(window) for name, c in columns.items()})
            .where(~F.col("_extra")).drop("_range", "_extra"))


def fingerprint_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each document, of an edited copy and of the next document.

    The copy's last quarter of code points is replaced by the first as many of the next
    document. Returns id, n_chars, edited (text), the fingerprints ``own`` and
    ``edited_own``, near_edited and near_next. Null texts count as empty; rows with one id
    follow each other by their text; other columns are not read."""
    base = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    with_own = staged(with_fingerprint(base, F.col("text"), "own"), "fingerprints")
    pairs = with_next(with_own, "id", {"next_text": F.col("text"), "next_own": F.col("own")})
    n = F.length("text")
    k = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - k), F.substring("next_text", F.lit(1), k))
    full = with_fingerprint(pairs.withColumn("edited", edited), F.col("edited"), "edited_own")
    return computed_once(full.select(
        F.col("id").alias(id_col), n.cast("long").alias("n_chars"), "edited", "own", "edited_own",
        likeness(F.col("own"), F.col("edited_own")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next")))
