"""Short fingerprints of texts whose likeness estimates how much the texts share.

One-permutation MinHash: every five-word shingle is hashed once, the hash's top
bits choose one of 128 bins, and each bin keeps its least hash. An empty bin
borrows from a filled one: it tries random bins that depend on the bin and the
attempt alone, so that all filled bins are equally likely and equal sets borrow
alike. After a few failed attempts a random order of all filled bins decides. Four low-order bits of each bin are packed into 64-bit words.

Two unlike texts agree in a sixteenth of the bins by chance; the likeness is
corrected for that. Everything is a column expression on the text's own row: no
shuffle and no Python function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BIN_BITS = 7
KEPT_BITS = 4
BINS = 1 << BIN_BITS
# Random bins that an empty bin tries before it orders all filled ones.
ATTEMPTS = 4
PACKED_WORDS = BINS * KEPT_BITS // 64


def _bin(hashed: str) -> str:
    return f"shiftrightunsigned({hashed}, {64 - BIN_BITS})"


def _pack(word: int) -> str:
    """SQL for one packed word: the low-order bits of its bins, one after another."""
    per_word = 64 // KEPT_BITS
    return (f"aggregate(slice(_bins, {word * per_word + 1}, {per_word}), 0L, "
            f"(packed, x) -> shiftleft(packed, {KEPT_BITS}) | (x & {(1 << KEPT_BITS) - 1}))")


def add_fingerprint(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the packed fingerprint of each text, an array of longs, in column ``name``.

    Words are parted by white space, and upper and lower case count alike. A
    text of fewer than five words is one shingle. A text without words, null
    included, has a null fingerprint. Equal texts have equal fingerprints. An
    existing column ``name`` is replaced, and all others pass through.
    """
    following = ", ".join(f"get(_words, i + {k})" for k in range(1, SHINGLE_WORDS))
    attempts = ", ".join(f"try_element_at(own, xxhash64({k}, b) & {BINS - 1})" for k in range(ATTEMPTS))
    # White space at the ends would give empty words.
    trimmed = F.btrim(F.lower(F.col(text_col).cast("string")), F.lit(" \t\n\x0b\x0c\r"))
    rows = docs.select(F.struct("*").alias("_row"), trimmed.alias("_text"))
    steps = {
        "_words": r"if(_text <> '', transform(split(_text, '[\\x20\\x09-\\x0D]+'), w -> xxhash64(w)), NULL)",
        "_shingles": f"sort_array(if(size(_words) < {SHINGLE_WORDS}, array(xxhash64(_words)), "
                     f"slice(transform(_words, (w, i) -> xxhash64(w, {following})), 1, greatest(0, size(_words) - {SHINGLE_WORDS - 1}))))",
        # Hashes with equal top bits stand together; the first of them is the bin's least.
        "_least": f"filter(_shingles, (x, i) -> i = 0 OR {_bin('x')} <> {_bin('get(_shingles, i - 1)')})",
        # The inner name holds the map from filled bins to their least hashes, so that it is built only once.
        "_bins": f"flatten(transform(array(map_from_arrays(transform(_least, x -> {_bin('x')}), _least)), own -> "
                 f"transform(sequence(0L, {BINS - 1}L), b -> coalesce(try_element_at(own, b), {attempts}, "
                 f"array_min(transform(_least, x -> struct(xxhash64(b, {_bin('x')}), x))).x))))",
        "_packed": f"if(_words IS NOT NULL, array({', '.join(map(_pack, range(PACKED_WORDS)))}), NULL)",
    }
    for column, value in steps.items():
        rows = rows.withColumn(column, F.expr(value))
    others = [F.col(f"_row.`{c}`") for c in docs.columns if c != name]
    return rows.select(*others, F.col("_packed").alias(name))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two fingerprinted texts have in common, 0 to 1.

    Two texts without words are alike; one without words is unlike any other.
    """
    apart = F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))
    # Fold each group of four bits onto its lowest one, and count the groups that differ.
    pairs = F.transform(apart, lambda x: x.bitwiseOR(F.shiftrightunsigned(x, 1)))
    folded = F.transform(pairs, lambda x: F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 2)).bitwiseAND(0x1111111111111111)))
    differing = F.aggregate(folded, F.lit(0), lambda total, x: total + x)
    chance = 1 / (1 << KEPT_BITS)
    share = F.greatest(F.lit(0.0), (1 - differing / BINS - chance) / (1 - chance))
    return F.when(a.isNotNull() & b.isNotNull(), share).otherwise((a.isNull() & b.isNull()).cast("double"))


def fingerprint_text(fingerprint: Column) -> Column:
    """A packed fingerprint as 128 hexadecimal digits, one for each bin; empty for null."""
    return F.array_join(F.transform(F.coalesce(fingerprint, F.array().cast("array<long>")), lambda x: F.lpad(F.hex(x), 16, "0")), "")
