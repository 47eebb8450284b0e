"""Document fingerprints as invertible Bloom lookup sketches, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boreline.session import materialize

# Paragraphs are lines; from 100 characters on, a line is cut at the next sentence end or after 100 more.
PARAGRAPH = r"[^\n]{1,100}[^.!?\n]{0,100}[.!?]*"
TABLES = 3
# Each pass empties cells of one table.  Ten passes decode a sketch with room to spare;
# one that is left over holds a knot and is built anew, larger.
PASSES = 10


def paragraph_digests(text: str) -> Column:
    """Hashes of a text's different paragraphs; none for a null or empty text."""
    parts = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def _width(digests: Column) -> Column:
    """Cells per table: the power of two from the number of digests plus eight on."""
    return F.pow(F.lit(2.0), F.length(F.bin(F.size(digests) + 7))).cast("long")


def _place(table: int, digest: Column, width: Column) -> Column:
    """The digest's only cell in a table.  At half the width, the cells of both halves fall together."""
    return F.shiftright(digest, 21 * table).bitwiseAND(width - 1)


def _check(digest: Column) -> Column:
    return F.xxhash64(digest).bitwiseAND(F.lit(0xFFFFFFFF))


def _let(value: Column, body) -> Column:
    """``body(value)``, with the value computed once."""
    return F.transform(F.array(value), body)[0]


def fingerprint(digests: Column) -> Column:
    """The sketch of a text, sized by its number of paragraphs.

    All cells in turn: ``-`` for an empty one, else in hex the number of
    digests (2 digits, modulo 256), their XOR (16) and that of their check
    hashes (8).  Digests are first parted by groups of cells, so that long texts
    take little more than proportional time.
    """
    xor = lambda own, value: F.aggregate(own, F.lit(0).cast("long"), lambda a, d: a.bitwiseXOR(value(d)))
    digits = lambda value, n: F.lpad(F.hex(value), n, "0")
    cell = lambda own: F.when(F.size(own) == 0, "-").otherwise(F.concat(
        digits(F.size(own) % 256, 2), digits(xor(own, lambda d: d), 16), digits(xor(own, _check), 8)))

    def table(t, size):
        width, group, low, high = (size[k] for k in ("width", "group", "low", "high"))
        bits = lambda d, mask: F.shiftright(d, 21 * t).bitwiseAND(mask)
        cells = lambda own: F.transform(F.sequence(F.lit(0).cast("long"), group - 1), lambda k: _let(
            F.filter(own, lambda d: bits(d, low) == k), cell))
        return F.flatten(F.transform(F.sequence(F.lit(0).cast("long"), width - 1, group), lambda first: _let(
            F.filter(digests, lambda d: bits(d, high) == first), cells)))

    group = F.pow(F.lit(2.0), F.floor(F.length(F.bin(F.size(digests) + 7)) / 2)).cast("long")
    return _let(F.struct(_width(digests).alias("width"), group.alias("group"), (group - 1).alias("low"), (_width(digests) - group).alias("high")),
                lambda size: F.lower(F.array_join(F.concat(*(table(t, size) for t in range(TABLES))), "")))


def _differences(pairs: DataFrame, attempt: int) -> DataFrame:
    """Count the digests in one version only, by subtracting sketches; null where decoding got stuck.

    Both versions take the width of the larger one's fingerprint; the other's
    fingerprint is its sketch here with cells folded together.
    A cell holds a count, the XOR of its digests and the XOR of their check
    hashes.  Subtracting two versions' cells leaves the digests they do not
    share.  A cell left with a single one reveals it, and taking it out of its
    other cells reveals more.  Passes go through the tables in turn, as a
    digest has one cell in each and so is never taken out twice.  Everything
    after the first shuffle, by row, stays within its task; that shuffle keeps all its partitions, since each
    digest becomes several rows after it.
    """
    keys = ["row", "pair", "width", "cell"]
    signed = F.concat(F.transform("old", lambda d: F.struct(d.alias("key"), F.lit(1).alias("n"))),
                      F.transform("new", lambda d: F.struct(d.alias("key"), F.lit(-1).alias("n"))))
    width = F.greatest(_width(F.col("old")), _width(F.col("new"))) * 2**attempt
    place = lambda t: t * F.col("width") + _place(t, F.col("key"), F.col("width"))
    sums = (F.sum("n").alias("n"), F.bit_xor("key").alias("key"), F.bit_xor("check").alias("check"))
    some = (F.col("n") != 0) | (F.col("key") != 0) | (F.col("check") != 0)
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = (pairs.select("row", "pair", width.alias("width"), "old", "new").repartition(parts, "row")
             .select("row", "pair", "width", F.explode(signed).alias("e"))
             .select("row", "pair", "width", "e.*")
             .select("row", "pair", "width", F.explode(F.array(*(place(t) for t in range(TABLES)))).alias("cell"),
                     F.col("n").cast("long").alias("n"), "key", _check(F.col("key")).alias("check"))
             .groupBy(*keys).agg(*sums).where(some))
    found = F.lit(-1).cast("long")
    for k in range(PASSES):
        table = k % TABLES
        single = ((F.col("cell") >= table * F.col("width")) & (F.col("cell") < (table + 1) * F.col("width"))
                  & (F.abs("n") == 1) & (F.col("check") == _check(F.col("key"))))
        row = lambda cell, n: F.struct(cell.alias("cell"), n.alias("n"), "key", "check")
        taken = [row(place(t), -F.col("n")) for t in range(TABLES) if t != table]
        moved = F.when(single, F.array(row(found, F.lit(1).cast("long")), *taken)).otherwise(F.array(row(F.col("cell"), F.col("n"))))
        cells = (cells.select("row", "pair", "width", F.explode(moved).alias("e"))
                 .select("row", "pair", "width", "e.*").groupBy(*keys).agg(*sums).where(some))
    decoded = cells.groupBy("row", "pair").agg(F.sum(F.when(F.col("cell") == found, F.col("n")).otherwise(0)).alias("differing"),
                                               F.max(F.col("cell")).alias("_left"))
    return decoded.select("row", "pair", F.when(F.col("_left") == found, F.col("differing")).alias("differing"))


def version_likeness(pairs: DataFrame) -> DataFrame:
    """The share of paragraphs that two versions have in common, of all in either.

    ``pairs`` has ``row`` and ``pair``, together unique, and the digests ``old``
    and ``new``.  Returns row, pair and ``near``, from 0 to 1; two empty
    versions are alike.  Sketches that cannot be decoded are built again at
    twice the size until all are.
    """
    attempt, done, waiting = 0, None, pairs
    while True:
        tried = materialize(_differences(waiting, attempt), "sketch-differences")
        done = tried if done is None else done.unionByName(tried)
        stuck = tried.where(F.col("differing").isNull()).select("row", "pair")
        if stuck.isEmpty():
            break
        attempt += 1
        waiting = pairs.join(stuck, ["row", "pair"], "left_semi")
    differing = F.coalesce("differing", F.lit(0))  # equal versions leave no cells and so no rows
    done = done.where(F.col("differing").isNotNull())
    return (pairs.select("row", "pair", (F.size("old") + F.size("new")).alias("_total")).join(done, ["row", "pair"], "left")
            .select("row", "pair", F.when(F.col("_total") == 0, 1.0)
                    .otherwise((F.col("_total") - differing) / (F.col("_total") + differing)).alias("near")))


def compare_versions(docs: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Fingerprint a text and others of the same row, and say how near each other one is to it.

    The text columns give way to ``<name>_fingerprint`` and, for the others,
    ``<name>_near``.  Rows may repeat and texts may be null.
    """
    names = [text, *others]
    rest = [c for c in docs.columns if c not in names]
    kept = F.struct(*(F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(rest))) if rest else F.lit(None).cast("int")
    stored = docs.select(F.monotonically_increasing_id().alias("row"), kept.alias("kept"),
                         *(paragraph_digests(f"`{c}`").alias(f"digests{k}") for k, c in enumerate(names)))
    stored = materialize(stored, "digests")
    pairs = stored.select("row", F.col("digests0").alias("old"), F.explode(F.array(*(
        F.struct(F.lit(k).alias("pair"), F.col(f"digests{k}").alias("new")) for k in range(1, len(names))))).alias("e"))
    near = version_likeness(pairs.select("row", "old", "e.*"))
    near = near.groupBy("row").agg(*(F.max(F.when(F.col("pair") == k, F.col("near"))).alias(f"near{k}") for k in range(1, len(names))))
    return (stored.join(near, "row")
            .select(*(F.col("kept")[f"c{k}"].alias(c) for k, c in enumerate(rest)),
                    *(fingerprint(F.col(f"digests{k}")).alias(f"{c}_fingerprint") for k, c in enumerate(names)),
                    *(F.col(f"near{k}").alias(f"{c}_near") for k, c in enumerate(names) if k)))
