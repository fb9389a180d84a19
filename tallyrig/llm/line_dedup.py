"""Repeated lines across documents, exact and fuzzy, with built-in functions only.

Every distinct line gets a MinHash signature of its character shingles. Lines that agree on one
of several bands of the signature are candidates, their exact Jaccard similarity decides, and
connected components of the similar lines keep one line each.

Every line is first compared with the first line of each of its bands, which already connects most
copies. After that only lines that are not yet connected are compared. Where many of them share a
band, as lines of one template do, they meet through their rarest shingles: two lines that are
similar enough share at least one of these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrig.operators.broadcast import broadcast_if_small
from tallyrig.operators.components import component_labels
from tallyrig.session import stored

SHINGLE = 8  # characters
BANDS, ROWS = 6, 3  # a pair with similarity 0.8 agrees on some band with probability 0.987
FEW = 16  # lines of a group that are all compared with each other
SIMILAR = 80  # percent
CHARACTER = 2  # bytes of a character in the encoding that shingles are cut from
# white space of all scripts, and characters without width
BLANK = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u200b\u2028\u2029\u202f\u205f\u2060\u3000\ufeff"


def _shingle(text: str, at: str) -> str:
    return f"substring({text}, {at}, {SHINGLE * CHARACTER})"


def _starts(text: str) -> str:
    """The first bytes of all shingles; a line shorter than a shingle is one shingle."""
    return f"sequence(1, greatest(length({text}) - {(SHINGLE - 1) * CHARACTER}, 1), {CHARACTER})"


def _coded(line: str) -> str:
    return f"encode({line}, 'UTF-16BE')"


def _hashes(text: str) -> str:
    """The hashes of all shingles.

    The text enters the inner function as a variable: a column would be copied for every shingle.
    """
    each = f"transform({_starts('whole')}, i -> hash({_shingle('whole', 'i')}))"
    return f"element_at(transform(array({text}), whole -> {each}), 1)"


def lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` (from 0) and ``line`` for every line with a visible character.

    What is compared of a line is its lower-cased text without outer white space.
    """
    split = docs.select("doc_id", F.posexplode(F.split(F.lower("text"), "\n")).alias("line_no", "raw"))
    trimmed = split.select("doc_id", "line_no", F.trim("raw").alias("line"))
    visible = F.ascii("line").between(33, 126) & F.ascii(F.substring("line", -1, 1)).between(33, 126)
    # looking for other white space is slow, and most lines begin and end with plain characters
    line = F.when(visible, F.col("line")).otherwise(F.trim("line", F.lit(BLANK)))
    return trimmed.select("doc_id", "line_no", line.alias("line")).where("line != ''")


def _bands(every: DataFrame) -> DataFrame:
    """``id`` and ``keys``, one for each band of its signature.

    One hash of each shingle serves all rows of the signature: each row has a range of the hashes
    and takes the least in it, or that of the next row that has any. Equal lines merge while they
    are hashed, so a line found everywhere is no burden to one task.
    """
    n_rows = BANDS * ROWS
    coded = every.select("id", F.encode("line", "UTF-16BE").alias("b"))
    shingles = coded.select("id", "b", F.explode(F.expr(_starts("b"))).alias("i"))
    hashed = shingles.select("id", F.expr(f"hash({_shingle('b', 'i')})").alias("h"))
    hashed = hashed.select("id", "h", F.expr(f"cast(shiftright((cast(h as long) + 2147483648) * {n_rows}, 32) as int)").alias("row"))
    least = hashed.groupBy("id").agg(*(F.expr(f"min(h) filter (where row = {n})").alias(f"m{n}") for n in range(n_rows)))
    rows = F.array(*(f"m{n}" for n in range(n_rows)))
    least = least.select("*", F.concat(rows, rows).alias("twice"))
    filled = [F.expr(f"coalesce(m{n}, element_at(array_compact(slice(twice, {n + 1}, {n_rows})), 1))") for n in range(n_rows)]
    return least.select("id", F.array(*(F.xxhash64(F.lit(n), *filled[n * ROWS:(n + 1) * ROWS]) for n in range(BANDS))).alias("keys"))


def _all_pairs(members: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of the unconnected lines under each ``key``, for keys with at most ``FEW`` lines."""
    groups = members.groupBy("key").agg(F.collect_set(F.struct("id", "part")).alias("ids"))
    pairs = groups.select("ids", F.explode("ids").alias("a")).select("a", F.explode("ids").alias("b"))
    return pairs.where("a.id < b.id and a.part != b.part").select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def _sharing(every: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines that share a band: pairs ``a``, ``b`` to compare first, and ``key``, ``n``, ``id`` of bands with more than two lines.

    In each of these, all lines meet the one whose bands have the most lines: edited copies are
    more like their original than like each other, and the original has most in common with them.
    """
    keyed = stored(_bands(every), "line-bands").select("id", F.explode("keys").alias("key"))
    groups = keyed.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b"), F.count(F.lit(1)).alias("n"))
    groups = stored(groups.where("n > 1"), "line-groups")
    members = stored(keyed.join(broadcast_if_small(groups.where("n > 2").select("key", "n")), "key"), "line-members")
    typical = members.groupBy("id").agg(F.sum("n").alias("met"))
    centres = members.join(broadcast_if_small(typical), "id").groupBy("key").agg(F.max(F.struct("met", "id")).alias("centre"))
    first = members.join(broadcast_if_small(centres.select("key", F.col("centre.id").alias("centre"))), "key").where("id != centre")
    pairs = groups.where("n = 2").select("a", "b").unionByName(first.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")))
    return stored(pairs.distinct(), "line-pairs"), members


def _unconnected(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``members`` with the ``part`` that each line belongs to, without the bands whose lines are all connected."""
    parts = members.join(broadcast_if_small(labels), F.col("id") == F.col("node"), "left").select("key", "n", "id", F.coalesce("component", "id").alias("part"))
    mixed = parts.groupBy("key").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least != most").select("key")
    return stored(parts.join(broadcast_if_small(mixed), "key"), "line-parts")


def _texts(placed: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id``, ``line`` and ``size``, the number of its different shingles, for the lines in ``wanted``."""
    chosen = placed.select("id", "line").join(broadcast_if_small(wanted), "id").dropDuplicates(["id"])
    return stored(chosen.withColumn("size", F.expr(f"size(array_distinct({_hashes(_coded('line'))}))")), "line-texts")


def _crowded_pairs(texts: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of lines of different ``part`` that may be similar; they connect all lines that similar pairs connect.

    Shingles are ordered from the rarest to the most common. Of ``n`` shingles a similar line shares
    ``SIMILAR`` percent, so the first that both have is among the ``n - 0.8 n + 1`` rarest of each.

    All lines with a shingle that few have meet. Lines that share none of these have only common
    shingles in common. Among lines with the same common shingles, their template, the one with
    the fewest others leads: whatever is similar to one of them through the template is similar to
    the leader too. So under a common shingle every line meets the leaders, and no link is lost.
    Lines of one part are connected already.
    """
    held = texts.select("id", F.explode(F.expr(f"array_distinct({_hashes(_coded('line'))})")).alias("key"))
    shared = held.join(held.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "key")
    line = Window.partitionBy("id")
    ranked = shared.select(
        "id", "n", "key", F.row_number().over(line.orderBy("n", "key")).alias("place"), F.count(F.lit(1)).over(line).alias("n_shared"),
        F.bit_xor(F.when(F.col("n") > FEW, F.xxhash64("key"))).over(line).alias("template"))
    ranked = ranked.join(broadcast_if_small(texts.select("id", "part", "size")), "id")
    # shingles that no other line has are the rarest, and count among the n - 0.8 n + 1
    chosen = ranked.where(F.col("place") <= F.col("n_shared") - F.ceil(F.col("size") * SIMILAR / 100) + 1)
    chosen = stored(chosen.withColumn("rest", F.expr("n_shared - place + 1")).drop("place", "n_shared"), "rare-shingles")
    leaders = chosen.groupBy("template").agg(F.min(F.struct("size", "id")).alias("leader")).select("leader.id", F.lit(True).alias("leads"))
    chosen = chosen.join(broadcast_if_small(leaders), "id", "left")
    other = chosen.where(f"n <= {FEW} or leads").select(
        "key", F.col("id").alias("b"), F.col("part").alias("b_part"), F.col("size").alias("b_size"), F.col("rest").alias("b_rest"))
    # from their first common shingle on, two lines can share no more than either has left
    enough = f"least(rest, b_rest) * {100 + SIMILAR} >= {SIMILAR} * (size + b_size)"
    met = chosen.join(other, "key").where(f"part != b_part and {enough}")
    return met.select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b"))


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose shingle sets have a Jaccard similarity of ``SIMILAR`` percent or more."""
    sizes = broadcast_if_small(texts.select("id", "size"))
    for end in "ab":
        pairs = pairs.join(sizes.select(F.col("id").alias(end), F.col("size").alias(f"{end}_size")), end)
    pairs = pairs.where(f"least(a_size, b_size) * 100 >= {SIMILAR} * greatest(a_size, b_size)")
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("line").alias("left")), "a")
    both = both.join(texts.select(F.col("id").alias("b"), F.col("line").alias("right")), "b")
    common = f"size(array_intersect({_hashes(_coded('left'))}, {_hashes(_coded('right'))}))"
    return both.where(F.expr(f"{common} * {100 + SIMILAR} >= {SIMILAR} * (a_size + b_size)")).select("a", "b")


def _groups(placed: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all lines that similar pairs connect."""
    pairs, members = _sharing(placed)
    texts = _texts(placed, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    labels = stored(component_labels(_similar(pairs, texts)), "line-labels")
    left = _unconnected(members, labels)
    crowded = texts.join(broadcast_if_small(left.where(F.col("n") > FEW).select("id", "part").distinct()), "id")
    pairs = _all_pairs(left.where(F.col("n") <= FEW)).unionByName(_crowded_pairs(crowded)).distinct()
    return component_labels(_similar(pairs, texts).unionByName(labels.toDF("a", "b")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``removed``: the numbers of the lines that repeat an earlier line.

    Of every group of similar lines the first stays, by document id and place. Blank lines are
    never removed; null and empty texts have no lines, an empty table gives no rows. A document
    whose row is repeated keeps its lines in each copy of the row.
    """
    placed = stored(lines(docs).withColumn("id", F.xxhash64("line")), "lines")
    labels = _groups(placed).select(F.col("node").alias("id"), "component")
    grouped = placed.join(broadcast_if_small(labels), "id", "left").select(
        "doc_id", "line_no", F.coalesce("component", "id").alias("group"),
        (F.col("doc_id").cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(10,0)") + F.col("line_no")).alias("place"),
    )
    firsts = grouped.groupBy("group").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first != last")
    firsts = broadcast_if_small(stored(firsts.select("group", "first"), "first-lines"))
    removed = grouped.join(firsts, "group").where("place != first")
    return removed.groupBy("doc_id").agg(F.collect_set("line_no").alias("removed"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with all rows and columns, and ``text`` without the lines that repeat an earlier one."""
    removed = broadcast_if_small(stored(repeated_lines(docs), "repeated-lines"))
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))  # so any name may stand in it
    joined = row.join(removed, F.col("row.doc_id") == F.col("doc_id"), "left")
    left = "array_join(transform(array_except(sequence(0, size(every) - 1), removed), i -> every[i]), '\n')"
    kept = F.expr(f"element_at(transform(array(split(row.text, '\n')), every -> {left}), 1)")
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(kept)
    return joined.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
