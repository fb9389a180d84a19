"""Word statistics over text lines.

Counting jobs aggregate first and remove stop words afterwards: the partial (map-side)
aggregation collapses every repeated word of a partition into one row, so the stop-list
anti join then touches one row per distinct word instead of one per token, and the
broadcast anti join keeps the aggregate's hash partitioning (no extra shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrig.functions.text import token_count, tokens
from tallyrig.operators.stopwords import drop_stop_words
from tallyrig.session import stored


def token_rows(text_lines: DataFrame, *keep: str) -> DataFrame:
    """One row per token of every line, with the ``keep`` columns and the token as ``word``."""
    return text_lines.select(*keep, F.explode(tokens("line")).alias("word"))


def positioned_tokens(text_lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Kept tokens with their 1-based position among the line's tokens before stop removal.

    Columns: ``line_id``, ``position``, ``word``. Gaps in ``position`` show removed words.
    """
    rows = text_lines.select("line_id", F.posexplode(tokens("line")).alias("pos", "word"))
    rows = rows.select("line_id", (F.col("pos") + 1).cast("int").alias("position"), "word")
    return drop_stop_words(rows, lookup)


def word_totals(text_lines: DataFrame) -> DataFrame:
    """Occurrences of every token, stop words included: ``word``, ``count``."""
    return token_rows(text_lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_counts(text_lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Occurrences of every non-stop word: ``word``, ``count`` (unordered)."""
    return drop_stop_words(word_totals(text_lines), lookup)


def rarest_first(counts: DataFrame, key: str) -> DataFrame:
    """Count ascending, then key ascending (byte order for strings)."""
    return counts.orderBy(F.col("count").asc(), F.col(key).asc())


def top_k(counts: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` largest counts, ties broken by ascending key, with a 1-based ``rank``.

    ``orderBy(..).limit(k)`` runs as a per-partition top-k followed by one merge of at
    most ``k`` rows per partition, so no task sees more than that.
    """
    order = [F.col("count").desc(), F.col(key).asc()]
    best = counts.orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", key, "count")


def word_counts_by(text_lines: DataFrame, lookup: DataFrame, *keys) -> DataFrame:
    """Occurrences of each non-stop word within each group of ``keys``: keys, ``word``, ``count``."""
    rows = text_lines.select(*keys, F.explode(tokens("line")).alias("word"))
    grouped = rows.groupBy(*[c if isinstance(c, str) else c for c in keys], "word").agg(
        F.count(F.lit(1)).alias("count")
    )
    return drop_stop_words(grouped, lookup)


def word_counts_by_load_day(text_lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Occurrences per UTC calendar day of arrival: ``day``, ``word``, ``count``."""
    dated = text_lines.select(F.to_date("loaded_at").alias("day"), "line")
    return word_counts_by(dated, lookup, "day")


def word_line_frequency(text_lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per non-stop word: lines containing it and total occurrences.

    Occurrences come from every token, lines from each line's distinct tokens
    (``array_distinct`` inside the row, so no grouping by line). Both aggregates are hash
    partitioned by word, so joining them adds no shuffle.
    """
    toks = tokens("line")
    occurrences = text_lines.select(F.explode(toks).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"))
    lines = text_lines.select(F.explode(F.array_distinct(toks)).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("lines"))
    both = lines.join(occurrences, "word")
    return drop_stop_words(both, lookup).select("word", "lines", "occurrences")


def stop_word_counts(text_lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Tokens removed by each matchable stop entry, 0 for entries that never occur."""
    totals = word_totals(text_lines)
    joined = lookup.join(totals, lookup["entry"] == totals["word"], "left")
    return joined.select("entry", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("removed"))


def vocabulary_size(text_lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row: ``lines``, ``tokens``, ``kept_tokens``, ``distinct_words``.

    Per-word totals carry a stop flag from a left join with the (small) stop lookup; the
    line count comes from a second, column-free scan. Both meet in one global aggregate.
    """
    totals = word_totals(text_lines)
    flagged = totals.join(lookup, totals["word"] == lookup["entry"], "left")
    kept = F.col("entry").isNull()
    per_word = flagged.select(
        F.lit(0).cast("bigint").alias("l"),
        F.col("count").alias("t"),
        F.when(kept, F.col("count")).otherwise(F.lit(0)).alias("k"),
        F.when(kept, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("d"),
    )
    per_line = text_lines.select(
        F.lit(1).cast("bigint").alias("l"), F.lit(0).cast("bigint").alias("t"),
        F.lit(0).cast("bigint").alias("k"), F.lit(0).cast("bigint").alias("d"),
    )
    both = per_word.unionByName(per_line)
    return both.agg(
        F.coalesce(F.sum("l"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("kept_tokens"),
        F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("distinct_words"),
    )


def text_stats_by_work(text_lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per work: ``lines``, ``empty_lines``, ``tokens``, ``kept_tokens``, ``distinct_words``.

    Line-level numbers are a plain aggregate by work; word-level numbers come from the
    (work, word) counts. The hot work only makes these groups larger, never a single task's
    input, because both aggregates combine map-side before shuffling.
    """
    n = token_count("line")
    per_line = text_lines.groupBy("work_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(n == 0, 1).otherwise(0)).cast("bigint").alias("empty_lines"),
        F.sum(n).cast("bigint").alias("tokens"),
    )
    per_word = word_counts_by(text_lines, lookup, "work_id").groupBy("work_id").agg(
        F.sum("count").cast("bigint").alias("kept_tokens"),
        F.count(F.lit(1)).alias("distinct_words"),
    )
    joined = per_line.join(per_word, "work_id", "left")
    return joined.select(
        "work_id", "lines", "empty_lines", "tokens",
        F.coalesce("kept_tokens", F.lit(0)).cast("bigint").alias("kept_tokens"),
        F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words"),
    )


def distinctive_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that set each work apart, from counts by ``work_id`` and ``word``.

    A word's score is its count in the work times ln(works / works that hold the word).
    ``counts`` is read three times, so pass a stored table.
    """
    n = counts.select("work_id").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("works"))
    scored = counts.join(spread, "word").withColumn("score", F.round(F.col("count") * F.log(F.lit(float(n)) / F.col("works")), 6))
    best = Window.partitionBy("work_id").orderBy(F.col("score").desc(), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("work_id", "rank", "word", "count", "works", "score")


def neighbouring_words(text_lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """``word_1``, ``word_2``, how often the second follows the first, and ``lift``.

    Words pair within a line, before stop words are dropped, and none of the two may be a stop word.
    The lift says how many times more often the pair occurs than if each word followed any other by chance.
    """
    words = text_lines.select(tokens("line").alias("w")).where(F.size("w") > 1)
    first, second = (F.slice("w", start, F.size("w") - 1) for start in (1, 2))
    pairs = words.select(F.inline(F.arrays_zip(first.alias("word_1"), second.alias("word_2"))))
    counts = pairs.groupBy("word_1", "word_2").agg(F.count(F.lit(1)).alias("count"))
    for word in ("word_1", "word_2"):
        counts = drop_stop_words(counts, lookup, word)
    counts = stored(counts, "word-pairs")
    total = counts.agg(F.sum("count")).first()[0]
    found = counts
    for word in ("word_1", "word_2"):
        found = found.join(counts.groupBy(word).agg(F.sum("count").alias(f"with_{word}")), word)
    lift = F.col("count").cast("double") * F.lit(total) / (F.col("with_word_1").cast("double") * F.col("with_word_2"))
    return found.select("word_1", "word_2", "count", lift.alias("lift"))


def kept_words(text_lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per kept token: ``word``; the stop list is removed token by token."""
    return drop_stop_words(token_rows(text_lines), lookup)


def concordance(text_lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Where every kept word stands: ``word``, ``file_name``, ``count`` and its ``lines``, ascending.

    Stop words go before the grouping, so the longest lists of lines are never built.
    """
    kept = drop_stop_words(token_rows(text_lines, "file_name", "line_no"), lookup)
    return kept.groupBy("word", "file_name").agg(
        F.count(F.lit(1)).alias("count"), F.sort_array(F.collect_set("line_no")).alias("lines"))


def spelling_variants(text_lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Words one edit away from a more frequent word: ``word``, ``count``, ``suggestion``, ``suggestion_count``.

    A word is written with a gap in place of each letter and between letters. Words one edit apart
    share such a form, and all words that share one are one edit apart. So the most frequent word of
    each form is enough, and a form has at most 27 words: one for each letter in the gap, and one for none.
    """
    words = word_totals(text_lines).where(F.col("word").rlike(r"^[a-z]+\z"))
    forms = F.expr("""explode(concat(
        transform(sequence(1, length(word)), n -> concat(left(word, n - 1), '*', substr(word, n + 1))),
        transform(sequence(0, length(word)), n -> concat(left(word, n), '*', substr(word, n + 1)))))""")
    best = F.min(F.struct((-F.col("count")).alias("rank"), "word")).over(Window.partitionBy("form"))
    found = words.select("word", "count", forms.alias("form")).select("word", "count", best.alias("best"))
    found = found.where(-F.col("best.rank") > F.col("count")).groupBy("word", "count").agg(F.min("best").alias("best"))
    return drop_stop_words(found, lookup).select(
        "word", "count", F.col("best.word").alias("suggestion"), (-F.col("best.rank")).alias("suggestion_count"))
