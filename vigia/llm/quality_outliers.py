"""Rejects texts whose statistics lie far from those of their language and source.

Centre and scatter of each group are estimated by the minimum covariance determinant: from the three
quarters of its texts that lie closest together, so that junk doesn't widen the measure it is judged
by. The search for them begins at several estimates and keeps the one whose scatter has the least
determinant. Everything is built from DataFrame functions. Estimates are small and broadcast, and
texts are only counted up where they are, so a large group is never brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.operators.broadcast import broadcast_if_small
from vigia.sources.tables import stored

SPACE = r"[ \t-\r]+"
RUN = 5
#: Share of a group that its estimate rests on, and the factor that makes the scatter of so many of 4 normal values unbiased.
CORE, CORRECTION = 0.75, 1.485
#: Mahalanobis distance beyond which a text is rejected. Of normal texts fewer than 1 in 10,000 lie there.
FARTHEST = 5.0
STEPS = 3
#: Texts that an estimate needs. Smaller groups of a language are judged together; where these are too few as well, the base rules decide alone.
LEAST_TEXTS = 50
#: The statistics, and the spread that is assumed where one varies less; all but the first are zero for nearly all texts.
VECTOR = {"word_length": 0.02, "symbols": 0.1, "lines": 0.1, "repeats": 0.1}
NAMES, LEAST_SPREAD = list(VECTOR), list(VECTOR.values())


def text_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` without ``text`` but with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Words stand between spaces and the characters from tab to carriage return. A null text has none.
    Lines are compared with all of their white space; those without words don't count.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    counted = documents.withColumn("_text", F.btrim(value, F.lit(" \t\n\v\f\r")))
    counted = counted.withColumn("_words", F.when(F.col("_text") == "", F.array().cast("array<string>")).otherwise(F.split("_text", SPACE)))
    counted = counted.withColumn("_lines", F.filter(F.split(value, "\n"), lambda x: F.rlike(x, F.lit(r"[^ \t-\r]")))).withColumn("n_words", F.size("_words").cast("long"))
    counted = counted.withColumns({
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_runs": F.when(F.col("n_words") >= RUN, F.transform(F.sequence(F.lit(1), F.col("n_words").cast("int") - RUN + 1), lambda i: F.xxhash64(F.slice("_words", i, RUN)))).otherwise(F.array().cast("array<bigint>")),
    }).drop(text, "_text", "_lines", "_words")
    # Most texts repeat no run: only the others sort theirs.
    placed = F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    counted = counted.withColumn("_sorted", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), F.sort_array(placed))).drop("_runs")
    beside = lambda k: F.coalesce(F.get("_sorted", k)["h"], F.lit(0))
    first = F.filter("_sorted", lambda x, k: (F.when(k > 0, beside(k - 1)) == x["h"]) | (beside(k + 1) == x["h"]))
    places = F.sort_array(F.transform(first, lambda x: x["i"]))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    covered = F.aggregate(places, start, lambda a, i: F.struct((i + RUN).alias("end"), (a["n"] + i + RUN - F.greatest(i, a["end"])).alias("n")), lambda a: a["n"])
    return counted.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_sorted")


def _vector() -> dict[str, Column]:
    """The statistics, made alike for short and long texts and less skewed."""
    words = F.col("n_words") + 20
    return {
        "word_length": F.log((F.col("word_chars") + 100) / words), "symbols": F.sqrt(F.col("n_symbols") / words),
        "lines": F.sqrt(10 * F.col("n_dup_lines") / words), "repeats": F.sqrt(F.col("n_repeat_words") / words),
    }


def _whitening(groups: DataFrame) -> DataFrame:
    """From covariances c_i_j the matrix w_i_j that turns a difference from the centre into independent units.

    ``volume`` is the root of the determinant.
    """
    p = range(len(NAMES))
    for i in p:  # Cholesky factors, then their inverse, row by row
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            groups = groups.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(LEAST_SPREAD[i] ** 2 / 100))) if i == j else rest / F.col(f"l_{j}_{j}"))
    for i in p:
        for j in range(i + 1):
            rest = F.lit(1.0) if i == j else -sum((F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)), F.lit(0.0))
            groups = groups.withColumn(f"w_{i}_{j}", rest / F.col(f"l_{i}_{i}"))
    volume = F.col("l_0_0") * F.col("l_1_1") * F.col("l_2_2") * F.col("l_3_3")
    return groups.select("_group", "_start", *(f"m_{i}" for i in p), *(f"w_{i}_{j}" for i in p for j in range(i + 1)), volume.alias("volume"))


def _distance() -> Column:
    """The Mahalanobis distance of a row joined with an estimate."""
    p = range(len(NAMES))
    off = [F.col(NAMES[i]) - F.col(f"m_{i}") for i in p]
    return F.sqrt(sum((F.pow(sum((F.col(f"w_{i}_{j}") * off[j] for j in range(i + 1)), F.lit(0.0)), F.lit(2)) for i in p), F.lit(0.0)))


def _estimates(rows: DataFrame, factor: float = 1.0) -> DataFrame:
    """Centre and scatter of the rows of each group and start."""
    p = range(len(NAMES))
    scatter = lambda i, j: F.covar_pop(NAMES[i], NAMES[j]) * factor
    bounded = lambda i, j: F.greatest(scatter(i, j), F.lit(LEAST_SPREAD[i] ** 2)) if i == j else scatter(i, j)
    covariances = [bounded(i, j).alias(f"c_{i}_{j}") for i in p for j in range(i + 1)]
    return _whitening(rows.groupBy("_group", "_start").agg(*(F.avg(NAMES[i]).alias(f"m_{i}") for i in p), *covariances))


def robust_estimates(sound: DataFrame) -> DataFrame:
    """Centre and scatter of each ``_group`` of LEAST_TEXTS rows or more by the minimum covariance determinant."""
    quartiles = [F.percentile_approx(v, [0.25, 0.5, 0.75], 1000).alias(f"q_{v}") for v in NAMES]
    middle = broadcast_if_small(stored(sound.groupBy("_group").agg(*quartiles, F.count("*").alias("_n")).where(F.col("_n") >= LEAST_TEXTS).drop("_n")))
    spread = lambda v: F.greatest((F.col(f"q_{v}")[2] - F.col(f"q_{v}")[0]) / 1.349, F.lit(VECTOR[v]))
    limited = lambda v, k: F.greatest(F.least(F.col(v), F.col(f"q_{v}")[1] + k * spread(v)), F.col(f"q_{v}")[1] - k * spread(v))
    # The search begins at all rows as they are, and with far values moved to two and to one spread from the median.
    starts = F.array(*(F.struct(F.lit(n).alias("_start"), *((F.col(v) if k is None else limited(v, k)).alias(v) for v in NAMES)) for n, k in enumerate((None, 2, 1))))
    estimates = stored(_estimates(sound.join(middle, "_group").select("_group", F.explode(starts).alias("s")).select("_group", "s.*")))
    for _ in range(STEPS):  # each step lowers the determinant of the scatter of the core
        far = sound.join(broadcast_if_small(estimates), "_group").select("_group", "_start", *NAMES, _distance().alias("distance"))
        core = stored(far.groupBy("_group", "_start").agg(F.percentile_approx("distance", CORE, 1000).alias("_most")))
        estimates = stored(_estimates(far.join(broadcast_if_small(core), ["_group", "_start"]).where("distance <= _most"), CORRECTION))
    best = estimates.groupBy("_group").agg(F.min_by("_start", F.struct("volume", "_start")).alias("_start"))
    return estimates.join(best, ["_group", "_start"]).drop("_start", "volume")


def judge_quality(documents: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """``documents`` without the text but with its statistics, ``base_failed``, ``distance`` and ``kept``.

    A text fails the base rules with fewer than 10 words, or if more than a fifth of its words are in
    repeated runs of five. The others are kept unless their distance from the centre of their
    language and source is over FARTHEST. A null language or source is a group of its own.
    """
    names = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang, source)]
    counted = text_statistics(documents, text).withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    rows = stored(counted.withColumns(_vector()).withColumn("_lang", names[0]).withColumn("_source", names[1]))
    sizes = rows.where(~F.col("base_failed")).groupBy("_lang", "_source").count().where(F.col("count") >= LEAST_TEXTS)
    own = broadcast_if_small(stored(sizes.select("_lang", "_source", F.concat_ws("\0", "_lang", "_source").alias("_own"))))
    grouped = rows.join(own, ["_lang", "_source"], "left").withColumn("_group", F.coalesce("_own", "_lang")).drop("_own")
    estimates = stored(robust_estimates(grouped.where(~F.col("base_failed")).select("_group", *NAMES)))
    judged = grouped.join(broadcast_if_small(estimates), "_group", "left").withColumn("distance", _distance())
    columns = [c for c in rows.columns if c not in ("_lang", "_source", *NAMES)]
    return judged.select(*columns, "distance", (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= FARTHEST)).alias("kept"))
