"""Rule-based quality filter whose limits follow the documents of each language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.sources.staging import staged

SPACE = " \t\n\x0b\x0c\r"  # what separates words
SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words; a window found twice marks its words as repeated
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Shares that a document can have too much of, and the least distance of a limit from the median.
SHARES = {
    "symbols": ("n_symbols / word_chars", 0.05),
    "duplicate_lines": ("n_dup_lines / _lines", 0.35),
    "repeated_words": ("n_repeat_words / n_words", 0.3),
    "word_length": ("word_chars / n_words", 4.0),
    "shouting": ("_capitals / word_chars", 0.3),
}
UPPER_RANK = 0.75
SPREADS = 6.0  # a limit lies this many times the distance from median to upper rank above the median
PRIOR = 20  # documents for which the limits of the wider group count beside a group's own
SKETCH_SIZE = 800  # rank error of about 0.3 %

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_WORK = ["_text", "_words", "_windows", "_sorted", "_lines", "_capitals"]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(ordered: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more.

    ``ordered`` holds (hash, place) sorted, so equal hashes stand side by side.
    """

    def same(i: Column, j: Column) -> Column:
        return F.coalesce(F.get(ordered, i)["hash"] == F.get(ordered, j)["hash"], F.lit(False))

    repeated = F.filter(ordered, lambda _, i: same(i, i - 1) | same(i, i + 1))
    places = F.array_sort(F.transform(repeated, lambda x: x["place"]))
    start = F.struct(F.lit(-WINDOW).alias("end"), F.lit(0).alias("words"))
    covered = F.aggregate(
        places,
        start,
        lambda seen, p: F.struct(
            (p + WINDOW).alias("end"), (seen["words"] + F.least(F.lit(WINDOW), p + WINDOW - seen["end"])).alias("words")
        ),
        lambda seen: seen["words"],
    )
    return F.when(ordered.isNull(), 0).otherwise(covered)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts the rules are about, taken on whole texts (a null text has none).

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line) and n_repeat_words (words in
    windows of eight found twice or more in the text, first ones included).
    Columns of ``docs`` under these names are replaced.
    """
    own = [c for c in docs.columns if c not in [*COUNTS, *_WORK]]
    text = F.col("_text")
    trimmed = F.btrim(text, F.lit(SPACE))
    lines = F.filter(F.split(text, "\n", -1), lambda line: _without(line, SPACE) != "")
    split = docs.withColumn("_text", F.coalesce(F.col(text_col), F.lit(""))).select(
        *own,
        "_text",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+")).alias("_words"),
    )
    windows = F.when(
        F.size("_words") >= WINDOW,
        F.transform(F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("_words", i, WINDOW))),
    )
    counted = split.select(
        *own,
        "_text",
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(_without(text, SPACE)).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).cast("bigint").alias("n_symbols"),
        (F.length(text) - F.length(F.regexp_replace(text, "\\p{Lu}", ""))).alias("_capitals"),
        lines.alias("_lines"),
        windows.alias("_windows"),
    )
    # Few texts repeat a window at all; only theirs are sorted.
    ordered = F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place")))),
    )
    return counted.select(
        *own,
        *COUNTS[:3],
        "_capitals",
        F.size("_lines").alias("_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        ordered.alias("_sorted"),
    ).select(
        *own, *COUNTS[:4], "_capitals", "_lines", _repeated_words(F.col("_sorted")).cast("bigint").alias("n_repeat_words")
    )


def limits(measured: DataFrame, by: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """One row per language and source with the largest share of each kind that passes.

    Shares of documents that pass the base rules go into one quantile sketch
    per group. Sketches merge, so those of a language come from its sources and
    the overall ones from the languages. A group's own limit is averaged with
    that of the next wider one, weighted by its number of documents and
    ``PRIOR``: a few documents hardly move it, and no size switches it over.
    """
    group, source = by
    shares = [F.expr(share).cast("double").alias(name) for name, (share, _) in SHARES.items()]
    sources = (
        measured.where("not base_failed")
        .select(group, source, *shares)
        .groupBy(group, source)
        .agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(name, SKETCH_SIZE).alias(name) for name in SHARES])
    )
    sources = staged(sources, "quality-sketches")

    def merged(*keys: str) -> DataFrame:
        return sources.groupBy(*keys).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(name, SKETCH_SIZE).alias(name) for name in SHARES])

    def limit(name: str, least: float) -> Column:
        middle = F.kll_sketch_get_quantile_double(name, F.lit(0.5))
        upper = F.kll_sketch_get_quantile_double(name, F.lit(UPPER_RANK))
        return (middle + F.greatest(F.lit(SPREADS) * (upper - middle), F.lit(least))).alias(name)

    def row(level: DataFrame, *keys: str) -> DataFrame:
        return level.where("n > 0").select(*keys, "n", F.struct(*[limit(name, least) for name, (_, least) in SHARES.items()]).alias("limit"))

    fine = row(sources, group, source).alias("fine")
    wide = row(merged(group), group).alias("wide")
    overall = row(merged()).alias("overall")

    def blended(level: str, name: str, wider: Column) -> Column:
        own = F.col(f"{level}.n") / (F.col(f"{level}.n") + PRIOR)
        return own * F.col(f"{level}.limit.{name}") + (1 - own) * wider

    chosen = F.struct(*[blended("fine", name, blended("wide", name, F.col(f"overall.limit.{name}"))).alias(name) for name in SHARES])
    return (
        fine.join(wide, F.col(f"fine.{group}").eqNullSafe(F.col(f"wide.{group}")))
        .crossJoin(overall)  # one row
        .select(F.col(f"fine.{group}").alias("_group"), F.col(f"fine.{source}").alias("_source"), chosen.alias("_limit"))
    )


def judge(measured: DataFrame, by: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Add base_failed and kept to the rows of ``measure``.

    base_failed: fewer than 20 words, or over 30 % of them repeated. Other
    documents are kept unless a share lies above the limit of their language
    and source, far outside what is usual there. Null languages and sources
    are groups like any other.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = staged(measured.withColumn("base_failed", failed), "quality-counts")
    group, source = by
    passed = F.lit(True)
    for name, (share, _) in SHARES.items():
        passed = passed & (F.expr(share) <= F.col(f"_limit.{name}"))
    return (
        rows.join(staged(limits(rows, by), "quality-limits"), rows[group].eqNullSafe(F.col("_group")) & rows[source].eqNullSafe(F.col("_source")), "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(passed, F.lit(True)))
        .drop("_group", "_source", "_limit", "_capitals", "_lines")
    )
