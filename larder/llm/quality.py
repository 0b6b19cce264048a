"""Quality rules that clean a text line by line before judging it.

Lines fail if they are noise (runs of marks and symbols), navigation (items parted by
bars or arrows) or boilerplate (short lines with whole stock phrases; single words
like "cookie" also stand in recipes and stories).  Boilerplate of any language is found
in the documents themselves: short lines that begin or end texts which are otherwise
different.  A document is rejected if it is short, repeats itself, or loses too much of its
text with these lines.  Everything is built-in functions, so texts never leave the JVM.

Results: words are parted by ASCII white space.  A null or empty text has no words and
is rejected.  All columns of the documents are kept in a struct, whatever their
names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.workspace import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
#: Several marks in a row, as in "word!!" or "word***".
NOISE = r"[#*$%&<>=~^]{2,}|[!?]{2,}"
#: Lines at each end of a text where boilerplate of any language is looked for, and the words it may have.
EDGE = 5
SHORT_LINE = 12
MORE_WORDS = rf"^[\x20\x09-\x0D]*+(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]++){{{SHORT_LINE}}}[^\x20\x09-\x0D]"
SEPARATOR = r"[|»›•→]"
#: Names of pages that footers link to.
FOOTER = r"(terms of (use|service)|terms (and|&) conditions|(privacy|cookie) (policy|notice|settings|preferences))"
BOILERPLATE = (
    r"(?i)\ball rights reserved\b|\blorem ipsum dolor\b|\bskip to (main )?content\b"
    r"|\b(we|(this|our) (web)?site) uses? cookies\b|\b(accept|reject|allow|manage) (all )?cookies\b|\b(use|usage) of cookies\b"
    r"|\bplease enable (javascript|cookies)\b|\benable javascript (to|in)\b"
    r"|\bsubscribe to our (\w+ )?(newsletter|mailing list|channel|blog|feed)\b|\bsign up for (our|free)\b"
    r"|^\W*(please )?click here (to|for|if)\b"
    r"|\bpowered by (wordpress|blogger|drupal|joomla|shopify|squarespace|wix|mediawiki|phpbb|vbulletin|discourse|disqus)\b"
    rf"|\bagree to (our|the) {FOOTER}|^\W*((read|see|view) )?(our )?{FOOTER}(\W+(and )?(our )?{FOOTER})*\W*$"
)


def is_short(line: Column) -> Column:
    """Whether a line has at most :data:`SHORT_LINE` words; no more than these are looked at."""
    return ~line.rlike(MORE_WORDS)


def line_passes(line: Column, most: float) -> Column:
    """Whether a line is text: not noise, navigation or boilerplate."""
    words = F.regexp_count(line, F.lit(WORD))
    # Most lines have no such marks, and then their words need no counting.
    few = lambda marks: ~line.rlike(marks) | (F.regexp_count(line, F.lit(marks)) <= words * most)
    return few(NOISE) & few(SEPARATOR) & ~(is_short(line) & line.rlike(BOILERPLATE))


def with_words(text: Column) -> Column:
    """The lines of a text that have a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def longest_line(lines: Column) -> Column:
    return F.array_max(F.transform(lines, lambda line: F.struct(F.length(line).alias("n"), line.alias("line"))))["line"]


def edge_lines(lines: Column) -> Column:
    """The short ones among a text's first and last lines, without its longest line."""
    edges = F.concat(F.slice(lines, 1, EDGE), F.slice(F.reverse(lines), 1, EDGE))
    longest = longest_line(lines)
    return F.filter(F.array_distinct(F.filter(edges, is_short)), lambda line: line != longest)


def line_shape(line: Column) -> Column:
    """A hash of a line that disregards its numbers and outer white space, so that footers of all years are alike."""
    return F.xxhash64(F.regexp_replace(F.trim(F.regexp_replace(line, r"\s+", " ")), r"\d+", "0"))


def widespread_lines(docs: DataFrame, text_col: str = "text", least: int = 10, share: float = 0.0002) -> list[int]:
    """Shapes of the lines that begin or end many different texts.

    Texts are different if their longest lines begin differently, so copies of a text count
    as one.  A line is widespread if it stands in at least ``least`` different texts, and
    makes up ``share`` of all such places.  So there are never more than 1 / ``share``.
    """
    lines = docs.select(with_words(F.col(text_col)).alias("lines")).where(F.size("lines") > 1)
    start = F.xxhash64(F.substring_index(longest_line(F.col("lines")), " ", 5))
    places = lines.select(start.alias("start"), F.explode(edge_lines(F.col("lines"))).alias("line"))
    places = places.select("start", line_shape(F.col("line")).alias("shape")).distinct()
    folder = new_work_dir(docs.sparkSession, "edge-lines")
    places.groupBy("shape").count().write.parquet(folder)
    counts = docs.sparkSession.read.parquet(folder)
    total = counts.agg(F.sum("count")).first()[0] or 0
    return [row.shape for row in counts.where(F.col("count") >= max(least, share * total)).collect()]


def following(items: Column, by: int = 1) -> Column:
    """An array without its first items."""
    return F.slice(items, by + 1, F.greatest(F.size(items), F.lit(1)))


def rate_quality(
    docs: DataFrame,
    text_col: str = "text",
    min_words: int = 50,
    most_repeated: int = 50,
    most_noise: float = 0.25,
    most_lost: float = 0.5,
) -> DataFrame:
    """Measure and judge every text.

    Returns ``doc`` (the document's columns as a struct) and ``quality``, a struct of
    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word, equal to an earlier one), ``n_repeat_words`` (words in windows of
    three that occur twice or more), ``base_failed`` (fewer than ``min_words`` words, or
    more than ``most_repeated`` percent of them repeated), ``clean_text`` (the lines that
    pass, and blank ones), ``lost_share`` (of the words, with the other lines) and ``kept``.  A line fails
    if it begins or ends many different texts (:func:`widespread_lines`, a pass over the documents of its own), or with more than ``most_noise`` noisy marks or separators per word; a document that
    loses more than ``most_lost`` of its words is rejected.
    """
    doc = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    text = docs.select(doc, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    split = text.select(
        "doc",
        "text",
        F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        with_words(F.col("text")).alias("lines"),
    )
    triples = F.arrays_zip(
        F.col("words").alias("a"), following(F.col("words")).alias("b"), following(F.col("words"), 2).alias("c")
    )
    triples = F.slice(triples, 1, F.greatest(F.size("words") - 2, F.lit(0)))
    # Windows are compared by 64-bit hashes.  Sorted with their places, equal ones are neighbours;
    # few texts repeat any, and only those are sorted.
    hashed = split.select("*", F.transform(triples, lambda t: F.xxhash64(t["a"], t["b"], t["c"])).alias("windows"))
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = hashed.select("*", F.when(repeats, F.sort_array(placed)).otherwise(F.slice(placed, 1, 0)).alias("ordered"))
    none = F.array().cast("array<int>")
    equal = F.zip_with(
        "ordered",
        following(F.col("ordered")),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(none),
    )
    places = ordered.select("*", F.sort_array(F.array_distinct(F.flatten(equal))).alias("places"))
    # Windows that overlap the next one add only the words before it.
    fresh = F.zip_with("places", following(F.col("places")), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
    widespread = widespread_lines(docs, text_col)
    stock = F.filter(edge_lines(F.col("lines")), lambda line: line_shape(line).isin(widespread))
    places = places.withColumn("stock", F.when(F.size("lines") > 1, stock).otherwise(F.array().cast("array<string>")))
    passing = F.filter(F.split("text", "\n"), lambda line: line_passes(line, most_noise))
    # Few texts have such lines; only theirs are compared with them.
    unstocked = F.filter(passing, lambda line: ~F.array_contains("stock", line))
    passing = F.when(F.size("stock") > 0, unstocked).otherwise(passing)
    measured = places.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(fresh, F.lit(0), lambda total, n: total + n).cast("long").alias("n_repeat_words"),
        F.array_join(passing, "\n").alias("clean_text"),
        "text",
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    left = F.when(F.col("clean_text") == F.col("text"), F.col("n_words")).otherwise(F.regexp_count("clean_text", F.lit(WORD)))
    lost = F.when(F.col("n_words") > 0, 1 - left / F.col("n_words")).otherwise(0.0)
    judged = measured.withColumns({"base_failed": failed, "lost_share": lost})
    judged = judged.withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= most_lost))
    return judged.select("doc", F.struct(*(c for c in judged.columns if c not in ("doc", "text"))).alias("quality"))
