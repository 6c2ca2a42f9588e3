"""How far the vocabularies of a language's sources differ, and which words set a source apart.

A count vectorizer turns each document into a sparse vector over the terms of its language. Summed by
source, the vectors give each source's term frequencies. Sources are compared pair by pair through
the terms they have; what the absent terms add follows from their number alone.

All figures are whole numbers: frequencies in thousand-millionths, smoothed by ``SMOOTHING``
occurrences a term and rounded down.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.llm.spans import lower_ascii
from tabulon.session import run_dir

#: Documents of a language that must have a term for it to count.
FEWEST_DOCUMENTS = 30
SMOOTHING = 5
#: Terms listed for each source.
LISTED = 50
SCALE = 1_000_000_000
#: Characters that separate terms: ASCII other than letters.
NOT_LETTER = r"[\x00-\x40\x5B-\x60\x7B-\x7F]"


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed frequency; null for a language without terms."""
    wide = lambda c: c.cast("decimal(19,0)")
    over = F.nullif(wide(total + SMOOTHING * terms), wide(F.lit(0)))
    return F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * wide(n + SMOOTHING), over) + 1


def term_counts(documents: DataFrame, fewest: int = FEWEST_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """The terms (``id, term, lang``) that ``fewest`` documents of their language have, and how often
    each source has them (``id, lang, source, n``, no rows for 0). Takes ``lang, source, text``.

    Terms are counted together with their language, so one pass serves all languages. The vocabulary,
    not the documents, passes through the driver, as Spark's vectorizer requires.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "terms")
    words = F.array_remove(F.split(lower_ascii(F.col("text")), f"{NOT_LETTER}+"), "")
    keyed = documents.select("lang", "source", F.transform(words, lambda word: F.concat(word, F.lit(" "), "lang")).alias("terms"))
    # The vectorizer refuses to learn nothing; a term that no document has makes sure of one.
    filler = spark.range(fewest).select(F.array(F.lit("")).alias("terms"))
    vectorizer = CountVectorizer(inputCol="terms", outputCol="vector", minDF=float(fewest), vocabSize=2**31 - 1)
    model = vectorizer.fit(keyed.select("terms").union(filler))
    model.save(f"{folder}/model")
    entry = F.split("entry", " ", 2)
    learned = spark.read.parquet(f"{folder}/model/data").select(F.posexplode("vocabulary").alias("id", "entry")).filter("entry != ''")
    learned.select("id", entry[0].alias("term"), entry[1].alias("lang")).write.parquet(f"{folder}/terms")
    vectors = model.transform(keyed).select("lang", "source", F.unwrap_udt("vector").alias("v"))
    entries = vectors.select("lang", "source", F.inline(F.arrays_zip(F.col("v.indices").alias("id"), F.col("v.values").alias("n"))))
    entries.groupBy("id", "lang", "source").agg(F.sum(F.col("n").cast("long")).alias("n")).write.parquet(f"{folder}/counts")
    return spark.read.parquet(f"{folder}/terms"), spark.read.parquet(f"{folder}/counts")


def _pair_distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: for every two sources of a language the sum, over all its terms,
    of the difference in frequency.

    With ``zero`` the frequency of an absent term, a pair's sum is that of two sources without terms,
    corrected for the terms that one has (which needs only how many terms it has how often), and again
    for the terms that both have.
    """
    other = groups.select("lang", *[F.col(c).alias(f"other_{c}") for c in ("source", "total", "zero")])
    pairs = groups.join(other, "lang").filter("source != other_source")
    apart = F.abs(F.col("zero") - F.col("other_zero"))
    often = counts.groupBy("lang", "source", "n").agg(F.count("*").alias("terms_of_n")).join(pairs, ["lang", "source"])
    alone = F.abs(_share(F.col("n"), F.col("total"), F.col("terms")) - F.col("other_zero")) - apart
    own = often.groupBy("lang", "source", "other_source").agg(F.sum(F.col("terms_of_n") * alone).alias("own"))

    known = counts.join(groups, ["lang", "source"]).select("id", "lang", "source", "zero", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"))
    second = known.select("id", F.col("source").alias("other_source"), F.col("p").alias("q"), F.col("zero").alias("other_zero"))
    both = F.abs(F.col("p") - F.col("q")) - F.abs(F.col("p") - F.col("other_zero")) - F.abs(F.col("q") - F.col("zero")) + apart
    common = known.join(second, "id").filter("source < other_source").groupBy("lang", "source", "other_source").agg(F.sum(both).alias("common"))

    given = lambda rows, value: rows.select("lang", "source", "other_source", F.expr(value).alias("value"))
    turned = lambda rows, value: rows.select("lang", F.col("other_source").alias("source"), F.col("source").alias("other_source"), F.expr(value).alias("value"))
    parts = [given(own, "own"), turned(own, "own"), given(common, "common"), turned(common, "common")]
    every = pairs.select("lang", "source", "other_source", (F.col("terms") * apart).alias("value"))
    for part in parts:
        every = every.union(part)
    total = F.coalesce(F.sum("value"), F.lit(0)).cast("long")
    return every.groupBy("lang", "source", F.col("other_source").alias("item")).agg(total.alias("value"))


def source_divergence(documents: DataFrame, fewest: int = FEWEST_DOCUMENTS, listed: int = LISTED) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each source of each language.

    In part ``pair``, ``item`` is another source of the language and ``value`` the summed difference of
    all term frequencies. In part ``term``, ``item`` is a term that the source has oftener than its
    language does, and ``value`` by how much; the ``listed`` largest are returned. Ranks start at 1, by
    value, ties by item.

    Null languages, sources and texts count as empty ones. A source without terms is still compared, as
    having each term ``SMOOTHING`` times; where the whole language has none, all distances are 0. An
    empty table gives no rows. Repeated rows count each time; other columns are ignored.
    """
    read = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms, counts = term_counts(read, fewest)
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = read.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0, ["total", "terms"])
    folder = run_dir(documents.sparkSession, "sources")
    groups.withColumn("zero", _share(F.lit(0), F.col("total"), F.col("terms"))).write.parquet(folder)
    groups = documents.sparkSession.read.parquet(folder)

    whole = counts.groupBy("id").agg(F.sum("n").alias("lang_n"))
    languages = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    gain = _share(F.col("n"), F.col("total"), F.col("terms")) - _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    known = counts.join(whole, "id").join(groups, ["lang", "source"]).join(languages, "lang").join(terms.select("id", "term"), "id")
    marks = known.select("lang", "source", F.col("term").alias("item"), gain.alias("value")).filter("value > 0")

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", place.alias("rank"))
    return ranked(_pair_distances(counts, groups), "pair").union(ranked(marks, "term").filter(F.col("rank") <= listed))
