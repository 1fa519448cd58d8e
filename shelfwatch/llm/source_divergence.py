"""How far the sources of each language differ in the words they use.

Words that enough documents of a language have are its terms.  A group, one
source in one language, gives each term a share of its own words, in whole
billionths.  Two groups differ by the sum over all terms of
``(p - q)**2 // (p + q)``.  Most terms are absent from most groups, so a pair of
groups is compared by merging their sorted arrays of the terms they have; terms
that one side lacks, and those that both lack, are priced without being listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.staging import Stage, staged
from shelfwatch.llm.words import find_words, flat, lowered, stretches

# Terms per block: the arrays of a pair meet block by block, so their size doesn't grow with the vocabulary.
BLOCK_TERMS = 1 << 16

_NO_LETTER = np.ones(256, bool)
_NO_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per group and word of each stretch of documents: how often and in how many documents."""
    for batch in stretches(batches, max_bytes=8 << 20):
        data, offsets = flat(batch.column("text"))
        data = lowered(data)
        starts, ends, first = find_words(data, offsets, _NO_LETTER)
        if not len(starts):
            continue
        # Words and the gaps between them, cut into one array; every second value is a word.
        edges = np.empty(2 * len(starts) + 1, np.int32)
        edges[0:-1:2], edges[1::2], edges[-1] = starts, ends, len(data)
        cut = pa.BinaryArray.from_buffers(pa.binary(), 2 * len(starts), [None, pa.py_buffer(edges), pa.py_buffer(data)])
        words = cut.take(pa.array(np.arange(0, 2 * len(starts), 2))).dictionary_encode()
        kinds = len(words.dictionary)
        document = np.repeat(np.arange(batch.num_rows), np.diff(first))
        found, times = np.unique(document * kinds + words.indices.to_numpy(), return_counts=True)
        groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"])
        names = [f"{len(lang)} {lang}{source}" for lang, source in zip(*(groups.field(k).to_pylist() for k in (0, 1)))]
        numbers, group = np.unique(names, return_index=True, return_inverse=True)[1:]
        merged, at = np.unique(group[found // kinds] * kinds + found % kinds, return_inverse=True)
        example = pa.array(numbers[merged // kinds])
        yield pa.RecordBatch.from_arrays([
            batch.column("lang").take(example), batch.column("source").take(example),
            words.dictionary.take(pa.array(merged % kinds)).cast(pa.string()),
            pa.array(np.bincount(at, times, len(merged)).astype(np.int64)), pa.array(np.bincount(at, minlength=len(merged)))],
            ["lang", "source", "term", "n", "n_docs"])


def _share(count: str, words: str) -> str:
    """SQL for a term's share of a group's words in billionths, smoothed and rounded down; exact for any count."""
    return f"1 + cast(1000000000 as decimal(10)) * cast({count} + 2 as decimal(20)) div cast({words} + 2 * n_terms as decimal(20))"


def _apart(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _difference(p, q):
    return (p - q) ** 2 // (p + q)


def _merge(left: pa.Table, right: pa.Table) -> pa.Table:
    """What the listed terms of two groups add to the price of terms that both lack."""
    sides = []
    for table in (left, right):
        known = table.num_rows > 0
        sides.append([table.column(c).combine_chunks().values.to_numpy() if known else np.zeros(0, np.int64) for c in ("terms", "shares")])
    (a, p), (b, q) = sides
    key = left if left.num_rows else right
    lang, one, other, rare, rare_other = (key.column(c)[0].as_py() for c in ("lang", "one", "other", "rare", "rare_other"))
    absent = _difference(rare, rare_other)
    value = int((_difference(p, rare_other) - absent).sum() + (_difference(rare, q) - absent).sum())
    if len(a) > len(b):
        (a, p), (b, q), (rare, rare_other) = (b, q), (a, p), (rare_other, rare)
    if len(a):
        # The shorter array gallops through the longer one.
        at = np.minimum(np.searchsorted(b, a), len(b) - 1)
        both = b[at] == a
        p, q = p[both], q[at[both]]
        value += int((_difference(p, q) - _difference(p, rare_other) - _difference(rare, q) + absent).sum())
    return pa.table({"lang": [lang], "one": [one], "other": [other], "listed": [value]})


def _pair_values(groups: DataFrame, counted: DataFrame) -> DataFrame:
    """``value`` for every ordered pair of a language's sources."""
    listed = counted.groupBy("lang", "source", "block").agg(F.sort_array(F.collect_list(F.struct("term_id", "n"))).alias("_t"))
    own = groups.select("lang", "source", "n_words", "n_terms", "rare")
    partners = groups.select("lang", F.col("source").alias("_partner"), F.col("rare").alias("_partner_rare"))
    arrays = Stage(listed.join(own, ["lang", "source"]).select(
        "lang", "source", "block", "rare", F.col("_t.term_id").alias("terms"),
        F.expr(f"transform(_t, t -> {_share('t.n', 'n_words')})").alias("shares")), "group_arrays")
    # Of each pair, the source with the lower name stands on the left.
    left = arrays.table().join(partners, "lang").where("source < _partner").select(
        "lang", F.col("source").alias("one"), F.col("_partner").alias("other"), "block", "rare", F.col("_partner_rare").alias("rare_other"), "terms", "shares")
    right = arrays.table().join(partners, "lang").where("source > _partner").select(
        "lang", F.col("_partner").alias("one"), F.col("source").alias("other"), "block", F.col("_partner_rare").alias("rare"), F.col("rare").alias("rare_other"), "terms", "shares")
    keys = ["lang", "one", "other", "block"]
    merged = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_merge, "lang string, one string, other string, listed long")
    merged = merged.groupBy("lang", "one", "other").agg(F.sum("listed").alias("_listed"))
    pairs = own.join(partners, "lang").where("source < _partner").select(
        "lang", F.col("source").alias("one"), F.col("_partner").alias("other"),
        F.when(F.col("n_terms") == 0, 0).otherwise(F.col("n_terms") * _apart("rare", "_partner_rare")).alias("_absent"))
    values = pairs.join(merged, ["lang", "one", "other"], "left").select(
        "lang", "one", "other", (F.col("_absent") + F.coalesce("_listed", F.lit(0))).alias("value"))
    both = F.explode(F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")),
                             F.struct(F.col("other").alias("source"), F.col("one").alias("item"))))
    return values.select("lang", both.alias("_p"), "value").select("lang", "_p.source", F.lit("pair").alias("part"), "_p.item", "value")


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Differences between the sources of each language, and the terms that set a source apart.

    ``docs`` has ``text``, ``lang`` and ``source``; other columns are ignored, and
    nulls are empty strings.  Words are runs of letters and of characters beyond
    ASCII, with A to Z in lower case.  Words in at least ``min_docs`` documents
    of a language are its terms; repeated rows are documents of their own.

    Rows of part ``pair`` rank all other sources of the language by their
    difference from this one.  Rows of part ``term`` rank the ``top_terms`` terms
    that the source uses more than its language does.  Ties go by name.  Every
    source of a document takes part, with or without terms; an empty table has no rows.
    """
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")]
    docs = docs.select(*text)
    counts = staged(docs.mapInArrow(_count, "lang string, source string, term string, n long, n_docs long")
                    .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")), "term_counts")
    terms = staged(counts.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("n_docs").alias("_docs"))
                   .where(F.col("_docs") >= min_docs).drop("_docs"), "terms")
    sizes = staged(terms.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("n_lang").alias("n_lang_words")), "languages")
    block = F.pmod(F.xxhash64("term"), F.ceil(F.col("n_terms") / BLOCK_TERMS))
    numbered = terms.join(sizes, "lang").withColumn("block", block).select(
        "lang", "term", "n_lang", "block", F.row_number().over(Window.partitionBy("lang", "block").orderBy("term")).cast("long").alias("term_id"))
    counted = staged(counts.drop("n_docs").join(numbered, ["lang", "term"]), "group_terms")
    words = counted.groupBy("lang", "source").agg(F.sum("n").alias("_words"))
    groups = docs.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(sizes, "lang", "left").select(
        "lang", "source", F.coalesce("_words", F.lit(0)).alias("n_words"), F.coalesce("n_terms", F.lit(0)).alias("n_terms"), "n_lang_words")
    # What a group gives a term that it lacks.
    groups = staged(groups.withColumn("rare", F.when(F.col("n_terms") > 0, F.expr(_share("0", "n_words")))), "groups")
    shares = counted.join(groups, ["lang", "source"]).withColumns({"_p": F.expr(_share("n", "n_words")), "_q": F.expr(_share("n_lang", "n_lang_words"))})
    marked = shares.where("_p > _q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _apart("_p", "_q").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return _pair_values(groups, counted).withColumn("rank", rank).unionByName(
        marked.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def source_divergence_job(spark: SparkSession, location: str) -> DataFrame:
    """The sources of all documents compared within each language."""
    return source_divergence(spark.read.parquet(f"{location}/documents.parquet"))
