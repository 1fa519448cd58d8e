"""Language identification by Bayesian evidence fusion.

The text's likelihood under each language (byte trigrams) is combined with what
the record says about itself: the language declared in its markup, the suffix
of its address, and a prior for its host.  The tables for these come from
grouped counts over the corpus; a host's prior is smoothed towards its
suffix's, and that towards the whole corpus.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.staging import staged
from shelfwatch.llm.words import flat, lowered, stretches

UNKNOWN = "und"
# Labelled texts read per language, at most.
SAMPLE_PER_LANGUAGE = 500
# Trigrams of one text are not independent: their evidence is weighted down.
TEXT_WEIGHT = 0.2
# A text is of unknown language if it fits every known one worse than random
# bytes would, by this much per trigram.
UNKNOWN_MARGIN = 2.0
# Pseudo-counts of the parent in a host's and a suffix's prior, and of each cell of the declaration table.
HOST_SMOOTHING, SUFFIX_SMOOTHING, DECLARED_SMOOTHING = 20.0, 100.0, 5.0
_SLOTS = 1 << 16
_SPLIT = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every byte trigram, and the text it belongs to (by offset)."""
    data, offsets = flat(texts)
    data = lowered(data)
    if len(data) < 3:
        return np.zeros(0, np.uint16), np.minimum(offsets, 0)
    wide = data.astype(np.uint32)
    keys = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(0x9E3779B1)
    # Trigrams across a text's end are counted to it; there are two at most.
    return (keys >> np.uint32(16)).astype(np.uint16), np.minimum(offsets, len(keys))


@dataclass
class TextModel:
    """Log-probabilities of trigram slots: a column for each language, then one for unknown."""

    languages: list[str]
    table: np.ndarray

    @classmethod
    def fit(cls, counts: dict[str, np.ndarray]) -> TextModel:
        """From the number of times that each slot occurs in each language."""
        languages = sorted(counts)
        table = np.zeros((_SLOTS, len(languages) + 1), np.float32)
        for k, language in enumerate(languages):
            smoothed = counts[language] + 0.5
            table[:, k] = np.log(smoothed / smoothed.sum())
        table[:, -1] = -np.log(_SLOTS) - UNKNOWN_MARGIN
        return cls(languages, table)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Weighted log-likelihood of each text under each column."""
        slots, offsets = _trigrams(texts)
        sums = np.zeros((len(offsets) - 1, self.table.shape[1]))
        filled = np.flatnonzero(np.diff(offsets) > 0)
        if len(filled):
            for k in range(self.table.shape[1]):
                column = np.ascontiguousarray(self.table[:, k])[slots]
                sums[filled, k] = np.add.reduceat(column.astype(np.float64), offsets[filled])
        return sums * TEXT_WEIGHT


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
            slots, counts = np.unique(_trigrams(pa.array([text.as_py()], pa.string()))[0], return_counts=True)
            # A label without trigrams is a language too.
            yield pa.RecordBatch.from_pydict({"label": [label] * (len(slots) + 1), "slot": [0, *slots.tolist()], "n": [0, *counts.tolist()]})


def train(labelled: DataFrame, text_column: str = "text", label_column: str = "lang") -> TextModel:
    """Fit the text model on at most ``SAMPLE_PER_LANGUAGE`` different texts of every label, chosen by a hash.

    The texts are counted whole, where they are; only the counts come to the driver."""
    rows = labelled.where(F.col(text_column).isNotNull() & F.col(label_column).isNotNull()) \
        .select(F.col(text_column).alias("text"), F.col(label_column).alias("label")).withColumn("key", F.xxhash64("text"))
    place = F.row_number().over(Window.partitionBy("label").orderBy("key"))
    chosen = rows.select("label", "key").distinct().withColumn("place", place).where(F.col("place") <= SAMPLE_PER_LANGUAGE)
    sample = rows.join(F.broadcast(chosen), ["label", "key"], "left_semi").select("text", "label").distinct()
    slots = sample.mapInArrow(_count_trigrams, "label string, slot long, n long").groupBy("label", "slot").agg(F.sum("n").alias("n"))
    found = slots.groupBy("label").agg(F.collect_list(F.struct("slot", "n")).alias("counts")).toArrow()
    counts = {}
    for label, pairs in zip(found.column("label").to_pylist(), found.column("counts")):
        slots, times = (pairs.values.field(k).to_numpy() for k in (0, 1))
        counts[label] = np.bincount(slots, times, _SLOTS)
    return TextModel.fit(counts)


def visible_text(markup: str) -> str:
    """A page's text without tags, scripts, styles and comments."""
    return html.unescape(_SPLIT.sub(" ", markup))


def _read(batches: Iterator[pa.RecordBatch], model: TextModel, markup: bool) -> Iterator[pa.RecordBatch]:
    for batch in stretches(batches):
        texts = batch.column("text")
        if markup:
            texts = pa.array([visible_text(t or "") for t in texts.to_pylist()], pa.string())
        scores = model.score(texts)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("id", "declared", "suffix", "host")),
             pa.ListArray.from_arrays(pa.array(np.arange(len(scores) + 1, dtype=np.int32) * scores.shape[1]), pa.array(scores.ravel())),
             pa.array(np.where((scores != 0).any(1), scores.argmax(1), -1).astype(np.int32))],
            ["id", "declared", "suffix", "host", "scores", "guess"])


def _evidence(read: DataFrame, key: str, size: int) -> DataFrame:
    """How many texts with each value of ``key`` look like each language."""
    return read.where(F.col(key).isNotNull() & (F.col("guess") >= 0)).groupBy(key).agg(
        F.array(*(F.count_if(F.col("guess") == k).cast("double") for k in range(size))).alias(f"{key}_counts"))


def _smoothed(counts: Column, parent: Column, weight: float, size: int) -> Column:
    """A distribution from counts and ``weight`` pseudo-counts of its parent's."""
    counts = F.coalesce(counts, F.array(*[F.lit(0.0)] * size))
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x) + weight
    return F.zip_with(counts, parent, lambda n, p: (n + weight * p) / total)


def identify(records: DataFrame, model: TextModel, id_column: str, text_column: str, declared: Column | None = None,
             address: Column | None = None, host: Column | None = None, markup: bool = False) -> DataFrame:
    """``id``, ``language`` and its posterior ``confidence`` for every record.

    ``declared`` is a language tag, ``address`` a URL, ``host`` overrides the
    URL's host; each may be missing or null and then tells nothing.  With
    ``markup`` the text is HTML.  A record without text is ``und`` with
    confidence 0; ties go to the first language by name; repeated rows each
    get a result.
    """
    size = len(model.languages) + 1
    none = F.lit(None).cast("string")
    site = F.lower(F.regexp_extract(address, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)) if address is not None else none
    kind = records.schema[id_column].dataType.simpleString()
    rows = records.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"),
        (F.lower(F.regexp_extract(declared, r"^\s*([A-Za-z]+)", 1)) if declared is not None else none).alias("declared"),
        F.nullif(F.regexp_extract(site, r"\.([^.]+)$", 1), F.lit("")).alias("suffix"),
        F.nullif(F.coalesce(host, site) if host is not None else site, F.lit("")).alias("host"))
    read = staged(rows.mapInArrow(lambda it: _read(it, model, markup),
                                  f"id {kind}, declared string, suffix string, host string, scores array<double>, guess int"), "language")
    totals = read.where("guess >= 0").groupBy("guess").count().collect()  # a row per language
    counts = np.ones(size)
    for row in totals:
        counts[row["guess"]] += row["count"]
    overall = F.array(*(F.lit(float(c)) for c in counts / counts.sum()))

    suffixes, hosts, tags = (staged(_evidence(read, key, size), key) for key in ("suffix", "host", "declared"))
    joined = read.join(suffixes, "suffix", "left").join(hosts, "host", "left").join(tags, "declared", "left")
    prior = _smoothed(F.col("host_counts"), _smoothed(F.col("suffix_counts"), overall, SUFFIX_SMOOTHING, size), HOST_SMOOTHING, size)
    # P(tag | language) is proportional to P(language | tag) / P(language).
    said = _smoothed(F.col("declared_counts"), overall, DECLARED_SMOOTHING, size)
    told = F.transform(F.arrays_zip(F.col("scores").alias("s"), prior.alias("p"), said.alias("d"), overall.alias("o")),
                       lambda x: x["s"] + F.log(x["p"]) + F.log(x["d"]) - F.log(x["o"]))
    fused = joined.select("id", "guess", told.alias("logs")).withColumn("top", F.array_max("logs")) \
        .withColumn("sum", F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top"))))
    names = F.array(*map(F.lit, [*model.languages, UNKNOWN]))
    read_any = F.col("guess") >= 0
    return fused.select(F.col("id").alias(id_column),
                        F.when(read_any, names[(F.array_position("logs", F.col("top")) - 1).cast("int")]).otherwise(UNKNOWN).alias("language"),
                        F.when(read_any, 1 / F.col("sum")).otherwise(0.0).alias("confidence"))


def language_job(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document and every web page.

    The text model learns from labelled documents.  A document's source is its
    host; a page brings its declared language and address.
    """
    docs = spark.read.parquet(f"{location}/documents.parquet")
    pages = spark.read.parquet(f"{location}/pages.parquet")
    model = train(docs)
    found = identify(docs, model, "doc_id", "text", host=F.col("source"))
    tag = F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([A-Za-z-]+)", 1)
    on_pages = identify(pages, model, "page_id", "html", declared=F.nullif(tag, F.lit("")), address=F.col("url"), markup=True)
    return found.unionByName(on_pages, allowMissingColumns=True).select("doc_id", "page_id", "language", "confidence")
