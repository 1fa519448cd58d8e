"""Secret scan with corpus-wide ownership frequency.

Candidate credentials are found by patterns in every text.  Their hashes are
counted over all documents by distinct repository and owner: a value that many
of them hold is a copied example.  One that few hold looks live, unless it is a
placeholder, or a plain hexadecimal number that nothing around it calls a credential.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.staging import staged

# Kinds in order, each with its pattern, the group that holds the value, and the value's least length.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
    # A block ends before the next one begins, so an unfinished one isn't read to the end of the text.
    "key": (re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?!-----BEGIN ).)+?-----END [A-Z ]*PRIVATE KEY-----", re.S), 0, 60),
}
BASE_KINDS = ("assign", "access", "hex")
# A value that this many owners or repositories hold is an example or a template that was copied around.
COPIED_OWNERS, COPIED_REPOSITORIES = 3, 10

# Values that stand for a credential in manuals and templates.
_PLACEHOLDER = re.compile(r"example|sample|placeholder|change_?me|dummy|redacted|your[_-]|xxxx|0123456789|1234567890", re.I)
FEWEST_CHARACTERS = 4
# Words that call the hexadecimal number after them a credential, and those that call it a digest or revision.
_CREDENTIAL = re.compile(r"key|secret|token|passw|credential|bearer|auth", re.I)
_DIGEST = re.compile(r"sha-?\d|md5|digest|checksum|hash|commit|revision|etag|fingerprint|uuid", re.I)
WORDS_BEFORE = 40

_FOUND = "array<struct<start: long, kind: int, end: long, value: binary, credible: boolean>>"
_FOUND_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.binary()),
                                  ("credible", pa.bool_())]))


def find_candidates(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, kind number, end, value)`` of every candidate in order; matches with short values are dropped."""
    found = []
    for number, (pattern, group, least) in enumerate(KINDS.values()):
        for match in pattern.finditer(text):
            value = match.group(group)
            if len(value) >= least:
                found.append((match.start(), number, match.end(), value))
    return sorted(found)


def is_credible(text: str, start: int, kind: str, value: str) -> bool:
    """Whether a candidate reads like a credential: no placeholder, no digest, and
    if it is a bare hexadecimal number, named as a credential earlier on its line."""
    if kind != "key" and (len(set(value.lower())) < FEWEST_CHARACTERS or _PLACEHOLDER.search(value)):
        return False
    before = text[max(0, start - WORDS_BEFORE):start].rpartition("\n")[2]
    if KINDS["hex"][0].fullmatch(value) and _DIGEST.search(before):
        return False
    return kind != "hex" or bool(_CREDENTIAL.search(before))


def _described(text: str) -> list[dict]:
    kinds = list(KINDS)
    return [{"start": start, "kind": number, "end": end, "value": hashlib.blake2b(value.encode(), digest_size=16).digest(),
             "credible": is_credible(text, start, kinds[number], value)} for start, number, end, value in find_candidates(text)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_described(t.as_py() or "") for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "text_hash", "owner", "repository")), pa.array(found, _FOUND_TYPE)],
            ["doc_id", "text_hash", "owner", "repository", "found"])


def find_secrets(docs: DataFrame, owner: Column, repository: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the id, ``text_hash`` and ``secrets``, its candidates in order.

    A candidate has ``start`` and ``end`` (code points, end exclusive),
    ``kind``, and over the whole corpus the number of ``owners`` and
    ``repositories`` that hold its value; ``live`` is set when it reads like a
    credential and fewer than ``COPIED_OWNERS`` owners and
    ``COPIED_REPOSITORIES`` repositories hold it.  A null text has no candidates; null owners and
    repositories count as one unknown each; repeated rows are kept.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
                       F.coalesce(repository.cast("string"), F.lit("")).alias("repository"), F.col(text_column).alias("text"),
                       F.xxhash64(text_column).alias("text_hash"))
    kind = docs.schema[id_column].dataType.simpleString()
    scanned = staged(rows.mapInArrow(_scan, f"doc_id {kind}, text_hash long, owner string, repository string, found {_FOUND}")
                     .withColumn("row", F.monotonically_increasing_id()), "scanned")
    candidates = scanned.where(F.size("found") > 0).select("row", "owner", "repository", F.inline("found"))
    holders = candidates.groupBy("value", "owner", "repository").agg(F.count(F.lit(1)).alias("n"))
    spread = staged(holders.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
                    .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories")), "spread")
    names = F.array(*map(F.lit, KINDS))
    secret = F.struct("start", F.col("kind").alias("number"), "end", names[F.col("kind")].alias("kind"), "owners", "repositories",
                      (F.col("credible") & (F.col("owners") < COPIED_OWNERS) & (F.col("repositories") < COPIED_REPOSITORIES)).alias("live"))
    judged = candidates.join(spread, "value").groupBy("row").agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
    empty = F.array().cast(judged.schema["secrets"].dataType)
    return (scanned.select("row", "doc_id", "text_hash").join(judged, "row", "left")
            .select(F.col("doc_id").alias(id_column), "text_hash", F.coalesce("secrets", empty).alias("secrets")))


def redact_live(docs: DataFrame, found: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                mark: str = "[secret]") -> DataFrame:
    """``docs`` with every live-looking secret of ``found`` replaced by ``mark``; all else stays as it is.

    Rows are matched by id and text, so ids may be null or repeated.
    """
    spans = F.transform(F.filter("secrets", lambda s: s["live"]), lambda s: F.array(s["start"], s["end"]))
    live = staged(found.select(F.col(id_column).alias("_id"), F.col("text_hash").alias("_hash"), spans.alias("_spans")).where(F.size("_spans") > 0)
                  .dropDuplicates(["_id", "_hash"]), "live")
    own = docs[id_column].eqNullSafe(live["_id"]) & (F.xxhash64(docs[text_column]) == live["_hash"])
    hidden = docs.join(live, own).withColumn(text_column, _hidden(mark)(text_column, "_spans")).select(*docs.columns)
    return docs.join(live, own, "left_anti").unionByName(hidden)


def _hidden(mark: str):
    def hidden(text: str, spans: list[list[int]]) -> str:
        out, at = [], 0
        for start, end in sorted(spans):
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join([*out, text[at:]])

    def hide(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([hidden(t.as_py(), s.as_py()) for t, s in zip(texts, spans)], pa.string())

    return F.arrow_udf(hide, "string")


def span_list(secrets: Column) -> Column:
    """``kind:start:end`` of every secret, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_job(spark: SparkSession, location: str) -> DataFrame:
    """Secrets of every document, and how many look live.  A document's source is its owner, and a source's documents
    of one language are a repository."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    found = find_secrets(docs, F.col("source"), F.concat_ws("/", "source", "lang"))
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *(of_kind(k).alias(f"n_{k}") for k in BASE_KINDS), F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("secrets")).alias("spans"),
                        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))
