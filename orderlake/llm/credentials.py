"""Secret scans with multipart credential linking.

Strong candidates stand for themselves: assigned secrets, access identifiers
and long hexadecimal keys.  Weak candidates, bare 40-character keys and
endpoint addresses, mean little alone.  They are reported only when a
complementary part lies within the same scope: a bare key needs an access
identifier, an endpoint needs an access identifier or a secret within
``scope`` characters.

The parts are linked by an interval join: positions are listed under the
scope-wide bucket that holds them, and a weak candidate looks up its own bucket
and the two beside it.  Only the first and last part of a kind in a bucket can
be nearest, so a text full of parts joins no more than three rows for each.

Positions count code points, ends exclusive.  A NULL text counts as empty; an
empty table gives an empty result; equal rows give equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.spans import count_kind, list_spans, no_spans
from orderlake.session import materialize
from orderlake.sources.lake import read_table

ASSIGN_PATTERN = (
    r"""((?i)password|passwd|secret|token|api_?key)(?-i)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGN_MIN_CHARS = 8
# A run of these classes matches from its first character or not at all, so the minimal length can stand in the pattern.
ACCESS_PATTERN = r"AKIA[A-Z0-9]{12,}"
HEX_PATTERN = r"[0-9a-f]{32,}"
BARE_KEY_PATTERN = r"(?<![A-Za-z0-9+/=_.-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_.-])"
ENDPOINT_PATTERN = r"https?://[A-Za-z0-9.-]+"
STRONG_KINDS = ("assign", "access", "hex")
WEAK_KINDS = ("key", "endpoint")
# What each weak kind needs beside it.
COMPLEMENTS = {"key": ("access",), "endpoint": ("access", "assign", "hex")}
SCOPE_CHARS = 400
BLOCK_MATCHES = 256


def _end_to_end(steps: Column, rank: int, kind: str) -> Column:
    """Struct of the spans that ``steps`` (gap, match) lengths give from position 0 on, and of where the last ends."""

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + step["match"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), no_spans().alias("spans")), add)


def _moved(spans: Column, by: Column) -> Column:
    return F.transform(
        spans,
        lambda s: F.struct((s["start"] + by).alias("start"), s["rank"].alias("rank"), (s["end"] + by).alias("end"), s["kind"].alias("kind")),
    )


def match_spans(text: Column, pattern: str, kind: str) -> Column:
    """Array of (start, rank, end, kind) of all matches, from the lengths of matches and gaps.

    Lengths are summed in blocks, whose spans then move to their place, so the time
    grows with the number of matches.  Patterns must not match the empty string.
    """
    rank = (STRONG_KINDS + WEAK_KINDS).index(kind)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern)
    steps = F.arrays_zip(
        F.transform(F.slice(gaps, 1, F.size(matches)), F.length).alias("gap"),
        F.transform(matches, F.length).alias("match"),
    )
    # An array of one element names the steps, so that they are not found anew for each block.
    blocks = F.flatten(
        F.transform(
            F.array(steps),
            lambda all_steps: F.transform(
                F.sequence(F.lit(1), F.size(all_steps), F.lit(BLOCK_MATCHES)),
                lambda first: _end_to_end(F.slice(all_steps, first, F.lit(BLOCK_MATCHES)), rank, kind),
            ),
        )
    )
    placed = F.aggregate(
        blocks,
        F.struct(F.lit(0).alias("at"), F.array(no_spans()).alias("spans")),
        lambda done, block: F.struct(
            (done["at"] + block["at"]).alias("at"), F.concat(done["spans"], F.array(_moved(block["spans"], done["at"]))).alias("spans")
        ),
    )["spans"]
    return F.when(text.rlike(pattern), F.flatten(placed)).otherwise(no_spans())


def _assigned(text: Column) -> Column:
    """Spans of assignments whose value has ``ASSIGN_MIN_CHARS`` characters or more."""
    values = F.regexp_extract_all(text, F.lit(ASSIGN_PATTERN), F.lit(2))
    found = F.arrays_zip(match_spans(text, ASSIGN_PATTERN, "assign").alias("span"), F.transform(values, F.length).alias("chars"))
    return F.transform(F.filter(found, lambda f: f["chars"] >= ASSIGN_MIN_CHARS), lambda f: f["span"])


def linked_parts(scans: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """The weak candidates of each scan ``key`` that have a complementary part within ``scope``."""
    weak = scans.select("key", F.explode("weak").alias("part")).distinct()
    near = weak.select("key", "part", F.explode(F.array(*[F.floor(F.col("part.start") / scope) + d for d in (-1, 0, 1)])).alias("bucket"))
    strong = scans.filter(F.size("weak") > 0).select("key", F.explode("strong").alias("other"))
    edges = strong.groupBy("key", F.floor(F.col("other.start") / scope).alias("bucket"), F.col("other.kind").alias("other_kind")).agg(
        F.min("other.start").alias("first"), F.max("other.start").alias("last")
    )
    needs = F.create_map(*[x for kind, others in COMPLEMENTS.items() for x in (F.lit(kind), F.array(*map(F.lit, others)))])
    start = F.col("part.start")
    linked = near.join(edges, ["key", "bucket"]).filter(
        F.array_contains(needs[F.col("part.kind")], F.col("other_kind"))
        & (F.least(F.abs(F.col("first") - start), F.abs(F.col("last") - start)) <= scope)
    )
    return linked.groupBy("key").agg(F.collect_set("part").alias("linked"))


def scan_secrets(df: DataFrame, text_col: str = "text", scope: int = SCOPE_CHARS) -> DataFrame:
    """Every row without its text, with ``strong`` spans and ``linked`` weak ones.

    Columns already named strong or linked are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    others = [c for c in df.columns if c not in (text_col, "strong", "linked")]
    scans = materialize(
        df.select(
            F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("row"),
            F.struct(F.xxhash64(text), F.crc32(text), F.length(text)).alias("key"),
            F.concat(_assigned(text), match_spans(text, ACCESS_PATTERN, "access"), match_spans(text, HEX_PATTERN, "hex")).alias("strong"),
            F.concat(match_spans(text, BARE_KEY_PATTERN, "key"), match_spans(text, ENDPOINT_PATTERN, "endpoint")).alias("weak"),
        )
    )
    found = scans.filter((F.size("weak") > 0) & (F.size("strong") > 0))
    linked = linked_parts(found, scope)
    return scans.join(linked, "key", "left").select(
        *[F.col(f"row.`{c}`").alias(c) for c in others],
        "strong",
        F.coalesce("linked", no_spans()).alias("linked"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: strong ones counted and digested, all of them listed.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the strong spans) and spans.
    """
    documents = read_table(spark, f"{data_dir}/documents.parquet").select("doc_id", "text")
    return scan_secrets(documents).select(
        "doc_id",
        *[count_kind("strong", kind).alias(f"n_{kind}") for kind in STRONG_KINDS],
        F.sha2(list_spans(F.col("strong")), 256).alias("base_sha256"),
        list_spans(F.concat("strong", "linked")).alias("spans"),
    )
