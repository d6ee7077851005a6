"""Credentials in texts, with the parts of a multipart credential linked.

Values that look like a secret on their own are always reported: assignments to a
secret-like name, cloud access keys and long hexadecimal strings.  Weaker candidates
(short values, user names, service endpoints) mean little alone, so they are reported
only when a complementary part stands within the same scope.  Scopes are overlapping
stretches of text, and candidates are joined to them as intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herbarium.session import materialize

SCOPE = 200  # characters; parts at most this far apart always share a scope

NAMES = r"(?i:password|passwd|secret|token|api_?key)"
ASSIGN = rf"({NAMES})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
LOGIN = r"(?i:client_id|access_key_id|username|user|login)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.@=-]+)"
ENDPOINT = r"(?i:https?|postgres|mysql|mongodb|redis|s3)://[A-Za-z0-9.:-]+"

PATTERNS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "login": LOGIN, "endpoint": ENDPOINT}
STRONG = ("assign", "access", "hex")  # in the order that breaks ties between spans with one start
# The part of a credential that each kind supplies.
PARTS = {"assign": "secret", "hex": "secret", "short": "secret", "access": "identity", "login": "identity", "endpoint": "endpoint"}


def _pieces(text: Column, pattern: str) -> Column:
    """Each match with the length of the text between it and the one before; NULL without a match."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(pattern), F.arrays_zip(gaps.alias("gap"), matches.alias("match")))


def _candidates(found: DataFrame) -> DataFrame:
    """row, kind, start_at and end_at of every match, weak ones included."""
    pieces = found.select("row", F.explode("found").alias("hit")).where("hit.pieces IS NOT NULL")
    pieces = pieces.select("row", F.col("hit.kind").alias("kind"), F.posexplode("hit.pieces").alias("at", "piece"))
    size = F.coalesce(F.length("piece.match"), F.lit(0))
    here = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    spans = pieces.select(
        "row", "kind", F.col("piece.match").alias("match"), size.alias("size"), F.sum(F.col("piece.gap") + size).over(here).alias("end_at")
    ).where("match IS NOT NULL")
    value = F.length(F.regexp_extract("match", ASSIGN, 2))
    kind = F.when((F.col("kind") == "assign") & (value < 12), F.lit("short")).otherwise(F.col("kind"))
    return spans.select("row", kind.alias("kind"), (F.col("end_at") - F.col("size")).alias("start_at"), "end_at")


def _linked(candidates: DataFrame) -> DataFrame:
    """The weak candidates with a complementary part in one of their scopes.

    Scope k covers the characters from k to k + 2 times SCOPE; a candidate lies in every scope
    that it reaches, which is two or more.
    A user name needs a secret, a weak secret needs an identity, an endpoint needs either.
    """
    part = F.create_map(*[F.lit(x) for pair in PARTS.items() for x in pair])[F.col("kind")]
    first, last = (F.floor(F.col(c) / SCOPE) for c in ("start_at", "end_at"))
    placed = candidates.select("*", part.alias("part"), F.explode(F.sequence(first - 1, last)).alias("scope"))
    scopes = placed.groupBy("row", "scope").agg(
        F.max(F.col("part") == "secret").alias("has_secret"), F.max(F.col("part") == "identity").alias("has_identity")
    )
    weak = placed.where(~F.col("kind").isin(*STRONG)).join(scopes, ["row", "scope"])
    needed = (
        F.when(F.col("part") == "secret", F.col("has_identity"))
        .when(F.col("part") == "identity", F.col("has_secret"))
        .otherwise(F.col("has_secret") | F.col("has_identity"))
    )
    return weak.where(needed).select(*candidates.columns).distinct()


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document with the credentials in its whole ``text``.

    Returns doc_id; n_assign, n_access and n_hex; a SHA-256 of the spans of those three
    kinds; and all spans as "kind:start:end" by start, which add linked weak candidates
    ("short", "login", "endpoint").  Positions count characters, ends are exclusive, and
    matches of one kind are the leftmost ones that do not overlap.  NULL and empty texts
    have no spans; repeated rows are each answered.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    hits = [F.struct(F.lit(kind).alias("kind"), _pieces(text, pattern).alias("pieces")) for kind, pattern in PATTERNS.items()]
    found = materialize(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.array(*hits).alias("found"))
    )
    candidates = materialize(_candidates(found))
    kept = candidates.where(F.col("kind").isin(*STRONG)).unionByName(_linked(candidates))
    place = F.array_position(F.array(*map(F.lit, STRONG)), F.col("kind"))
    place = F.when(place == 0, len(STRONG) + 1).otherwise(place)
    spans = kept.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start_at", place.alias("place"), "kind", "end_at"))).alias("spans"))
    shown = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start_at, x.end_at)), ",")
    counted = lambda kind: F.size(F.filter("spans", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    none = F.array().cast(spans.schema["spans"].dataType)
    rows = found.select("row", "doc_id").join(spans, "row", "left").withColumn("spans", F.coalesce("spans", none))
    return rows.select(
        "doc_id",
        *map(counted, STRONG),
        F.sha2(shown(F.filter("spans", lambda x: x.place <= len(STRONG))), 256).alias("base_sha256"),
        shown(F.col("spans")).alias("spans"),
    )
