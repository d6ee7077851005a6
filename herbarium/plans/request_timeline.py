"""All insert and removal requests as one timeline, each seeing what earlier ones changed.

Whether a specimen can be inserted depends on its taxon and gathering being there, and
whether these can be removed depends on the specimens, so no log can be decided alone.
Replaying everything in one task would settle it; here it is settled in rounds.  In a round,
every key's own events decide when it exists, given the references that the round before
found.  A request depends only on earlier ones, so each round fixes at least the next link of every such chain,
and two rounds with the same result have found the one the replay would give.

A key's existence needs no replay either: an insert that passes its checks leaves the key in
place and a removal that is not refused leaves it gone, whatever was there before.  So the
last such event before a request tells what the request sees.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herbarium.functions import trimmed_length
from herbarium.model import CATALOG, TEXT_LIMIT
from herbarium.operators.keys import assign_keys, high_water
from herbarium.plans.requests import GATHERING_KEY, conform_gathering_requests, conform_specimen_requests, conform_taxon_requests, taxon_names_fit
from herbarium.session import materialize

LOGS = ("taxon_requests", "gathering_requests", "specimen_requests", "removal_requests")
PLACE = ["gathering_date", "site_id"]


def _moment(log: str | None = None) -> Column:
    """Where a row stands in time: stored rows (no log) first, then requests by time, log and id."""
    if log is None:
        when, number, request = F.lit(None).cast("timestamp_ntz"), F.lit(-1), F.lit(None).cast("bigint")
    else:
        when, number, request = F.col("requested_at"), F.lit(LOGS.index(log)), F.col("request_id")
    return F.struct((number >= 0).alias("requested"), when.alias("when"), number.alias("log"), request.alias("request_id"))


def _before(*key: str):
    """All earlier rows of the key."""
    return Window.partitionBy(*key).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)


def _events(*frames: DataFrame) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


@dataclass
class Timeline:
    """Every request's status, and the three tables as the requests leave them."""

    statuses: DataFrame  # request_log, request_id, status
    tables: dict[str, DataFrame]


class _Requests:
    """The conformed logs and the stored rows they can touch, written once for all rounds."""

    def __init__(self, logs: dict[str, DataFrame], stored: dict[str, DataFrame]):
        known_people = stored["gathering_responsible"].select("gathering_responsible_id").distinct().withColumn("_person", F.lit(True))
        known_sites = stored["site"].select("site_id").distinct().withColumn("_site", F.lit(True))
        taxa = conform_taxon_requests(logs["taxon_requests"])
        self.taxa = materialize(
            taxa.withColumn("at", _moment("taxon_requests")).withColumn("ok", F.col("taxon_id").isNotNull() & taxon_names_fit())
        )
        self.gatherings = materialize(
            conform_gathering_requests(logs["gathering_requests"])
            .join(known_people, "gathering_responsible_id", "left")
            .join(known_sites, "site_id", "left")
            .select(
                _moment("gathering_requests").alias("at"),
                *GATHERING_KEY,
                F.col("valid").alias("ok"),
                (F.col("_person").isNotNull() & F.col("_site").isNotNull()).alias("has_parents"),
            )
        )
        cost_fits = F.coalesce(trimmed_length("specimen_cost") <= TEXT_LIMIT, F.lit(True))
        self.specimens = materialize(
            conform_specimen_requests(logs["specimen_requests"]).select(
                _moment("specimen_requests").alias("at"), *CATALOG["specimen"].columns, (F.col("valid") & cost_fits).alias("ok")
            )
        )
        removals = logs["removal_requests"].select(
            _moment("removal_requests").alias("at"), F.lower("target_table").alias("target"), "specimen_id", "taxon_id", *PLACE
        )
        keyed = (
            F.when(F.col("target") == "specimen", F.col("specimen_id").isNotNull())
            .when(F.col("target") == "taxon", F.col("taxon_id").isNotNull())
            .when(F.col("target") == "gathering", F.col("gathering_date").isNotNull() & F.col("site_id").isNotNull())
        )
        self.removals = materialize(removals.withColumn("ok", F.coalesce(keyed, F.lit(False))))

        # Stored rows matter only where a request names their key.
        gathering = stored["gathering"].select("gathering_id", *GATHERING_KEY).where(F.col("gathering_id").isNotNull()).distinct()
        named_places = self.removal("gathering").select(*PLACE).unionByName(self.gatherings.where("ok").select(*PLACE)).distinct()
        named_ids = self.specimens.where("ok").select("gathering_id").distinct()
        places = gathering.join(named_places, PLACE, "left_semi").unionByName(gathering.join(named_ids, "gathering_id", "left_semi"))
        self.stored_gatherings = materialize(places.distinct().withColumn("at", _moment()))
        named_taxa = self.removal("taxon").select("taxon_id").unionByName(self.taxa.select("taxon_id")).unionByName(self.specimens.select("taxon_id"))
        self.stored_taxa = materialize(stored["taxon"].select("taxon_id").join(named_taxa, "taxon_id", "left_semi").distinct().withColumn("at", _moment()))
        specimen = stored["specimen"].select("specimen_id", "taxon_id", "gathering_id").distinct()
        named_specimens = self.removal("specimen").select("specimen_id").unionByName(self.specimens.select("specimen_id")).distinct()
        self.stored_specimens = materialize(
            specimen.join(named_specimens, "specimen_id", "left_semi")
            .groupBy("specimen_id")
            .agg(F.collect_set(F.struct("taxon_id", "gathering_id")).alias("refers_to"))
            .withColumn("at", _moment())
        )
        # Specimens that refer to each taxon and gathering at the start.
        self.highest_gathering = high_water(stored["gathering"], "gathering_id")
        to_taxa = specimen.join(self.removal("taxon").select("taxon_id").distinct(), "taxon_id", "left_semi")
        in_reach = specimen.join(self.stored_gatherings, "gathering_id", "left_semi").unionByName(
            specimen.where(F.col("gathering_id") > self.highest_gathering)  # a new gathering can take an id that is missing now
        )
        self.first_references = materialize(
            _events(
                to_taxa.groupBy("taxon_id").agg(F.count("*").alias("change")),
                in_reach.groupBy("gathering_id").agg(F.count("*").alias("change")),
            ).withColumn("at", _moment())
        )

    def removal(self, target: str) -> DataFrame:
        return self.removals.where(F.col("ok") & (F.col("target") == target))


def _taxon_round(requests: _Requests, references: DataFrame) -> DataFrame:
    """Taxon inserts and removals with their status, and specimen inserts (``seeks``) with ``exists``."""
    events = _events(
        requests.stored_taxa.select("taxon_id", "at", F.lit("stored").alias("event")),
        requests.taxa.where("ok").select("taxon_id", "at", F.lit("insert").alias("event")),
        requests.removal("taxon").select("taxon_id", "at", F.lit("remove").alias("event")),
        requests.specimens.where("ok").select("taxon_id", "at", F.lit("seeks").alias("event")),
        references.where("taxon_id IS NOT NULL").select("taxon_id", "at", "change", F.lit("refers").alias("event")),
    )
    earlier = _before("taxon_id")
    used = F.coalesce(F.sum("change").over(earlier), F.lit(0)) > 0
    leaves = F.when(F.col("event").isin("stored", "insert"), True).when((F.col("event") == "remove") & ~F.col("used"), False)
    return (
        events.withColumn("used", used)
        .withColumn("leaves", leaves)
        .withColumn("exists", F.coalesce(F.last("leaves", ignorenulls=True).over(earlier), F.lit(False)))
        .withColumn("status", _status())
    )


def _status() -> Column:
    """Status of an insert (has parents) or a removal from what it finds."""
    return F.when(F.col("event") == "insert", F.when(F.col("exists"), "duplicate").otherwise("inserted")).when(
        F.col("event") == "remove", F.when(~F.col("exists"), "none").when(F.col("used"), "refused").otherwise("deleted")
    )


def _gathering_round(requests: _Requests, references: DataFrame, issued: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Gathering inserts and removals with their status, and every gathering's id with its lifetime.

    ``issued`` holds the gatherings that the round before inserted.
    """
    stored = requests.stored_gatherings
    # A specimen counts where its gathering stands, from when that is there.
    ids = _events(stored, issued).select("gathering_id", *PLACE, F.col("at").alias("since"))
    placed = references.where("gathering_id IS NOT NULL").join(ids, "gathering_id").select(
        *PLACE, F.greatest("at", "since").alias("at"), "change", F.lit("refers").alias("event")
    )
    inserts = requests.gatherings.where("ok")
    events = _events(
        stored.select(*GATHERING_KEY, "at", F.lit("stored").alias("event"), F.lit(True).alias("has_parents")),
        inserts.select(*GATHERING_KEY, "at", F.lit("insert").alias("event"), "has_parents"),
        requests.removal("gathering").select(*PLACE, "at", F.lit("remove").alias("event")),
        placed,
    )
    here, same = _before(*PLACE), _before(*GATHERING_KEY)
    added = F.when(F.col("event").isin("stored", "insert") & F.col("has_parents"), F.col("at"))
    removes = F.col("event") == "remove"

    def present(last: str) -> Column:
        return F.col(last).isNotNull() & (F.col("cleared").isNull() | (F.col(last) > F.col("cleared")))

    seen = (
        events.withColumn("used", F.coalesce(F.sum("change").over(here), F.lit(0)) > 0)
        .withColumn("cleared", F.max(F.when(removes & ~F.col("used"), F.col("at"))).over(here))
        .withColumn("any_added", F.max(added).over(here))
        .where("event <> 'refers'")
        .withColumn("same_added", F.max(added).over(same))
        .withColumn("exists", F.when(removes, present("any_added")).otherwise(present("same_added")))
        .withColumn("status", F.when((F.col("event") == "insert") & ~F.col("exists") & ~F.col("has_parents"), "rejected").otherwise(_status()))
    )
    seen = materialize(seen.select(*GATHERING_KEY, "at", "event", "status"))
    new = seen.where("status = 'inserted'").select(*GATHERING_KEY, "at")
    # Partitions by range keep the new ids in order of insertion.
    new = assign_keys(new.repartitionByRange("at"), ["at"], "gathering_id", requests.highest_gathering)
    lifetimes = _events(stored, new).select("gathering_id", *GATHERING_KEY, "at")
    gone = seen.where("status = 'deleted'").select(*PLACE, "at", F.col("at").alias("removed"))
    later = Window.partitionBy(*PLACE).orderBy("at").rowsBetween(1, Window.unboundedFollowing)
    lifetimes = _events(lifetimes, gone).withColumn("until", F.first("removed", ignorenulls=True).over(later))
    return seen, materialize(lifetimes.where("gathering_id IS NOT NULL").drop("removed"))


def _specimen_round(requests: _Requests, taxa: DataFrame, gatherings: DataFrame) -> DataFrame:
    """Specimen inserts and removals with their status, and what the specimen refers to from or until then."""
    found_taxon = taxa.where("event = 'seeks'").select("at", F.col("exists").alias("has_taxon"))
    ids = gatherings.select("gathering_id", F.col("at").alias("since"), "until")
    inserts = requests.specimens.where("ok")
    there = (F.col("since") < F.col("at")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    found_gathering = inserts.join(ids, "gathering_id").where(there).select("at").distinct().withColumn("has_gathering", F.lit(True))
    checked = inserts.join(found_taxon, "at", "left").join(found_gathering, "at", "left")
    events = _events(
        requests.stored_specimens.select("specimen_id", "at", "refers_to", F.lit("stored").alias("event"), F.lit(True).alias("has_parents")),
        checked.select(
            "specimen_id",
            "at",
            F.array(F.struct("taxon_id", "gathering_id")).alias("refers_to"),
            F.lit("insert").alias("event"),
            F.coalesce(F.col("has_taxon") & F.col("has_gathering"), F.lit(False)).alias("has_parents"),
        ),
        requests.removal("specimen").select("specimen_id", "at", F.lit("remove").alias("event")),
    )
    earlier = _before("specimen_id")
    leaves = F.when(F.col("has_parents"), True).when(F.col("event") == "remove", False)
    rejected = (F.col("event") == "insert") & ~F.col("exists") & ~F.col("has_parents")
    begins = F.when((F.col("event") == "stored") | (F.col("status") == "inserted"), F.col("refers_to"))
    return (
        events.withColumn("used", F.lit(False))  # nothing refers to specimens
        .withColumn("leaves", leaves)
        .withColumn("exists", F.coalesce(F.last("leaves", ignorenulls=True).over(earlier), F.lit(False)))
        .withColumn("status", F.when(rejected, "rejected").otherwise(_status()))
        .withColumn("current", F.last(begins, ignorenulls=True).over(earlier))
        .where("event <> 'stored'")
        .select("specimen_id", "at", "status", F.when(F.col("status") == "deleted", F.col("current")).otherwise(F.col("refers_to")).alias("refers_to"))
    )


def _survivors(stored: DataFrame, added: DataFrame, removed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Stored and added rows (with ``at``) that no later removal took away."""
    last = removed.groupBy(*key).agg(F.max("at").alias("removed"))
    rows = stored.withColumn("at", _moment()).unionByName(added)
    return rows.join(last, list(key), "left").where("removed IS NULL OR at > removed").select(*stored.columns)


def apply_request_timeline(logs: dict[str, DataFrame], stored: dict[str, DataFrame]) -> Timeline:
    """Apply all four request logs in order of time, log and request id."""
    requests = _Requests(logs, stored)
    references = requests.first_references
    issued = requests.stored_gatherings.limit(0)
    before = None
    while True:
        taxa = materialize(_taxon_round(requests, references).where("event IN ('insert', 'remove', 'seeks')").select("taxon_id", "at", "event", "exists", "status"))
        gatherings, lifetimes = _gathering_round(requests, references, issued)
        specimens = materialize(_specimen_round(requests, taxa, lifetimes))
        issued = lifetimes.where("at.requested").select(*requests.stored_gatherings.columns)
        settled = _events(
            taxa.where("status IS NOT NULL").select("at", "status"),
            gatherings.where("status IS NOT NULL").select("at", "status"),
            specimens.select("at", "status"),
        )
        state = settled.agg(F.count("*"), F.sum(F.xxhash64("at", "status").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        changes = specimens.where("status IN ('inserted', 'deleted')").select(
            "at", F.when(F.col("status") == "inserted", 1).otherwise(-1).cast("long").alias("change"), F.explode("refers_to").alias("to")
        )
        references = _events(
            requests.first_references,
            changes.select("at", "change", "to.taxon_id"),
            changes.select("at", "change", "to.gathering_id"),
        )

    malformed = _events(
        *[frame.where("NOT ok").select("at", F.lit("rejected").alias("status")) for frame in (requests.taxa, requests.gatherings, requests.specimens)],
        requests.removals.where("NOT ok").select("at", F.lit("invalid").alias("status")),
    )
    names = F.array(*[F.lit(name) for name in LOGS])
    statuses = _events(settled, malformed).select(names[F.col("at.log")].alias("request_log"), "at.request_id", "status")

    def inserted(frame: DataFrame, rows: DataFrame, table: str) -> DataFrame:
        return rows.join(frame.where("status = 'inserted'").select("at"), "at", "left_semi").select(*CATALOG[table].columns, "at")

    tables = {
        "taxon": _survivors(stored["taxon"], inserted(taxa, requests.taxa, "taxon"), taxa.where("status = 'deleted'"), ["taxon_id"]),
        "gathering": _survivors(
            stored["gathering"], issued.select(*CATALOG["gathering"].columns, "at"), gatherings.where("status = 'deleted'"), PLACE
        ),
        "specimen": _survivors(
            stored["specimen"], inserted(specimens, requests.specimens, "specimen"), specimens.where("status = 'deleted'"), ["specimen_id"]
        ),
    }
    return Timeline(statuses, tables)
