"""Replay of scanner and truck commands on one yard, each seeing what earlier ones changed.

A start loads a list of units onto a truck, all or none of them: they must be in the
yard of the origin site, the truck free and the load within its payload.  A complete
unloads the units still on the truck.  A rejected command leaves no trace, so it can be
put right and sent again under the same id.

Units depend on trucks and trucks on units, but every answer only on earlier commands.
So the replay guesses which truck commands are accepted, folds every unit by itself
under that guess, judges all truck commands by what units and trucks then show, and
repeats with the new answers until none changes.  Each pass settles at least the next
command in order, so answers that stay the same are those of a replay one by one.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import reduce
from itertools import count

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import request_badge, upper_trim
from ..session import fresh_store
from .commands import clean_commands, receive_command_validation, scan_reference_resolution
from .lookups import clean_tag_list
from .replay import TagState, apply_command
from .scanlog import item_state

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Arrival order of all commands; at the same time scanner commands come first.
ARRIVAL = ["received_at_utc", "is_truck", "command_seq"]

STEP_COLUMNS = ("tag string, is_command boolean, received_at_utc timestamp, is_truck boolean, "
                "command_seq bigint, action string, status string, location_id int, site_id int, "
                "location string, request string, lbs100 bigint, at_us bigint")
RESULT_SCHEMA = ("tag string, command_seq bigint, is_truck boolean, action string, changed boolean, "
                 "problem string, from_location_id int, to_location_id int, lbs100 bigint, "
                 "status string, location_id int, at_us bigint, accepted_commands bigint")
RESULT_COLUMNS = [field.split()[0] for field in RESULT_SCHEMA.split(", ")]


@dataclass
class YardReplay:
    """Tables of a replay: the answer to each truck command, what each command did to each
    unit, and every unit's state afterwards."""

    truck_answers: DataFrame
    unit_steps: DataFrame
    units: DataFrame


def truck_commands(delivery_commands: DataFrame, trucks: DataFrame, operators: DataFrame,
                   locations: DataFrame) -> DataFrame:
    """What each command names, and in ``fault`` the first check it fails in any yard state."""
    active_trucks = trucks.where("is_active").select(
        upper_trim(F.col("truck_code")).alias("truck"), "truck_id", "max_payload_lbs")
    badges = operators.where("is_active").select(
        upper_trim(F.col("badge_number")).alias("badge"), "operator_id")
    sites = locations.where("site_is_active").select(
        upper_trim(F.col("site_code")).alias("site"), "site_id").distinct()
    places = locations.where("is_active").select(
        upper_trim(F.col("location_code")).alias("location"), "location_id",
        F.col("site_id").alias("location_site_id"))
    listed = clean_tag_list(F.col("raw_tags"))
    c = (delivery_commands
         .select("command_seq", "action", upper_trim(F.col("client_request_id")).alias("request"),
                 upper_trim(F.col("truck_code")).alias("truck"),
                 request_badge(F.col("operator_badge")).alias("badge"),
                 upper_trim(F.col("from_site_code")).alias("from_site"),
                 upper_trim(F.col("to_site_code")).alias("to_site"),
                 upper_trim(F.col("location_code")).alias("location"),
                 listed["tags"].alias("tags"), listed["error"].alias("_too_many"),
                 F.coalesce("occurred_at_utc", "received_at_utc").alias("at_utc"), "received_at_utc")
         .join(active_trucks, "truck", "left").join(badges, "badge", "left")
         .join(sites.toDF("from_site", "from_site_id"), "from_site", "left")
         .join(sites.toDF("to_site", "to_site_id"), "to_site", "left")
         .join(places, "location", "left"))
    start = (F.when(F.col("truck_id").isNull(), "unknown-truck")
             .when(F.col("operator_id").isNull(), "inactive-driver")
             .when(F.col("from_site_id").isNull() | F.col("to_site_id").isNull(), "unknown-site")
             .when(F.col("from_site_id") == F.col("to_site_id"), "same-site")
             .when(F.coalesce(F.size("tags"), F.lit(0)) <= 0, "no-units")
             .when(F.col("_too_many").isNotNull(), "too-many-units"))
    complete = (F.when(F.col("operator_id").isNull(), "inactive-operator")
                .when(F.col("location_id").isNull(), "unknown-location"))
    return c.select(
        "command_seq", F.lit(True).alias("is_truck"), "action", "request", "truck_id",
        "max_payload_lbs", "from_site_id", "to_site_id", "location_id", "location_site_id", "location",
        "tags", "at_utc", "received_at_utc",
        F.when(F.col("action") == "Start", start).otherwise(complete).alias("fault"))


def earlier_trips(deliveries: DataFrame) -> DataFrame:
    return deliveries.select(
        "delivery_id", upper_trim(F.col("client_request_id")).alias("request"), "truck_id", "to_site_id",
        (F.col("status") == "Delivered").alias("delivered"), "item_ids")


def _steps(df: DataFrame, **values: Column) -> DataFrame:
    """Rows of the fold; columns without a value are null."""
    return df.select(*[values.get(name, F.lit(None)).cast(kind).alias(name)
                       for name, kind in (c.split() for c in STEP_COLUMNS.split(", "))])


def _hundredths(lbs: str) -> Column:
    return (F.col(lbs) * 100).cast("long")


def unit_states(tagged_units: DataFrame, scan_events: DataFrame, trips: DataFrame,
                locations: DataFrame) -> DataFrame:
    """Every unit as the history leaves it, with the request of the trip it is on."""
    aboard = (scan_events.where("event_type = 'LoadTruck'").groupBy("item_id")
              .agg(F.max_by("delivery_id", "event_id").alias("delivery_id"))
              .join(trips.select("delivery_id", "request"), "delivery_id", "left"))
    u = (tagged_units.select("item_id", "tag_id", "weight_lbs")
         .join(item_state(scan_events), "item_id", "left").join(aboard, "item_id", "left")
         .join(locations.select("location_id", "site_id", "location_code"), "location_id", "left"))
    return _steps(u, tag=F.col("tag_id"), is_command=F.lit(False), command_seq=F.lit(0),
                  status=F.col("status"), location_id=F.col("location_id"), site_id=F.col("site_id"),
                  location=F.col("location_code"),
                  request=F.when(F.col("status") == "InTransit", F.col("request")),
                  lbs100=_hundredths("weight_lbs"), at_us=F.unix_micros("last_moved_at_utc"))


def scan_steps(scan_commands: DataFrame, products: DataFrame, locations: DataFrame,
               operators: DataFrame, stations: DataFrame) -> DataFrame:
    """First-time scanner commands that pass all checks made without unit state."""
    receipts = receive_command_validation(scan_commands, products).select(
        "command_seq", "error", "weight_lbs")
    passed = (scan_reference_resolution(scan_commands, operators, stations, locations, products)
              .where(F.col("exception_type").isNull()).select("command_seq", "location_id"))
    c = (clean_commands(scan_commands).join(passed, "command_seq").join(receipts, "command_seq", "left")
         .where(F.col("error").isNull())
         .join(locations.select("location_id", "site_id"), "location_id", "left"))
    return _steps(c, tag=F.col("tag"), is_command=F.lit(True), received_at_utc=F.col("received_at_utc"),
                  is_truck=F.lit(False), command_seq=F.col("command_seq"), action=F.col("action"),
                  location_id=F.col("location_id"), site_id=F.col("site_id"), location=F.col("location"),
                  lbs100=_hundredths("weight_lbs"), at_us=F.unix_micros("scanned_at"))


def truck_steps(commands: DataFrame, trips: DataFrame, tagged_units: DataFrame) -> DataFrame:
    """Truck commands once for each unit that they may load or unload."""
    sound = commands.where(F.col("fault").isNull())
    starts = sound.where("action = 'Start'").withColumn("tag", F.explode("tags"))
    on_trip = (trips.select("request", F.explode("item_ids").alias("item_id"))
               .join(tagged_units.select("item_id", F.col("tag_id").alias("tag")), "item_id")
               .select("request", "tag").unionByName(starts.select("request", "tag")).distinct())
    completes = sound.where("action = 'Complete'").join(on_trip, "request")

    def steps(df: DataFrame, site: str) -> DataFrame:
        return _steps(df, tag=F.col("tag"), is_command=F.lit(True), is_truck=F.lit(True),
                      received_at_utc=F.col("received_at_utc"), command_seq=F.col("command_seq"),
                      action=F.col("action"), location_id=F.col("location_id"), site_id=F.col(site),
                      location=F.col("location"), request=F.col("request"), at_us=F.unix_micros("at_utc"))

    return steps(starts, "from_site_id").unionByName(steps(completes, "location_site_id"))


class _Unit(TagState):
    """A unit being folded: its state, the trip it is on, its weight and its commands so far."""

    def reset(self, tag):
        super().reset(tag)
        self.request, self.lbs100, self.at_us, self.accepted_commands = None, None, None, 0

    def moved(self, at_us) -> None:
        self.at_us = at_us if self.at_us is None else max(self.at_us, at_us)
        self.accepted_commands += 1

    def row(self, **values) -> tuple:
        state = {"tag": self.tag, "lbs100": self.lbs100, "status": self.status, "location_id": self.loc,
                 "at_us": self.at_us, "accepted_commands": self.accepted_commands}
        return tuple((state | values).get(c) for c in RESULT_COLUMNS)


def _known(v):
    return None if pd.isna(v) else v


def _start_problem(unit: _Unit, from_site: int) -> str | None:
    if not unit.exists:
        return "unregistered"
    if unit.status != "InYard":
        return f"status={unit.status}"
    if unit.site is not None and unit.site != from_site:
        return "other-site"
    return None


def _step(unit: _Unit, r) -> tuple:
    """Applies one command to the unit and tells what it did."""
    problem, left, reached, changed = None, None, None, False
    if r.action == "Start":
        problem = _start_problem(unit, r.site_id)
        changed = bool(r.accepted) and problem is None
        if changed:
            left = unit.loc
            unit.status, unit.loc, unit.site, unit.code, unit.request = "InTransit", None, None, None, r.request
    elif r.action == "Complete":
        changed = bool(r.accepted) and unit.status == "InTransit" and unit.request == r.request
        if changed:
            reached = int(r.location_id)
            unit.status, unit.loc, unit.site, unit.code = "InYard", reached, int(r.site_id), r.location
            unit.request = None
    else:
        _, _, problem, _, _, left, reached, _ = apply_command(unit, r)
        changed = problem is None
        if changed and r.action == "Receive":
            unit.lbs100 = _known(r.lbs100)
    if changed:
        unit.moved(int(r.at_us))
    return unit.row(command_seq=int(r.command_seq), is_truck=bool(r.is_truck), action=r.action,
                    changed=changed, problem=problem, from_location_id=left, to_location_id=reached)


def fold_units(batches):
    """One row for each command of a unit, then one with its final state (no command_seq).

    The batches of a partition are sorted by unit, its first state ahead of its commands.
    The unit's state is carried from batch to batch, so memory is bounded by a batch.
    """
    unit, begun = _Unit(), False

    def frame(rows):
        out = pd.DataFrame(rows, columns=RESULT_COLUMNS, dtype=object)
        for c in ("command_seq", "from_location_id", "to_location_id", "lbs100", "location_id", "at_us",
                  "accepted_commands"):
            out[c] = out[c].astype("Int64")
        return out

    for pdf in batches:
        rows = []
        for r in pdf.itertuples(index=False):
            if not begun or r.tag != unit.tag:
                if begun:
                    rows.append(unit.row())
                unit.reset(r.tag)
                begun = True
            if r.is_command:
                rows.append(_step(unit, r))
                continue
            unit.exists, unit.status, unit.code = True, _known(r.status), _known(r.location)
            unit.loc, unit.site, unit.request = _known(r.location_id), _known(r.site_id), _known(r.request)
            unit.lbs100, unit.at_us = _known(r.lbs100), _known(r.at_us)
        yield frame(rows)
    if begun:
        yield frame([unit.row()])


def _folded(steps: DataFrame, answers: DataFrame) -> DataFrame:
    accepted = answers.where("accepted").select("command_seq", "is_truck", "accepted")
    return (steps.join(accepted, ["command_seq", "is_truck"], "left")
            .withColumn("accepted", F.coalesce("accepted", F.lit(False)))
            .repartition("tag").sortWithinPartitions("tag", "is_command", *ARRIVAL)
            .mapInPandas(fold_units, RESULT_SCHEMA))


def truck_turns(commands: DataFrame, trips: DataFrame) -> DataFrame:
    """Commands under the truck they concern, with each truck's earlier trips.

    A complete names its trip only, so it goes to every truck that a start sent under this id.
    """
    starts = commands.where("action = 'Start'")
    of_trip = (starts.select("request", "truck_id").unionByName(trips.select("request", "truck_id"))
               .where(F.col("truck_id").isNotNull()).distinct())
    completes = commands.where("action = 'Complete'").drop("truck_id").join(of_trip, "request", "left")
    begun = trips.select("request", "truck_id", "to_site_id", "delivered")
    # Commands without a truck are spread by their number.
    return (starts.unionByName(completes).unionByName(begun, allowMissingColumns=True)
            .withColumn("turn", F.coalesce("truck_id", -F.col("command_seq"))))


def fold_trucks(batches):
    """The answer to each command, truck by truck in arrival order after the earlier trips."""
    turn, trips, on_road = None, {}, None
    for pdf in batches:
        rows = []
        for r in pdf.itertuples(index=False):
            if r.turn != turn:
                turn, trips, on_road = r.turn, {}, None
            if pd.isna(r.command_seq):
                trips[r.request] = {"to": r.to_site_id, "ended": bool(r.delivered)}
                on_road = on_road if r.delivered else r.request
                continue
            trip = trips.get(r.request)
            if r.action == "Start":
                reason = ("duplicate" if trip or r.elsewhere else _known(r.fault) or _known(r.unit_problems)
                          or ("truck-busy" if on_road else "overloaded" if r.overloaded else None))
                if reason is None:
                    trips[r.request], on_road = {"to": r.to_site_id, "ended": False}, r.request
            elif trip is None:
                reason = "unknown-delivery"
            else:
                reason = ("duplicate" if trip["ended"] else _known(r.fault)
                          or ("other-site" if r.location_site_id != trip["to"] else None))
                if reason is None:
                    trip["ended"], on_road = True, None if on_road == r.request else on_road
            rows.append((int(r.command_seq), _known(r.truck_id), reason))
        out = pd.DataFrame(rows, columns=["command_seq", "truck_id", "reason"], dtype=object)
        yield out.astype({"command_seq": "Int64", "truck_id": "Int64"})


def judged(turns: DataFrame, unit_steps: DataFrame, answers: DataFrame) -> DataFrame:
    """Each truck command's answer, given what the units show under the last answers."""
    problem = F.when(F.col("problem").isNotNull(), F.concat_ws(" ", "tag", "problem"))
    loads = (unit_steps.where("action = 'Start'").groupBy("command_seq")
             .agg(F.array_join(F.array_sort(F.collect_list(problem)), "; ").alias("unit_problems"),
                  F.sum("lbs100").alias("load_lbs100")))
    was = answers.select("command_seq", F.col("accepted").alias("was"))
    same_request = (Window.partitionBy("request").orderBy(*ARRIVAL)
                    .rowsBetween(Window.unboundedPreceding, -1))
    begun = F.when((F.col("action") == "Start") & F.col("was"), F.col("truck_id"))
    rows = (turns.join(was, "command_seq", "left").join(loads, "command_seq", "left")
            .withColumn("_on", F.last(begun, ignorenulls=True).over(same_request))
            .select("turn", *ARRIVAL, "action", "request", "truck_id", "to_site_id", "location_site_id",
                    "delivered", "fault", F.when(F.col("unit_problems") != "", F.col("unit_problems"))
                    .alias("unit_problems"),
                    F.coalesce(F.col("_on") != F.col("truck_id"), F.col("_on").isNotNull()).alias("elsewhere"),
                    F.coalesce(F.col("load_lbs100") > F.col("max_payload_lbs") * 100, F.lit(False))
                    .alias("overloaded")))
    told = (rows.repartition("turn").sortWithinPartitions("turn", *ARRIVAL)
            .mapInPandas(fold_trucks, "command_seq bigint, truck_id bigint, reason string"))
    # Of the trucks that a complete went to, the one that made the trip answers.
    unknown = F.coalesce(F.col("reason") == "unknown-delivery", F.lit(False))
    return (told.groupBy("command_seq").agg(F.min_by(F.struct("truck_id", "reason"), unknown).alias("a"))
            .join(was, "command_seq")
            .select("command_seq", F.lit(True).alias("is_truck"),
                    F.when(F.coalesce(F.col("a.reason") != "unknown-delivery", F.lit(True)), F.col("a.truck_id"))
                    .alias("truck_id"),
                    F.col("a.reason").isNull().alias("accepted"), F.col("a.reason").alias("reason"), "was"))


def replay_yard_commands(scan_commands: DataFrame | None, delivery_commands: DataFrame,
                         scan_events: DataFrame, tagged_units: DataFrame, deliveries: DataFrame,
                         trucks: DataFrame, products: DataFrame, locations: DataFrame,
                         operators: DataFrame, stations: DataFrame) -> YardReplay:
    """Applies truck commands, and scanner commands if given, to the state the history leaves.

    Steps, answers and results are tables under the shared checkpoint folder, so a pass
    reads what the pass before wrote.
    """
    spark = delivery_commands.sparkSession
    at = fresh_store(spark, "yard-replay")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{at}/{name}")
        return spark.read.parquet(f"{at}/{name}")

    trips = earlier_trips(deliveries)
    commands = stored(truck_commands(delivery_commands, trucks, operators, locations), "commands")
    named = commands.select("request").distinct()
    open_trips = (trips.join(named, "request", "left_semi")
                  .unionByName(trips.where(~F.col("delivered")).join(named, "request", "left_anti")))
    feeds = [truck_steps(commands, trips.join(named, "request", "left_semi"), tagged_units)]
    if scan_commands is not None:
        feeds.append(scan_steps(scan_commands, products, locations, operators, stations))
    states = stored(unit_states(tagged_units, scan_events, trips, locations), "states")
    steps = stored(reduce(DataFrame.unionByName, feeds), "steps")
    steps = steps.unionByName(states.join(steps.select("tag").distinct(), "tag", "left_semi"))
    # Only units that a truck command names can change an answer.
    loaded = stored(steps.join(steps.where("is_truck").select("tag").distinct(), "tag", "left_semi"), "loaded")

    turns = stored(truck_turns(commands, open_trips), "turns")
    answers = commands.select("command_seq", "is_truck", F.col("fault").isNull().alias("accepted"))
    for passes in count(1):
        answers = stored(judged(turns, _folded(loaded, answers), answers), f"answers-{passes}")
        if answers.where("accepted <> was").isEmpty():
            break
    results = stored(_folded(steps, answers), "results")
    final = results.where(F.col("command_seq").isNull()).select(
        "tag", F.lit(True).alias("_touched"), *[F.col(c).alias(f"_{c}") for c in
                                                ("status", "location_id", "at_us", "accepted_commands")])
    # A tag that no receipt registered has no state.
    u = states.join(final, "tag", "full_outer").where(F.col("command_seq").isNotNull() | F.col("_status").isNotNull())

    def latest(c: str) -> Column:
        return F.when(F.col("_touched"), F.col(f"_{c}")).otherwise(F.col(c))

    units = u.select(F.col("tag").alias("tag_id"), latest("status").alias("status"),
                     F.when(latest("status") == "InYard", latest("location_id")).alias("location_id"),
                     F.timestamp_micros(latest("at_us")).alias("last_moved_at_utc"),
                     F.coalesce("_accepted_commands", F.lit(0)).cast("long").alias("accepted_commands"))
    told = commands.select("command_seq", "action", "request", "at_utc", "received_at_utc").join(
        answers.select("command_seq", "truck_id", "accepted", "reason"), "command_seq")
    return YardReplay(told, results.where(F.col("command_seq").isNotNull()), units)


def replay_events(replay: YardReplay, scan_commands: DataFrame) -> DataFrame:
    """Scan-log entries of the replay: one for each unit that a command moved."""
    scans = clean_commands(scan_commands).select("command_seq", F.lit(False).alias("is_truck"),
                                                 F.col("scanned_at").alias("scanned_at_utc"), "received_at_utc")
    trucks = replay.truck_answers.select("command_seq", F.lit(True).alias("is_truck"),
                                         F.col("at_utc").alias("scanned_at_utc"), "received_at_utc")
    kind = (F.when(F.col("action") == "Start", "LoadTruck").when(F.col("action") == "Complete", "Deliver")
            .otherwise(F.col("action")))
    return (replay.unit_steps.where("changed").join(scans.unionByName(trucks), ["command_seq", "is_truck"])
            .select("command_seq", F.col("tag").alias("tag_id"), kind.alias("event_type"), "from_location_id",
                    "to_location_id", "scanned_at_utc", "received_at_utc"))


def replay_exceptions(replay: YardReplay, scan_commands: DataFrame, products: DataFrame,
                      locations: DataFrame, operators: DataFrame, stations: DataFrame) -> DataFrame:
    """Rejected scans with their type: failed references, and commands that the unit's state forbids."""
    refused = receive_command_validation(scan_commands, products).where(F.col("error").isNotNull())
    unresolved = (scan_reference_resolution(scan_commands, operators, stations, locations, products)
                  .where(F.col("exception_type").isNotNull()).join(refused, "command_seq", "left_anti")
                  .select("command_seq", "exception_type"))
    by_state = replay.unit_steps.where(~F.col("is_truck") & F.col("problem").isNotNull()).select(
        "command_seq", F.col("problem").alias("exception_type"))
    return unresolved.unionByName(by_state).join(
        clean_commands(scan_commands).select("command_seq", F.col("tag").alias("raw_tag"),
                                             F.col("action").alias("attempted_action"),
                                             F.col("received_at_utc").alias("occurred_at_utc")), "command_seq")
