"""The joint replay of scanner and truck commands against one that goes command by command."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import event, events, frame, locations, operators_frame, products, stations_frame, ts, units
from conftest import sf_dir
from yardsight.operators import yard_replay
from yardsight.operators.scanlog import unit_state
from yardsight.plans.reports import yard_command_replay
from yardsight.sources.tables import YardTables

# Made-up history: BX10 and BX12 in the yard at site 1, BX11 checked out.
HISTORY = [
    event(1, 10, "Receive", None, 1, "2025-03-01 10:00:00"),
    event(2, 11, "Receive", None, 1, "2025-03-01 11:00:00"),
    event(3, 11, "CheckOut", 1, None, "2025-03-02 11:00:00"),
    event(4, 12, "Receive", None, 2, "2025-03-01 12:00:00"),
]


def start(seq, request, tags, at, truck="T1", badge="1001", frm="S1", to="S2"):
    return dict(command_seq=seq, client_request_id=request, action="Start", truck_code=truck,
                operator_badge=badge, from_site_code=frm, to_site_code=to, raw_tags=tags,
                received_at_utc=ts(at))


def complete(seq, request, location, at, badge="1001"):
    return dict(command_seq=seq, client_request_id=request, action="Complete", operator_badge=badge,
                location_code=location, received_at_utc=ts(at))


def replay(spark, commands):
    trucks = frame(spark, "trucks", [
        dict(truck_id=1, truck_code="T1", description="a", max_payload_lbs=Decimal(1400), is_active=True),
        dict(truck_id=2, truck_code="T2", description="b", max_payload_lbs=Decimal(46000), is_active=True),
        dict(truck_id=3, truck_code="T3", description="c", max_payload_lbs=Decimal(46000), is_active=False)])
    done = yard_replay.replay_yard_commands(
        None, frame(spark, "delivery_commands", commands), events(spark, HISTORY), units(spark),
        frame(spark, "deliveries", []), trucks, products(spark), locations(spark),
        operators_frame(spark), stations_frame(spark))
    return ({r.command_seq: r.reason for r in done.truck_answers.collect()},
            {r.tag_id: (r.status, r.location_id) for r in done.units.collect()})


def test_start_lists_every_unit_problem(spark):
    answers, state = replay(spark, [start(1, "r1", ["BX10", "BX11", "NOPE"], "2025-03-05 08:00:00")])
    assert answers == {1: "BX11 status=CheckedOut; NOPE unregistered"}
    assert state["BX10"] == ("InYard", 1) and "NOPE" not in state


def test_a_unit_leaves_on_one_truck_only(spark):
    answers, state = replay(spark, [
        start(1, "r1", ["BX10"], "2025-03-05 08:00:00"),
        start(2, "r2", ["bx10 "], "2025-03-05 09:00:00", truck="T2"),
        start(3, "r3", ["BX12"], "2025-03-05 09:30:00"),
        complete(4, "R1", "s2-bay", "2025-03-06 08:00:00"),
        complete(5, "r1", "S2-BAY", "2025-03-06 09:00:00"),
        start(6, "r6", ["BX10"], "2025-03-07 09:00:00", frm="S2", to="S1"),
        complete(7, "r2", "S2-BAY", "2025-03-07 10:00:00")])
    assert answers == {1: None, 2: "BX10 status=InTransit", 3: "truck-busy", 4: None, 5: "duplicate",
                       6: None, 7: "unknown-delivery"}
    assert state == {"BX10": ("InTransit", None), "BX11": ("CheckedOut", None), "BX12": ("InYard", 2)}


def test_a_rejected_start_is_checked_again(spark):
    answers, state = replay(spark, [
        start(1, "r1", ["BX10", "BX12"], "2025-03-05 08:00:00"),
        start(2, "r1", [" bx10", "BX10\r\n", "", None], "2025-03-05 08:05:00"),
        start(3, "r1", ["BX10"], "2025-03-05 08:06:00"),
        complete(4, "r1", "S1-RACK", "2025-03-05 09:00:00"),
        complete(5, "r1", "S2-BAY", "2025-03-05 09:05:00")])
    assert answers == {1: "overloaded", 2: None, 3: "duplicate", 4: "other-site", 5: None}
    assert state["BX10"] == ("InYard", 3) and state["BX12"] == ("InYard", 2)


def test_checks_without_unit_state(spark):
    answers, _ = replay(spark, [
        start(1, "a", ["BX10"], "2025-03-05 08:00:00", truck="T3"),
        start(2, "b", ["BX10"], "2025-03-05 08:00:00", badge="1002"),
        start(3, "c", ["BX10"], "2025-03-05 08:00:00", to="XX"),
        start(4, "d", ["BX10"], "2025-03-05 08:00:00", to="s1 "),
        start(5, "e", [" "], "2025-03-05 08:00:00"),
        start(6, "f", None, "2025-03-05 08:00:00")])
    assert [answers[n] for n in range(1, 7)] == ["unknown-truck", "inactive-driver", "unknown-site",
                                                 "same-site", "no-units", "no-units"]


def one_by_one(t: YardTables):
    """Unit states and accepted truck commands of a plain loop over all commands."""
    places = {r.location_id: r.site_id for r in t.locations.collect()}
    weights = {r.tag_id: r.weight_lbs for r in t.tagged_units.collect()}
    tags = {r.item_id: r.tag_id for r in t.tagged_units.collect()}
    state = {r.tag_id: [r.status, r.location_id, r.last_moved_at_utc, 0]
             for r in unit_state(t.tagged_units, t.scan_events).collect()}
    trips = {r.client_request_id.upper(): [r.truck_id, r.to_site_id, r.status, {tags.get(i) for i in r.item_ids}]
             for r in t.deliveries.collect()}
    feed = [(r.received_at_utc, 1, r.command_seq, r) for r in yard_replay.truck_commands(
        t.delivery_commands, t.trucks, t.operators, t.locations).collect()]
    scans = yard_replay.scan_steps(t.scan_commands, t.products, t.locations, t.operators, t.stations)
    feed += [(r.received_at_utc, 0, r.command_seq, r) for r in scans.withColumn(
        "at_utc", F.timestamp_micros("at_us")).collect()]
    accepted = set()

    def move(tag, status, location, at):
        known = state.setdefault(tag, [None, None, None, 0])
        last = at if known[2] is None else max(at, known[2])
        state[tag] = [status, location, last, known[3] + 1]

    for _, is_truck, seq, r in sorted(feed, key=lambda f: f[:3]):
        if not is_truck:
            status, location = state.get(r.tag, [None, None])[:2]
            if r.action == "Receive":
                if r.tag not in state:
                    weights[r.tag] = r.lbs100 / 100
                    move(r.tag, "InYard", r.location_id, r.at_utc)
            elif r.action == "CheckIn" and status == "CheckedOut":
                move(r.tag, "InYard", r.location_id, r.at_utc)
            elif r.action == "CheckOut" and status == "InYard":
                move(r.tag, "CheckedOut", None, r.at_utc)
            elif r.action == "Move" and status == "InYard" and location != r.location_id \
                    and places.get(location, r.site_id) == r.site_id:
                move(r.tag, "InYard", r.location_id, r.at_utc)
        elif r.action == "Start":
            ok = (r.fault is None and r.request not in trips
                  and all(state.get(g, [None])[0] == "InYard"
                          and places.get(state[g][1], r.from_site_id) == r.from_site_id for g in r.tags)
                  and not any(p[0] == r.truck_id and p[2] == "InTransit" for p in trips.values())
                  and sum(float(weights[g]) for g in r.tags) <= r.max_payload_lbs)
            if ok:
                accepted.add(seq)
                trips[r.request] = [r.truck_id, r.to_site_id, "InTransit", set(r.tags)]
                for g in r.tags:
                    move(g, "InTransit", None, r.at_utc)
        elif r.fault is None and r.request in trips and trips[r.request][2] == "InTransit" \
                and trips[r.request][1] == r.location_site_id:
            accepted.add(seq)
            trips[r.request][2] = "Delivered"
            for g in trips[r.request][3]:
                if g in state and state[g][0] == "InTransit":
                    move(g, "InYard", r.location_id, r.at_utc)
    return {tag: tuple(s) for tag, s in state.items()}, accepted


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_a_replay_one_by_one(spark, folder):
    t = YardTables(spark, sf_dir(folder))
    want, accepted = one_by_one(t)
    got = {r.tag_id: tuple(r)[1:] for r in yard_command_replay(spark, sf_dir(folder)).collect()}
    assert got == want
    assert accepted
