"""Schema rules counted by plain Python, and against the older audit where both have a rule."""

from __future__ import annotations

import math

import pytest

from conftest import sf_dir
from yardsight.operators import schema_rules as rules
from yardsight.plans import reports
from yardsight.sources.tables import SCHEMAS, YardTables


def norm(v):
    return v.strip(" ").upper() if isinstance(v, str) else v


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_counts_equal_plain_ones(spark, folder):
    t = YardTables(spark, sf_dir(folder))
    data = {name: t.table(name).collect() for name in rules.TABLES}
    found = {tuple(r)[:3]: r.violations for r in rules.schema_audit(t).collect()}
    assert len(found) == rules.schema_audit(t).count() == 64
    ids = {ending: {norm(r[ending]) for r in data[table]} for ending, table in rules.LISTED_IN.items()}
    for (table, column, rule), count in found.items():
        if column == "item_ids":
            want = sum(any(i is not None and i not in ids["item_id"] for i in r.item_ids or []) for r in data[table])
            assert count == want
            continue
        values = [norm(r[column]) for r in data[table] if r[column] is not None]
        if rule == "unique":
            want = len(values) - len(set(values))
        elif rule == "reference":
            known = next((ids[e] for e in ids if column.endswith(e)), {norm(r.machine_code) for r in data["machines"]})
            want = sum(v not in known for v in values)
        elif rule == "allowed":
            want = sum(v not in {norm(x) for x in rules.ALLOWED[table, column]} for v in values)
        elif rule == "positive":
            want = sum(v <= 0 for v in values)
        elif rule == "range":
            low, high = rules.RANGE[column]
            want = sum(math.isnan(v) or not low <= v <= high for v in values)
        elif rule == "different":
            want = sum(r.from_site_id == r.to_site_id for r in data[table])
        else:
            trucks = [r.truck_id for r in data[table] if norm(r.status) == "INTRANSIT"]
            want = len(trucks) - len(set(trucks))
        assert count == want, (table, column, rule)
    old = {r.rule: r.violations for r in reports.constraint_audit(spark, sf_dir(folder)).collect()}
    assert found["scan_events", "event_id", "unique"] == old["scan_events_event_id_repeated"]
    assert found["gps_pings", "heading_deg", "range"] == old["gps_heading_out_of_range"]


def test_rows_name_the_rules_they_break(spark):
    t = YardTables(spark, sf_dir("odd"))
    bad = rules.rows_with_bad_values(t, "gps_pings").collect()
    counts = {tuple(r)[:3]: r.violations for r in rules.schema_audit(t).collect()}
    for column in rules.RANGE:
        assert sum(f"{column} range" in r.broken_rules for r in bad) == counts["gps_pings", column, "range"]


def test_every_rule_names_a_column():
    for table, column in [*rules.ALLOWED, *((t, c) for t, cs in (*rules.UNIQUE.items(), *rules.POSITIVE.items()) for c in cs)]:
        assert column in SCHEMAS[table].fieldNames()
