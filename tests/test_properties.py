"""Property tests: decoding inverts encoding, stay types partition the bookings."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripgrid.operators import bookings as bops
from tripgrid.operators import reports
from tripgrid.schemas import BOOKINGS, STAY_TYPES

# Line breaks are excluded because one message holds one line; NUL because Spark's
# CSV parser uses it as its "no character" marker and drops it from text.
TEXT = st.text(
    alphabet=st.characters(codec="utf-8", exclude_characters="\r\n\x00", exclude_categories=["Cs"]),
    min_size=1,
    max_size=12,
)
HOTEL = st.tuples(
    st.integers(-(2**62), 2**62),
    st.one_of(st.none(), TEXT),
    st.one_of(st.none(), TEXT),
    st.one_of(st.none(), TEXT),
    st.one_of(st.none(), TEXT.map(lambda s: s + ", " + s)),
    st.one_of(st.none(), st.floats(-90, 90)),
    st.one_of(st.none(), st.floats(-180, 180)),
)


DAY = st.dates(dt.date(2015, 1, 1), dt.date(2018, 12, 31))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), DAY, st.integers(-5, 40)), min_size=1, max_size=40))
def test_stay_types_partition_typed_bookings(spark, stays):
    rows = []
    for i, (site, ci, nights) in enumerate(stays):
        row = dict.fromkeys(BOOKINGS.fieldNames())
        row.update(id=i, site_name=site, srch_ci=ci.isoformat(), srch_co=(ci + dt.timedelta(nights)).isoformat())
        rows.append(tuple(row[c] for c in BOOKINGS.fieldNames()))
    df = spark.createDataFrame(rows, BOOKINGS)
    profile = reports.stay_profile(df, by=("site_name",)).collect()
    counted = sum(r[t] for r in profile for t in STAY_TYPES)
    untyped = sum(1 for _, _, n in stays if n in (29, 30))
    assert counted + untyped == len(stays)
    classified = bops.classify_stays(df).collect()
    assert len(classified) == len(stays)


FEED_LINE = st.tuples(
    st.sampled_from(["a", "b", "c", "d"]),
    st.one_of(st.none(), st.sampled_from(["x", "y", " y", "Y"])),
    st.integers(1, 3),
    st.integers(1, 6),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(FEED_LINE, min_size=1, max_size=25))
def test_upsert_is_idempotent_and_newest_line_wins(spark, lines):
    import tempfile
    import uuid

    from pyspark.sql import types as T

    from tripgrid.tables.keyed import KeyedTable, create_namespace

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType())])
    create_namespace(spark, "props")
    table = KeyedTable.create(spark, f"props.t_{uuid.uuid4().hex[:8]}", schema, ["k"], tempfile.mkdtemp())
    feed = spark.createDataFrame(lines, "k string, v string, load_id int, line_no int")
    table.upsert(feed, ["load_id", "line_no"])
    first = sorted(map(tuple, table.read().collect()), key=repr)
    table.upsert(feed, ["load_id", "line_no"])
    assert sorted(map(tuple, table.read().collect()), key=repr) == first
    best = {}
    for k, v, load, line in lines:
        rank = (load, line, v is not None, v or "")
        if k not in best or rank > best[k][0]:
            best[k] = (rank, v)
    assert first == sorted(((k, v) for k, (_, v) in best.items()), key=repr)
