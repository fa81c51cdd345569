"""Message decoding, validation, event time and round trips."""

from __future__ import annotations

import datetime
import json

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from searchlens.operators import counts, messages
from searchlens.sources.tables import read_messages

UTC = datetime.timezone.utc

# Made-up messages covering the accepted shapes and the malformed ones.
FIXTURE = [
    b'{"search":"telefon","region":"\xc4\xb0stanbul","current_ts":"2021-03-04 05:06:07.89","timestamp":"2024-01-15 14:30:00"}',
    b'{"search":"telefon","region":"\xc4\xb0stanbul","current_ts":"2024-01-15 14:30:00","timestamp":"1705326600000"}',
    b'{"search":"Telefon","region":"Ankara"}',
    b'{"search":" telefon ","region":"Ankara"}',
    b'{"search":"","region":"Ankara"}',
    b'{"search":"\xc3\xa7anta"}',
    b'{"search":null,"region":"Ordu"}',
    b'{"region":"Ordu"}',
    b'{"search":42,"region":"\xc4\xb0zmir","extra":1}',
    b'{"Search":"saat","region":"Bursa"}',
    b"not json",
    b'[{"search":"saat","region":"Bursa"}]',
    b'{"search":"saat","region":',
    None,
    b"",
    b"42",
    b"null",
    b'{"search":"k\xfd\xc5\x9f"}',
    b'{"search":"a"} trailing',
    b'{"search":"a"}{"search":"b"}',
    b'  {"search":"\\u00e7anta", "region":"Bursa"}  ',
]


@pytest.fixture()
def fixture_messages(spark):
    rows = [("search-events", 0, i, datetime.datetime(2024, 1, 15, 12, 0, i, tzinfo=UTC), v) for i, v in enumerate(FIXTURE)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, ingest_ts timestamp, value binary")


def test_decode_gives_one_row_per_message(fixture_messages):
    decoded = {r.offset: r for r in messages.decode_messages(fixture_messages).collect()}
    assert len(decoded) == len(FIXTURE)
    assert decoded[0].search == "telefon" and decoded[0].timestamp == "2024-01-15 14:30:00"
    assert decoded[8].search == "42"  # a number becomes its JSON text
    assert decoded[9].search is None and decoded[9].region == "Bursa"  # names are case-sensitive
    assert decoded[20].search == "çanta"  # escapes resolved, outer spaces allowed
    for offset in (10, 11, 12, 13, 14, 15, 16, 17, 18, 19):
        row = decoded[offset]
        assert (row.search, row.region, row.current_ts, row.timestamp) == (None, None, None, None), offset


def test_valid_searches_and_counts(fixture_messages):
    valid = messages.valid_events(fixture_messages)
    assert sorted(r.offset for r in valid.collect()) == [0, 1, 2, 3, 4, 5, 8, 20]
    terms = {r.search: r["count"] for r in counts.search_counts(messages.decode_messages(fixture_messages)).collect()}
    assert terms == {"telefon": 2, "Telefon": 1, " telefon ": 1, "": 1, "çanta": 2, "42": 1}
    regions = {r.region: r["count"] for r in counts.region_counts(messages.decode_messages(fixture_messages)).collect()}
    assert regions == {"Ankara": 3, "İstanbul": 2, "İzmir": 1, None: 1, "Bursa": 1}


def test_clean_terms_merge_padding_but_not_case(fixture_messages):
    cleaned = counts.clean_term_counts(messages.decode_messages(fixture_messages))
    assert {r.search: r["count"] for r in cleaned.collect()} == {"telefon": 3, "Telefon": 1, "çanta": 2, "42": 1}


def test_undecodable_reasons(fixture_messages):
    rows = {r.offset: r.reason for r in messages.undecodable_messages(fixture_messages).collect()}
    assert rows == {
        10: "not_json", 11: "not_json", 12: "not_json", 13: "null_value", 14: "not_json",
        15: "not_json", 16: "not_json", 17: "not_json", 18: "not_json", 19: "not_json",
    }


def test_event_time_forms(spark):
    # Made-up timestamp texts in every form the topic carries, and some it must reject.
    cases = {
        "2024-01-15 14:30:00": datetime.datetime(2024, 1, 15, 14, 30, tzinfo=UTC),
        "1705326600000": datetime.datetime(2024, 1, 15, 13, 50, tzinfo=UTC),
        "2024-01-15T14:30:00Z": datetime.datetime(2024, 1, 15, 14, 30, tzinfo=UTC),
        "2024-01-15T14:30:00.250Z": datetime.datetime(2024, 1, 15, 14, 30, 0, 250000, tzinfo=UTC),
        "2024-01-15T17:30:00+03:00": datetime.datetime(2024, 1, 15, 14, 30, tzinfo=UTC),
        "n/a": None,
        "2024-01-15": None,
        "170532660000": None,
        None: None,
    }
    frame = spark.createDataFrame([(k,) for k in cases], "timestamp string")
    got = {r.timestamp: r.event_ts for r in messages.with_event_time(frame).collect()}
    for text, want in cases.items():
        have = got[text]
        assert (have.astimezone(UTC) if have else None) == want, text


def test_event_time_does_not_depend_on_session_zone(spark):
    frame = spark.createDataFrame([("2024-01-15 14:30:00",)], "timestamp string")
    parsed = messages.with_event_time(frame).select(F.unix_seconds("event_ts").alias("s"))
    spark.conf.set("spark.sql.session.timeZone", "Europe/Istanbul")
    try:
        shifted = parsed.collect()[0].s
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == int(datetime.datetime(2024, 1, 15, 14, 30, tzinfo=UTC).timestamp())


class _Written:
    """A decimal number as it was written."""

    def __init__(self, text):
        self.text = text


def _not_json(name):
    raise ValueError(name)


def _python_decode(value):
    """Brute-force decoder written with the standard library."""
    if value is None:
        return (None,) * 4
    try:
        obj = json.loads(value.decode("utf-8"), parse_constant=_not_json, parse_float=_Written)
    except (UnicodeDecodeError, ValueError):
        return (None,) * 4
    if not isinstance(obj, dict):
        return (None,) * 4

    def field(name):
        v = obj.get(name)
        if v is None or isinstance(v, str):
            return v
        return v.text if isinstance(v, _Written) else json.dumps(v)

    return tuple(field(n) for n in ("search", "region", "current_ts", "timestamp"))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_decode_matches_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    table = pq.read_table(f"{base}/search_messages.parquet", columns=["partition", "offset", "value"]).to_pylist()
    want = sorted(((r["partition"], r["offset"]) + _python_decode(r["value"]) for r in table), key=repr)
    decoded = messages.decode_messages(read_messages(spark, base))
    got = sorted((tuple(r) for r in decoded.collect()), key=repr)
    assert got == want


def test_roundtrip_is_lossless(spark, sf0001):
    raw = read_messages(spark, sf0001)
    first = messages.valid_searches(messages.decode_messages(raw))
    again = messages.events_roundtrip(raw)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_time_bucket_is_utc(spark):
    frame = spark.createDataFrame(
        [(datetime.datetime(2024, 1, 1, 23, 59, 59, tzinfo=UTC),), (datetime.datetime(2024, 1, 2, 0, 0, tzinfo=UTC),)],
        "ingest_ts timestamp",
    )
    rows = messages.with_time_bucket(frame, "ingest_ts").orderBy("ingest_ts").collect()
    assert [(r.date, r.hour) for r in rows] == [(datetime.date(2024, 1, 1), 23), (datetime.date(2024, 1, 2), 0)]


def test_processing_time_bucket_uses_the_clock(spark):
    frame = spark.createDataFrame([("a",)], "search string")
    row = messages.with_time_bucket(frame).collect()[0]
    now = datetime.datetime.now(UTC)
    assert row.date in (now.date(), (now - datetime.timedelta(hours=1)).date())
    assert 0 <= row.hour <= 23


def test_single_object_check_with_inner_braces(spark):
    # Made-up messages whose text holds '}' before its end.
    values = [
        b'{"search":"a}b","region":"x"}',
        b'{"search":"c","region":{"k":"v"}}',
        b'{"search":"d"}, {"search":"e"}',
        b'{"search":"f"} {"search":"g"}',
        b'{"search":"h","region":"y"}\n',
        b'{"search":"i"}],[{"search":"j"}',
        b'{"search":"k"}, "extra": 1',
        b'{"search":{"deep":[1,{"x":"}"}]}}',
    ]
    rows = [("t", 0, i, datetime.datetime(2024, 1, 15, tzinfo=UTC), v) for i, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "topic string, partition int, offset bigint, ingest_ts timestamp, value binary")
    decoded = {r.offset: (r.search, r.region) for r in messages.decode_messages(frame).collect()}
    assert decoded == {
        0: ("a}b", "x"),
        1: ("c", '{"k":"v"}'),
        2: (None, None),
        3: (None, None),
        4: ("h", "y"),
        5: (None, None),
        6: (None, None),
        7: ('{"deep":[1,{"x":"}"}]}', None),
    }


def test_lateness_by_day(spark):
    # Made-up messages: on time, two days late, ahead of arrival, no readable time, invalid.
    arrive = datetime.datetime(2024, 1, 15, 12, 0, 0, tzinfo=UTC)
    sent = [
        ("a", "2024-01-15 11:59:58"),
        ("b", "2024-01-13 12:00:00"),
        ("c", "2024-01-15T12:00:05Z"),
        ("d", "n/a"),
        (None, "2024-01-01 00:00:00"),
    ]
    values = [json.dumps({"search": s, "timestamp": t}).encode() for s, t in sent] + [b"junk"]
    rows = [("t", 0, i, arrive, v) for i, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "topic string, partition int, offset bigint, ingest_ts timestamp, value binary")
    row = counts.lateness_by_day(messages.decode_messages(frame, keep=("ingest_ts",))).collect()
    assert len(row) == 1
    got = row[0].asDict()
    assert got == {
        "date": datetime.date(2024, 1, 15),
        "valid_events": 4,
        "late_events": 1,
        "ahead_events": 1,
        "untimed_events": 1,
        "late_share_pct": 25.0,
        "max_delay_seconds": 2 * 86400,
    }


JSON_HEAVY = st.text(
    alphabet=st.one_of(st.sampled_from('{}[]",:\\ \t\nıİşğ'), st.characters(blacklist_categories=("Cs",))),
    max_size=12,
)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(*[st.one_of(st.none(), JSON_HEAVY) for _ in range(4)]), min_size=1, max_size=25))
def test_encoding_then_decoding_gives_the_fields_back(spark, rows):
    events = spark.createDataFrame(rows, "search string, region string, current_ts string, timestamp string")
    encoded = messages.encode_events(events.withColumn("offset", F.monotonically_increasing_id()))
    decoded = messages.decode_messages(
        encoded.select("offset", F.col("value").cast("binary").alias("value")), keep=("offset",)
    )
    got = sorted((tuple(r)[1:] for r in decoded.collect()), key=repr)
    assert got == sorted(rows, key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_narrow_decoding_keeps_validity(spark, request, folder):
    raw = read_messages(spark, request.getfixturevalue(folder))
    full = messages.decode_messages(raw).select("partition", "offset", "search", "timestamp")
    narrow = messages.decode_messages(raw, fields=("search", "timestamp"))
    assert full.exceptAll(narrow).count() == 0 and narrow.exceptAll(full).count() == 0


def test_narrow_decoding_on_fixture(fixture_messages):
    full = {r.offset: r.search for r in messages.decode_messages(fixture_messages).collect()}
    narrow = {r.offset: r.search for r in messages.decode_messages(fixture_messages, fields=("search",)).collect()}
    assert narrow == full


# Made-up message texts: objects with tricky string values, glued to stray
# brackets, commas and second values, so that most are not one JSON object.
FIELD_VALUES = st.sampled_from(['"a"', '"b}"', '"c]"', '"d\\"}"', "5", "null", "true", '"\\u00e7"', "1.10", "1e2", "NaN", "'a'"])
OBJECTS = st.lists(
    st.tuples(st.sampled_from(["search", "region", "extra", "Search"]), FIELD_VALUES), max_size=3
).map(lambda members: "{" + ",".join(f'"{k}":{v}' for k, v in members) + "}")
PIECES = st.one_of(OBJECTS, st.sampled_from(["]", "[", ",", " ", "}", "{", ":", '"s"', "5", "\n"]))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(PIECES, min_size=1, max_size=4).map("".join), min_size=1, max_size=30))
def test_decoding_glued_texts_matches_brute_force(spark, texts):
    rows = [("t", 0, i, datetime.datetime(2024, 1, 15, tzinfo=UTC), t.encode()) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "topic string, partition int, offset bigint, ingest_ts timestamp, value binary")
    got = [tuple(r)[2:] for r in messages.decode_messages(frame).orderBy("offset").collect()]
    assert got == [_python_decode(t.encode()) for t in texts]


def test_only_standard_json_decodes_and_numbers_keep_their_text(spark):
    # Made-up messages at the edges of the JSON standard.
    texts = [
        "{'search':'a'}",
        '{"search":NaN}',
        '{"search":1.10}',
        '{"search":1e2,"region":"1.10"}',
        '{"search":-0.50, "region":7}',
        '{"search":1.50,"search":1.500}',
    ]
    rows = [("t", 0, i, datetime.datetime(2024, 1, 15, tzinfo=UTC), t.encode()) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "topic string, partition int, offset bigint, ingest_ts timestamp, value binary")
    got = [(r.search, r.region) for r in messages.decode_messages(frame).orderBy("offset").collect()]
    assert got == [(None, None), (None, None), ("1.10", None), ("1e2", "1.10"), ("-0.50", "7"), ("1.500", None)]
    assert messages.undecodable_messages(frame).count() == 2


def test_event_time_shapes(spark):
    texts = ["1705326600000", "1705326600000\n", "2024-01-15T14:30:00+03", "2024-01-15T14:30Z", "2024-01-15 14:30:00", "n/a"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, timestamp string")
    timed = messages.with_event_time(frame).orderBy("i").select(F.unix_seconds("event_ts").alias("s")).collect()
    half_past_two = int(datetime.datetime(2024, 1, 15, 14, 30, tzinfo=UTC).timestamp())
    want = [1705326600, None, half_past_two - 3 * 3600, half_past_two, half_past_two, None]
    assert [r.s for r in timed] == want


@pytest.mark.parametrize(
    "message, search",
    [
        ('{"search":"1.5","x":{"search":1.50}}', "1.5"),
        ('{"search":1.10,"x":{"search":1.1}}', "1.10"),
        ('{"\\u0073earch":1.10}', "1.10"),
        ('{"search":1e400}', "1e400"),
        ('{"search":-0}', "-0"),
        ('{"search":-0.50e-3 , "a":"\\"1.0\\\\"}', "-0.50e-3"),
        ('{"a":[1.0,{"b":"}"}],"search":1E+2}', "1E+2"),
        ('{"search":1.10,"search":"2.0"}', "2.0"),
        ('{"search":"Infinity"}', "Infinity"),
        ('{"search":true}', "true"),
        ('{"search":01.0}', None),
        ('{"search":1.2.3}', None),
        ('{"a":"' + 'x\\"' * 20000 + '","search":2.50}', "2.50"),
    ],
)
def test_a_scalar_keeps_its_json_text(spark, message, search):
    frame = spark.createDataFrame([(0, 0, message.encode())], "partition int, offset long, value binary")
    assert messages.decode_messages(frame).first().search == search
