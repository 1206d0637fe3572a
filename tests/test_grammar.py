"""Line grammar, reject reasons and timestamp parsing on hand-made lines."""

from pyspark.sql import functions as F

from hitlog.functions.grammar import parse_log_timestamp
from hitlog.operators.parse import classify_lines, parse_access_log, rejected_lines

T = "[22/Jan/2019:03:56:14 +0330]"
# Lines made up for the test, shaped like real access-log lines and broken ones.
LINES = [
    (1, f'192.0.2.1 - - {T} "GET /a?x=1 HTTP/1.1" 200 512 "-" "ua/1" "-"'),
    (2, f'2001:db8::1 id alice {T} "POST /b HTTP/2.0" 302 0 "http://example.com/" "ua 2"'),
    (3, f'192.0.2.1 - - {T} "GET  HTTP/1.1" 200 1 "" ""'),
    (4, f'192.0.2.1 - - {T} "GET /c HTTP/1.1" 304 - "-" "ua"'),
    (5, f'192.0.2.1 - - {T} "GET /d HTTP/1.1" 200 1 "-" "cut'),
    (6, '192.0.2.1 - - [junk] "GET /e HTTP/1.1" 200 1 "-" "ua"'),
    (7, f'- - {T} "GET /f HTTP/1.1" 200 1 "-" "ua"'),
    (8, f'192.0.2.1 - - {T} "GET /g h HTTP/1.1" 400 166 "-" "ua"'),
    (9, f'192.0.2.1 - - {T} "\\x16\\x03\\x01" 400 166 "-" "-"'),
    (10, f'192.0.2.1 - - {T} "GET /i HTTP/1.0" 200 1'),
    (11, f'192.0.2.1 - - {T} "get /j HTTP/1.1" 200 1 "-" "ua"'),
    (12, ""),
    (13, f'192.0.2.1 - - {T} "GET /k HTTP/1.1" 200 123456789012345678901 "-" "ua"'),
    (14, f'192.0.2.1 x - - {T} "GET /l HTTP/1.1" 200 1 "-" "ua"'),
    (15, f'192.0.2.9 - - {T} "GET /m HTTP/1.1" 200 1 "-" "agent \\"quoted\\" part"'),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "seq bigint, line string")


def test_parsed_fields(spark):
    got = {r["seq"]: r.asDict() for r in parse_access_log(_lines(spark)).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 15]
    assert got[1]["request"] == "/a?x=1" and got[1]["user_agent"] == "ua/1" and got[1]["size_in_bytes"] == 512
    assert got[2]["client"] == "2001:db8::1" and got[2]["userid"] == "alice" and got[2]["referer"] == "http://example.com/"
    assert got[3]["request"] == "" and got[3]["referer"] == "" and got[3]["user_agent"] == ""
    assert got[4]["size_in_bytes"] == 0
    assert got[5]["user_agent"] == "cut"
    assert got[6]["datetime"] == "junk"
    assert got[15]["user_agent"] == "agent \\"


def test_reject_reasons(spark):
    got = {r["seq"]: r["reason"] for r in rejected_lines(_lines(spark)).collect()}
    assert got == {
        7: "no_match",
        8: "no_match",
        9: "no_match",
        10: "no_match",
        11: "no_match",
        12: "no_match",
        13: "bad_size",
        14: "no_match",
    }


def test_every_line_parsed_or_rejected_once(spark):
    c = classify_lines(_lines(spark))
    assert c.count() == len(LINES)
    assert c.where(F.col("reason").isNull() != F.col("client").isNotNull()).count() == 0


def test_invalid_utf8_is_bad_encoding(spark):
    df = spark.createDataFrame([(1, bytearray(b"192.0.2.1 \xff\xfe"))], "seq bigint, raw binary")
    lines = df.select("seq", F.col("raw").cast("string").alias("line"))
    assert [r["reason"] for r in rejected_lines(lines).collect()] == ["bad_encoding"]


def test_timestamps(spark):
    texts = [
        ("22/Jan/2019:03:56:14 +0330", "2019-01-22 00:26:14"),
        ("1/Mar/2026:00:00:00 +0000", "2026-03-01 00:00:00"),
        ("02/Mar/2026:01:00:00 -0500", "2026-03-02 06:00:00"),
        ("31/Feb/2026:00:00:00 +0000", None),
        ("02/Mar/2026:25:00:00 +0000", None),
        ("02/Mar/2026:10:61:00 +0000", None),
        ("02/mar/2026:01:00:00 +0000", None),
        ("2026-03-02T00:00:00", None),
        ("junk", None),
        ("", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [
        r["ts"]
        for r in df.select(F.date_format(parse_log_timestamp(F.col("t")), "yyyy-MM-dd HH:mm:ss").alias("ts")).collect()
    ]
    assert got == [e for _, e in texts]
