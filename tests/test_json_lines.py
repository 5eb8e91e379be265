"""JSON transaction lines: each check, in order, on made-up lines."""

from __future__ import annotations

import pytest

from sessionflow.sources.json_lines import parse_line, parse_lines

# All lines below are made up for the test, including the deliberately broken ones.
GOOD = '{"TransactionKey":{"session_id":"s","userId":"007","gameId":"g"},"amount":1.5,"ts":"2025-03-04T10:11:12.345Z"}'


@pytest.mark.parametrize("line,reason", [
    ("", "blank"),
    ("   \t ", "blank"),
    ("[1,2]", "malformed"),
    ("not json", "malformed"),
    (GOOD + " {}", "malformed"),
    ('{"amount":1,"ts":"2025-03-04T10:11:12Z"}', "missing_field"),
    ('{"TransactionKey":"x","amount":1,"ts":"2025-03-04T10:11:12Z"}', "missing_field"),
    (GOOD.replace('"userId":"007"', '"userId":null'), "missing_field"),
    (GOOD.replace('"amount":1.5,', ''), "missing_field"),
    (GOOD.replace('1.5', '"1.5"'), "bad_amount"),
    (GOOD.replace('1.5', 'NaN'), "bad_amount"),
    (GOOD.replace('1.5', '-Infinity'), "bad_amount"),
    (GOOD.replace('1.5', 'true'), "bad_amount"),
    (GOOD.replace('.345Z', '.345'), "bad_time"),
    (GOOD.replace('2025-03-04', '2025-02-30'), "bad_time"),
    (GOOD.replace('.345Z', '.3456789Z'), "bad_time"),
    (GOOD.replace('T10', ' 10'), "bad_time"),
    (GOOD, None),
    ("  " + GOOD + "  ", None),
    (GOOD.replace('"s"', '"\\u00fc-x"'), None),
    (GOOD.replace('"s"', '"\\ud800"'), "malformed"),
])
def test_checks(line, reason):
    assert parse_line(line)[0] == reason


def test_good_line_is_typed():
    reason, sid, user, game, amount, micros = parse_line(GOOD.replace('"s"', '"\\u00fcbung "'))
    assert (reason, sid, user, game, amount) == (None, "übung ", "007", "g", 1.5)
    assert micros == 1741083072345000


def test_lines_as_rows(spark):
    lines = spark.createDataFrame([("f", 1, GOOD), ("f", 2, ""), ("f", 3, None)],
                                  "file_name string, line_no long, value string")
    out = {r.line_no: r for r in parse_lines(lines).collect()}
    assert out[1].reject_reason is None and out[1].ts.isoformat().startswith("2025-03-04T10:11:12.345")
    assert out[2].reject_reason == "blank" and out[3].reject_reason == "blank"


def test_text_files_stream_as_numbered_lines(spark, tmp_path):
    from sessionflow.streaming.ingest import json_files_as_lines

    src = tmp_path / "landing"
    src.mkdir()
    (src / "a.jsonl").write_text(GOOD + "\n\n" + "not json\n")
    (src / "b.jsonl").write_text(GOOD.replace('"s"', '"t"') + "\n")
    lines = json_files_as_lines(spark, str(src))
    query = lines.writeStream.format("memory").queryName("landed_lines").trigger(availableNow=True).start()
    query.awaitTermination()
    rows = sorted((r.file_name.rsplit("/", 1)[-1], r.line_no, r.value) for r in spark.table("landed_lines").collect())
    assert rows == [("a.jsonl", 1, GOOD), ("a.jsonl", 2, ""), ("a.jsonl", 3, "not json"),
                    ("b.jsonl", 1, GOOD.replace('"s"', '"t"'))]
