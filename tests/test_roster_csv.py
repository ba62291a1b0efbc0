"""CSV line parsing against a brute-force parser."""

from __future__ import annotations

import pytest
from hypothesis import given, settings, strategies as st

from sealroll.sources.roster_csv import line_counts, parse_csv_lines

INT64 = (-(2**63), 2**63 - 1)
INT32 = (-(2**31), 2**31 - 1)


def brute_force_fields(text: str):
    """Split char by char: a field is quoted if its quotes close right before a comma or the end."""
    fields, i, n = [], 0, len(text)
    while True:
        start = i
        while start < n and text[start] == " ":
            start += 1
        value = None
        if start < n and text[start] == '"':
            k, buf = start + 1, []
            while k < n and (text[k] != '"' or text[k : k + 2] == '""'):
                buf.append(text[k])
                k += 2 if text[k] == '"' else 1
            end = k + 1
            while end < n and text[end] == " ":
                end += 1
            if k < n and (end == n or text[end] == ","):
                value, i = "".join(buf), end
        if value is None:
            end = text.find(",", i)
            end = n if end < 0 else end
            value, i = text[i:end], end
        fields.append(value.strip(" ") or None)
        if i == n:
            return fields
        i += 1


def _int(text, bounds):
    if text is None:
        return True, None
    body = text[1:] if text[:1] in "+-" else text
    if not body.isdigit() or not body.isascii():
        return False, None
    v = int(text)
    return (bounds[0] <= v <= bounds[1]), v


def brute_force_parse(line: str):
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return "blank"
    fields = brute_force_fields(text)
    if fields is None or len(fields) != 5:
        return ("rejected",)
    ok_id, eid = _int(fields[0], INT64)
    ok_sal, sal = _int(fields[3], INT32)
    if not ok_id or eid is None or not ok_sal:
        return ("rejected",)
    return ("ok", eid, fields[1], fields[2], sal, fields[4])


def _run(spark, lines):
    rows = [("f.csv", 1, "employee_id,first_name,last_name,salary,unit")]
    rows += [("f.csv", i + 2, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    parsed = {r.line_no: r for r in parse_csv_lines(df).collect()}
    return df, parsed


def _check(spark, lines):
    df, parsed = _run(spark, lines)
    for i, line in enumerate(lines):
        want = brute_force_parse(line)
        got = parsed.get(i + 2)
        if want == "blank":
            assert got is None, line
        elif want[0] == "rejected":
            assert got is not None and got.status == "rejected" and got.reason, line
            assert got.employee_id is None and got.salary is None
        else:
            assert got is not None and got.status == "ok" and got.reason is None, line
            assert (got.employee_id, got.first_name, got.last_name, got.salary, got.unit) == want[1:], line
    return df, parsed


def test_landed_dirt(spark):
    # Made-up lines with the kinds of dirt landed exports carry.
    lines = [
        "10001,Ann,Lee,50000,OPS-0001",
        ' 10002 , Bo , Kim , 60000 , OPS-0002 \r',
        '10003,"Cy","Dorto, Jr.",70000,OPS-0003',
        '10004,Di,Ng,"80,000",OPS-0004',
        "10005,Ed,Oz,n/a,OPS-0005",
        "10006,Fay,Po,,OPS-0006",
        "10007,Gus,Qi,-5,OPS-0007",
        "E10008,Hal,Ro,1,OPS-0008",
        "10009,Ivy,Su",
        "10010,Jo,Ta,1,OPS-0010,extra",
        "",
        "\r",
        '10011,"Kay ""K""",Um,1,OPS-0011',
        "99999999999999999999,Lu,Va,1,X",
        "10012,Mo,Wu,9999999999,X",
        ",No,Xi,1,X",
        '10013,"unterminated,Ya,1,X',
        '10014,Ol"d,Za,1,X',
        "+10015,Pa,Ab,+7,U",
    ]
    df, parsed = _check(spark, lines)
    counts = line_counts(df, parse_csv_lines(df)).first()
    assert counts.lines == 1 + counts.blank + counts.ok + counts.rejected
    assert counts.blank == 2


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet='a1 ,"-\r+', max_size=24), min_size=1, max_size=30))
def test_random_lines_match_brute_force(spark, lines):
    _check(spark, lines)


def test_one_carriage_return_ends_a_line(spark):
    _check(spark, ["employee_id,first_name,last_name,salary,unit\r", "\r", "\r\r", "1,a,b,2,U\r", "1,a,b,2,U\r\r", "1,a,b,2,U\r\n"])


@pytest.mark.parametrize("name", ["x" * 1_000_000, '"' + '""' * 500_000 + '"', '"' * 1_000_001, '" a, b "'])
def test_fields_of_any_length(spark, name):
    lines = spark.createDataFrame([("f", 2, f'7,{name},Ol"d," 5 ",u')], "file_name string, line_no long, line string")
    row = parse_csv_lines(lines).first()
    assert (row.status, row.employee_id, row.last_name, row.salary) == ("ok", 7, 'Ol"d', 5)
    assert row.first_name == brute_force_fields(name)[0]
