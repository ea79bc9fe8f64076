"""CSV delivery lines: parsing rules, inventory and duplicate files.

The lines below are made up for the test.
"""

import datetime as dt

from hydrospark.operators import feed

HEADER = "date,zone_id,zone_name,zone_size,mnf_ls,pressure_m,acoustic_alert"


def lines(spark, files):
    rows = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name STRING, line_no INT, line STRING")


def judged(spark, texts):
    df = feed.judge_lines(lines(spark, {"f.csv": [HEADER] + texts}))
    return {r["line_no"]: r for r in df.collect()}


def test_valid_lines_and_values(spark):
    r = judged(spark, [
        '2025-01-02,DMA_1,"Linlin, the ""Old"" Side",Small,2.766,49.43,0',
        "2025-01-03,DMA_1, Spaced ,small,5.0726E+01,,1\r",
        "2025-01-04,DMA_1,,,,,",
        '2025-01-05,DMA_1,"",Large,.5,1e2,0',
    ])
    assert r[2]["kind"] == "valid" and r[2]["zone_name"] == 'Linlin, the "Old" Side'
    assert r[3]["kind"] == "valid" and r[3]["zone_name"] == " Spaced " and r[3]["mnf_ls"] == 50.726
    assert r[3]["pressure_m"] is None and r[3]["acoustic_alert"] == 1
    assert r[4]["kind"] == "valid" and r[4]["zone_name"] is None and r[4]["mnf_ls"] is None
    assert r[5]["mnf_ls"] == 0.5 and r[5]["pressure_m"] == 100.0
    assert r[2]["date"] == dt.date(2025, 1, 2)


def test_invalid_and_skipped_lines(spark):
    r = judged(spark, [
        "",
        "\r",
        "# comment",
        "02/01/2025,DMA_1,N,Small,2.0,50.0,0",
        "2025-1-2,DMA_1,N,Small,2.0,50.0,0",
        "2025-02-30,DMA_1,N,Small,2.0,50.0,0",
        "2025-01-02,,N,Small,2.0,50.0,0",
        "2025-01-02,DMA_1,N,Small,2,5,50.0,0",
        "2025-01-02,DMA_1,N,Small,NaN,50.0,0",
        "2025-01-02,DMA_1,N,Small,n/a,50.0,0",
        "2025-01-02,DMA_1,N,Small, 2.0,50.0,0",
        "2025-01-02,DMA_1,N,Small,2.0,-,0",
        "2025-01-02,DMA_1,N,Small,2.0,50.0,yes",
        "2025-01-02,DMA_1,N,Small,2.0,50.0,2",
        "2025-01-02,DMA_1,N,Small,2.0,50.0",
        '2025-01-02,DMA_1,"open quote,Small,2.0,50.0,0',
    ])
    assert [r[k]["kind"] for k in (2, 3, 4)] == ["skipped"] * 3
    assert all(r[k]["kind"] == "invalid" for k in range(5, 18)), {k: r[k]["kind"] for k in range(5, 18)}
    assert r[5]["reason"] == "bad_date" and r[8]["reason"] == "empty_zone_id" and r[9]["reason"] == "field_count"
    assert r[1]["kind"] == "header"


def test_inventory_and_bom_header(spark):
    df = lines(spark, {
        "a.csv": ["\ufeff" + HEADER + "\r", "2025-01-02,DMA_1,N,Small,2.0,50.0,0\r", "\r", "bad\r"],
        "b.csv": [HEADER.upper(), "2025-01-02,DMA_1,N,Small,2.0,50.0,0"],
    })
    inv = {r["file_name"]: r for r in feed.file_inventory(df).collect()}
    a, b = inv["a.csv"], inv["b.csv"]
    assert (a["n_lines"], a["header_ok"], a["crlf"], a["n_skipped"], a["n_valid"], a["n_invalid"]) == (4, True, True, 1, 1, 1)
    assert (b["header_ok"], b["crlf"], b["n_valid"]) == (False, False, 1)


def test_duplicate_files(spark):
    body = [HEADER, "2025-01-02,DMA_1,N,Small,2.0,50.0,0", "2025-01-03,DMA_1,N,Small,2.1,50.0,0"]
    df = lines(spark, {
        "x.csv": body,
        "x_r1.csv": body,
        "w.csv": body,
        "y.csv": body[:2],
        "z.csv": [body[0], body[2], body[1]],
    })
    out = {r["file_name"]: (r["group_first"], r["group_size"]) for r in feed.duplicate_files(df).collect()}
    assert out == {"w.csv": ("w.csv", 3), "x.csv": ("w.csv", 3), "x_r1.csv": ("w.csv", 3)}


def _python_judge(line_no, line):
    """A line judged with Python's csv module, for comparison."""
    import csv
    import datetime as _dt
    import re

    number = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    text = line[:-1] if line.endswith("\r") else line
    if line_no == 1:
        return "header", None
    if text == "" or text.startswith("#"):
        return "skipped", None
    try:
        parsed = list(csv.reader([text], strict=True))
    except csv.Error:
        return "invalid", None
    f = [x if x != "" else None for x in (parsed[0] if parsed else [])]
    if len(f) != 7 or f[1] is None or f[0] is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", f[0]):
        return "invalid", None
    try:
        _dt.date.fromisoformat(f[0])
    except ValueError:
        return "invalid", None
    if any(x is not None and not number.match(x) for x in (f[4], f[5])) or f[6] not in (None, "0", "1"):
        return "invalid", None
    values = (f[1], f[2], f[3], None if f[4] is None else float(f[4]), None if f[5] is None else float(f[5]),
              None if f[6] is None else int(f[6]))
    return "valid", values


def test_matches_python_csv_on_delivered_lines(spark, medium):
    from hydrospark.sources import tables

    raw = tables.read_feed_lines(spark, medium)
    judged = {(r["file_name"], r["line_no"]): r for r in feed.judge_lines(raw).collect()}
    for row in raw.collect():
        kind, values = _python_judge(row["line_no"], row["line"])
        mine = judged[(row["file_name"], row["line_no"])]
        assert mine["kind"] == kind, row
        if kind == "valid":
            got = tuple(mine[c] for c in ("zone_id", "zone_name", "zone_size", "mnf_ls", "pressure_m", "acoustic_alert"))
            assert got == values, row
