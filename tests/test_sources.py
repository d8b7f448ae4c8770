"""Reading CSV feed files. All feed lines are made up for the tests."""

import datetime as dt

from quayside import schemas as S
from quayside.plans.feeds import ingest_feed_files
from quayside.sources.feed_files import read_feed_files
from quayside.sources.warehouse import Warehouse

NAMES = S.LANDING_SALES.fieldNames()
HEADER = ",".join(f'"{name}"' for name in NAMES)
LANDED_AT = "2024-01-02 09:00:00.000000"
TIME = dt.datetime(2024, 1, 2, 9)


def write(folder, files):
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_bytes(text.encode("utf-8"))
    return str(folder)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_feed_keeps_values_exactly(spark, tmp_path):
    path = write(tmp_path / "feed", {"part-0.csv": "\n".join([
        HEADER,
        '"1"," 100 ","P-7","2024-01-01","two","1,250.00","3","2024-01-02 09:00:00.000000"',
        '"2",\\N,"","05/03/2024","\\N","say ""hi""","3","2024-01-02 09:00:00.000001"',
        '"3","4","5"',
        '"4","100","1","2024-01-01","1","1.00","x","2024-01-02 09:00:00.000000"',
        '"5","1"00","1","2024-01-01","1","1.00","3","2024-01-02 09:00:00.000000" ',
    ]) + "\n"})
    feed = read_feed_files(spark, path, S.LANDING_SALES)
    assert rows(feed.landed) == [
        ("1", " 100 ", "P-7", "2024-01-01", "two", "1,250.00", 3, TIME),
        ("2", None, "", "05/03/2024", "\\N", 'say "hi"', 3, dt.datetime(2024, 1, 2, 9, 0, 0, 1)),
    ]
    assert [f.dataType for f in feed.landed.schema.fields] == [f.dataType for f in S.LANDING_SALES.fields]
    bad = feed.malformed.collect()
    assert sorted(r.record[:3] for r in bad) == ['"3"', '"4"', '"5"']
    assert all(r.file_name.endswith("part-0.csv") for r in bad)


def test_columns_are_matched_by_each_files_header(spark, tmp_path):
    values = dict(zip(NAMES, ["1", "2", "3", "2024-01-01", "4", "5.00", "6", LANDED_AT], strict=True))

    def text(names, end="\n"):
        return ",".join(names) + end + ",".join(f'"{values.get(n.strip().lower(), "web")}"' for n in names) + end

    upper = [f" {n.upper()} " for n in NAMES]
    path = write(tmp_path / "feed", {
        "declared.csv": text(NAMES),
        "reversed.csv": "\ufeff" + text(NAMES[::-1], "\r\n"),
        "added.csv": text([upper[0], "raw_channel", *upper[1:]]),
        "missing.csv": text([n for n in NAMES if n != "raw_price"]),
        "header_only.csv": HEADER,
        "no_header.csv": '"7","8"\n"9","10"\n',
        "empty.csv": "",
    })
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    whole = ("1", "2", "3", "2024-01-01", "4", "5.00", 6, TIME)
    assert rows(ingest_feed_files(wh, path, S.LANDING_SALES, "landing_sales")) == sorted(
        [whole] * 3 + [(*whole[:5], None, *whole[6:])], key=repr)
    report = {r.file_name.rsplit("/", 1)[1]: (r.unknown_columns, r.missing_columns)
              for r in wh.table("feed_columns_landing_sales").collect()}
    assert report == {
        "declared.csv": ([], []), "reversed.csv": ([], []), "added.csv": (["raw_channel"], []),
        "missing.csv": ([], ["raw_price"]), "header_only.csv": ([], []), "no_header.csv": (["7", "8"], NAMES)}
    assert sorted(r.record for r in wh.table("quarantine_landing_sales").collect()) == ['"7","8"', '"9","10"']


def test_line_breaks_inside_fields(spark, tmp_path):
    def line(order, customer):
        return f'"{order}","{customer}","","","","","1","{LANDED_AT}"'

    path = write(tmp_path / "feed", {
        "breaks.csv": "\n".join([HEADER, line(1, 'a\r\n\n""b""\n'), line(2, "c"), line(3, "\nd")]),
        # The quote before e is never closed.
        "stray.csv": "\n".join([HEADER, line(4, "d"), '"5","e', *[line(n, "f") for n in range(6, 12)]]),
        "plain.csv": "\n".join([HEADER, line(20, "g")]),
    })
    feed = read_feed_files(spark, path, S.LANDING_SALES, max_lines_per_record=5)
    landed = {r.raw_order_id: r.raw_customer_id for r in feed.landed.collect()}
    assert landed == {"1": 'a\r\n\n"b"\n', "2": "c", "3": "\nd", "4": "d", "20": "g"} | {str(n): "f" for n in range(6, 12)}
    assert [r.record for r in feed.malformed.collect()] == ['"5","e']


def test_simple_and_difficult_records_are_read_alike(spark, tmp_path):
    records = {
        f'"1","","\\N",\\N, a ,"1.00","3","{LANDED_AT}"': ("1", "", "\\N", None, " a ", "1.00", 3, TIME),
        f'"2","",,\\N, a ,"1.00","3","{LANDED_AT}"': ("2", "", "", None, " a ", "1.00", 3, TIME),
        f'3,"a,b",,\\N,"""","1.00",3,{LANDED_AT}': ("3", "a,b", "", None, '"', "1.00", 3, TIME),
        f'4,\\N,,\\N,,,\\N,{LANDED_AT}': ("4", None, "", None, "", "", None, TIME),
    }
    malformed = [
        '5,,,,,,3,2024-01-02T09:00:00.000000', '7,,,,,,3,2024-02-30 09:00:00.000000',
        f'8,,,,,,3,{LANDED_AT},', f'9,a"b,,,,,3,{LANDED_AT}"', f'"10"x",,"y,,,,3,{LANDED_AT}"']
    path = write(tmp_path / "feed", {"part-0.csv": "\n".join([HEADER, *records, *malformed])})
    feed = read_feed_files(spark, path, S.LANDING_SALES)
    assert rows(feed.landed) == sorted(records.values(), key=repr)
    assert sorted(r.record for r in feed.malformed.collect()) == sorted(malformed)
