"""Round trips through the file formats: CSV folders, ZIP archives of CSV members and xlsx workbooks."""

from __future__ import annotations

import datetime as dt
import os
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from quarry.plans import exports, exports_sql
from quarry.plans.intake import load_exports
from quarry.sources.csv import MISSING_TOKENS, read_csv, write_csv
from quarry.sources.tables import BIKE_HOURS_SCHEMA, read_table
from quarry.sources.workbook import read_workbooks, write_workbooks
from quarry.sources.zipped import read_zipped_csv
from tests.compare import assert_matches_sql, assert_same_rows

RAW_NAN_AS_NULL = ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c not in ("timestamp", "cnt", "area_id") else f'"{c}"'
    for c in BIKE_HOURS_SCHEMA.names)


def test_csv_round_trip_keeps_every_row(spark, odd, scratch):
    raw = read_table(spark, odd, "bike_hours")
    write_csv(raw, f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", BIKE_HOURS_SCHEMA)
    assert_matches_sql(back, odd, f"SELECT {RAW_NAN_AS_NULL} FROM bike_hours")


def test_csv_missing_tokens_become_null(spark, scratch):
    os.makedirs(f"{scratch}/tok")
    with open(f"{scratch}/tok/a.csv", "w") as f:
        f.write("timestamp,cnt,t1,t2,hum,wind_speed,weather_code,is_holiday,is_weekend,season,area_id\n")
        f.write("2024-01-01 08:00:00,120,3.0,1.5,93.0,6.0,1.0,1.0,0.0,3.0,1\n")
        f.write('2024-01-01 09:00:00.123456,NA,N/A,NULL,NaN,nan,None,"",0.0,,2\n')
    with open(f"{scratch}/tok/b.csv", "w") as f:
        f.write("timestamp,cnt,t1,t2,hum,wind_speed,weather_code,is_holiday,is_weekend,season,area_id\n")
    rows = read_csv(spark, f"{scratch}/tok", BIKE_HOURS_SCHEMA).orderBy("area_id").collect()
    assert len(rows) == 2
    assert rows[0]["cnt"] == 120 and rows[0]["hum"] == 93.0
    second = rows[1].asDict()
    assert second["timestamp"].microsecond == 123456
    assert [k for k, v in second.items() if v is None] == ["cnt", "t1", "t2", "hum", "wind_speed", "weather_code",
                                                           "is_holiday", "season"]


def test_zipped_members_read_and_notes_ignored(spark, odd, scratch):
    raw = read_table(spark, odd, "bike_hours")
    write_csv(raw.repartition(3), f"{scratch}/parts")
    parts = sorted(p for p in os.listdir(f"{scratch}/parts") if p.endswith(".csv"))
    os.makedirs(f"{scratch}/zips")
    for i, name in enumerate(parts):
        with zipfile.ZipFile(f"{scratch}/zips/a{i}.zip", "w") as zf:
            zf.write(f"{scratch}/parts/{name}", f"../../escape/{name}")
            zf.writestr("readme.txt", "not,a,csv\n1,2,3\n")
    back = read_zipped_csv(spark, f"{scratch}/zips", BIKE_HOURS_SCHEMA)
    assert not os.path.exists(f"{scratch}/escape")
    assert_matches_sql(back, odd, f"SELECT {RAW_NAN_AS_NULL} FROM bike_hours")


def test_workbooks_roll_over_and_keep_text(spark, scratch):
    # Made-up rows with markup characters and missing values.
    df = spark.createDataFrame(
        [(i, f"<a & b> {i}" if i % 3 else None, float(i) / 4 if i % 5 else float("nan")) for i in range(23)],
        "k bigint, label string, x double")
    write_workbooks(df.repartition(2), f"{scratch}/books", max_rows=5)
    books = [p for p in os.listdir(f"{scratch}/books") if p.endswith(".xlsx")]
    assert len(books) >= 5
    assert not [p for p in os.listdir(f"{scratch}/books") if p.startswith("_staging")]
    for b in books:
        with zipfile.ZipFile(f"{scratch}/books/{b}") as zf:
            assert b'name="Data"' in zf.read("xl/workbook.xml")
    back = read_workbooks(spark, f"{scratch}/books", df.schema)
    want = [(r["k"], r["label"], None if r["x"] != r["x"] else r["x"]) for r in df.collect()]
    assert_same_rows(back.columns, [tuple(r) for r in back.collect()], df.columns, want)


def test_workbooks_keep_digits_control_characters_and_infinity(spark, scratch):
    # Made-up values at the edge of what a cell can hold.
    rows = [(9007199254740993, Decimal("1234567890123456789.01"), "a\x00b\r\n\x1fc", float("inf")),
            (None, None, "_x0041_ _x", float("-inf")), (-1, Decimal("0.10"), " \t", 1e-9)]
    df = spark.createDataFrame(rows, "n bigint, amount decimal(21,2), label string, x double").coalesce(1)
    write_workbooks(df, f"{scratch}/exact")
    assert [tuple(r) for r in read_workbooks(spark, f"{scratch}/exact", df.schema).collect()] == rows


def test_zipped_members_without_rows(spark, scratch):
    os.makedirs(f"{scratch}/a b%20c")
    members = {"empty.csv": "", "header.csv": "a,b", "ended.csv": "a,b\n", "rows.csv": 'b,"a"\n1,2\n',
               "marked.csv": "\ufeffa,b\n3,4"}
    with zipfile.ZipFile(f"{scratch}/a b%20c/x.zip", "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    back = read_zipped_csv(spark, f"{scratch}/a b%20c", _schema("a int, b int"))
    assert sorted(tuple(r) for r in back.collect()) == [(2, 1), (3, 4)]


def test_workbook_export_matches_prepared_rows(spark, odd):
    assert_matches_sql(exports.workbook_export(spark, odd), odd, exports_sql.WORKBOOK_EXPORT_SQL)


def test_csv_export_rerun_replaces_folder(spark, odd):
    first = exports.prepared_table_csv_export(spark, odd).count()
    again = exports.prepared_table_csv_export(spark, odd)
    assert first == again.count()
    assert_matches_sql(again, odd, exports_sql.PREPARED_TABLE_CSV_EXPORT_SQL)


def _schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def _file(folder: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/a.csv", "w") as f:
        f.write(text)
    return folder


def test_csv_columns_are_found_by_name(spark, scratch):
    path = _file(f"{scratch}/named", "b,more,a\n1,x,2\nNA,y,4\n")
    assert [tuple(r) for r in read_csv(spark, path, _schema("a int, b int")).collect()] == [(2, 1), (4, None)]
    with pytest.raises(ValueError, match="no column c"):
        read_csv(spark, path, _schema("a int, c int"))
    assert read_csv(spark, _file(f"{scratch}/empty", ""), _schema("a int, b int")).collect() == []


def test_csv_types_are_inferred_without_missing_tokens(spark, scratch):
    path = _file(f"{scratch}/inferred", "n,big,x,day,at,yes,text,none\n"
                                        "1,1,0.5,2024-01-02,2024-01-02 08:00:00,true,1d,NA\n"
                                        "#N/A,9007199254740993,inf,N/A,null,FALSE,None,\n")
    got = read_csv(spark, path)
    assert [t for _, t in got.dtypes] == ["bigint", "bigint", "double", "timestamp_ntz", "timestamp_ntz", "boolean", "string",
                                          "double"]
    first, second = got.collect()
    assert first["day"] == dt.datetime(2024, 1, 2) and first["text"] == "1d"
    assert tuple(second) == (None, 9007199254740993, float("inf"), None, None, False, None, None)


def test_text_with_line_breaks_survives(spark, odd, scratch):
    # Made-up texts with everything that a CSV file has to quote.
    texts = ["two\nlines", "a \"quoted\" word", ' "', "comma, and\r\nreturn", "  spaces  ", "\n", *MISSING_TOKENS, "NA\n", "n/a ", "é\u0301"]
    schema = _schema("id int, text string")
    rows = spark.createDataFrame(list(enumerate(texts)), schema)
    write_csv(rows.repartition(3), f"{scratch}/texts")
    back = dict(read_csv(spark, f"{scratch}/texts", schema).collect())
    assert back == {n: None if text in MISSING_TOKENS else text for n, text in enumerate(texts)}

    os.makedirs(f"{scratch}/zipped")
    with zipfile.ZipFile(f"{scratch}/zipped/texts.zip", "w") as archive:
        for name in os.listdir(f"{scratch}/texts"):
            if name.endswith(".csv"):
                archive.write(f"{scratch}/texts/{name}", name)
    assert dict(read_zipped_csv(spark, f"{scratch}/zipped", schema).collect()) == back

    reviews = read_table(spark, odd, "pizza_reviews")
    write_csv(reviews, f"{scratch}/reviews")
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    assert_matches_sql(read_csv(spark, f"{scratch}/reviews", reviews.schema), odd,
                       f"SELECT * REPLACE (CASE WHEN review_text NOT IN ({tokens}) THEN review_text END AS review_text) FROM pizza_reviews")


def test_one_type_per_column_over_all_files(spark, scratch):
    _file(f"{scratch}/in/a", "id,n,empty\n1,5,NA\n2,,nan\n")
    _file(f"{scratch}/in/b", 'id,n,empty\n3,"x\ny",\n')
    report = load_exports(spark, {"mixed": f"{scratch}/in/*"}, f"{scratch}/typed").collect()
    assert [tuple(row) for row in report] == [("mixed", 0, "id", "bigint", 3, 3), ("mixed", 1, "n", "string", 2, 3),
                                              ("mixed", 2, "empty", "double", 0, 3)]
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/typed/mixed.parquet").collect())) == [
        (1, "5", None), (2, None, None), (3, "x\ny", None)]
