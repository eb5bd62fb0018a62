"""Tables from zip archives of CSV files that the tests pack themselves."""

from __future__ import annotations

import io
import zipfile

import pytest

from dossier.plans import archives


def packed(**files: str) -> bytes:
    whole = io.BytesIO()
    with zipfile.ZipFile(whole, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in files.items():
            archive.writestr(f"{name}.csv", text)
    return whole.getvalue()


@pytest.fixture()
def records(spark, scratch):
    good = packed(a='"id","x","word"\n1,NA,"two\nlines, one cell"\n2,"3",\n', b="k\n9223372036854775808\n")
    rows = [(1, good), (2, packed(a='word,id,x,none\nnan,3,2.5,\n"N/A",4\n')), (3, packed(a="id,word\n+5,7\n")),
            (4, good[:len(good) // 2]), (5, None), (6, packed(c="only,header\n"))]
    return archives.store_records(spark.createDataFrame(rows, "ARCHIVE_ID long, CONTENT binary"), f"{scratch}/records")


def test_types_ignore_missing_cells_and_show_differing_archives(records):
    found = {(r[0], r[1]): (r[2], r[3]) for r in archives.table_columns(records).collect()}
    assert found == {
        ("a.csv", "id"): ("bigint", 0), ("a.csv", "x"): ("double", 1), ("a.csv", "word"): ("string", 1),
        ("a.csv", "none"): ("double", 0), ("b.csv", "k"): ("double", 0),
        ("c.csv", "only"): ("double", 0), ("c.csv", "header"): ("double", 0)}


def test_tables_hold_all_records_whatever_the_order_of_columns(spark, records, scratch):
    folders = archives.write_tables(records, archives.table_columns(records), f"{scratch}/tables")
    table = spark.read.parquet(folders["a.csv"])
    assert dict(table.dtypes) == {"id": "bigint", "x": "double", "word": "string", "none": "double"}
    assert sorted(table.select("id", "x", "word", "none").collect()) == [
        (1, None, "two\nlines, one cell", None), (2, 3.0, None, None), (3, 2.5, None, None),
        (4, None, None, None), (5, None, "7", None)]
    assert spark.read.parquet(folders["c.csv"]).count() == 0
    assert sorted(r[0] for r in records.where("MEMBER IS NULL").collect()) == [4, 5]


def test_report_counts_records_of_readable_archives(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    report = archives.read_zipped_csv_tables(spark, root).collect()
    assert len({(r["ARCHIVE_ID"], r["MEMBER"]) for r in report}) == len(report) == 16
    assert all(r["N_COLUMNS"] > 2 and r["N_ROWS"] > 0 for r in report)
    types = {(r[0], r[1]): r[2] for r in archives.infer_raw_schemas(spark, root).collect()}
    assert types["application_train.csv", "SK_ID_CURR"] == "bigint"
    assert types["application_train.csv", "EXT_SOURCE_2"] == "double"
    assert types["bureau_balance.csv", "STATUS"] == "string"
