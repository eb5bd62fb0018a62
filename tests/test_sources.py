"""Zipped CSV members and headed text files round-trip exactly."""

from __future__ import annotations

import math
import os
import zipfile

import pandas as pd

from dossier.plans.credit_schema import declared_type
from dossier.sources.text_files import read_csv_table, write_table
from dossier.sources.zipped_csv import (
    csv_header,
    declared_schema,
    read_table_bundle,
    read_zipped_csv,
)


def _same(a, b) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, float):
        return math.isclose(a, b, rel_tol=1e-12)
    return a == b


def _zip_table(src: str, archive: str, member: str) -> pd.DataFrame:
    pdf = pd.read_parquet(src)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr(member, pdf.to_csv(index=False, float_format="%.17g"))
    return pdf


def test_zipped_member_round_trip(spark, data_dir, scratch):
    src = f"{data_dir}/odd/bureau.parquet"
    archive = f"{scratch}/bureau.csv.zip"
    pdf = _zip_table(src, archive, "bureau.csv")
    schema = declared_schema(csv_header(archive, "bureau.csv"), "bureau", declared_type)
    got = read_zipped_csv(spark, [(archive, "bureau.csv")], schema).orderBy("_row").collect()
    assert [r["_row"] for r in got] == list(range(len(pdf)))
    for r, (_, e) in zip(got, pdf.iterrows()):
        for c in pdf.columns:
            v = e[c]
            v = None if (isinstance(v, str) and v in ("", "NA")) else v
            v = None if v is pd.NA else v
            assert _same(v if not isinstance(v, float) else float(v), r[c]), (c, v, r[c])


def test_bundle_falls_back_only_for_missing_archives(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    _zip_table(f"{root}/bureau_balance.parquet", f"{scratch}/bureau_balance.csv.zip",
               "bureau_balance.csv")
    pdf = pd.read_parquet(f"{root}/pos_cash_balance.parquet")
    with zipfile.ZipFile(f"{scratch}/all.zip", "w") as zf:
        zf.writestr("pos_cash_balance.csv", pdf.to_csv(index=False, float_format="%.17g"))
    schemas = {t: declared_schema(list(pd.read_parquet(f"{root}/{t}.parquet").columns), t,
                                  declared_type)
               for t in ("bureau_balance", "pos_cash_balance")}
    got = read_table_bundle(spark, scratch, ["bureau_balance", "pos_cash_balance"], schemas,
                            bundle="all.zip")
    assert got["bureau_balance"].count() == len(pd.read_parquet(f"{root}/bureau_balance.parquet"))
    assert got["pos_cash_balance"].count() == len(pdf)


def test_headed_text_round_trip(spark, data_dir, scratch):
    df = spark.read.parquet(f"{data_dir}/sf0.001/bureau_balance.parquet")
    write_table(df, f"{scratch}/bb", "csv")
    back = read_csv_table(spark, f"{scratch}/bb", df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    assert os.path.isdir(f"{scratch}/bb")
