"""The register CSV reader, local days under another session time zone, and display order."""

from __future__ import annotations

import os

from heatledger import jobs
from heatledger.operators.dashboard import present
from heatledger.sources.register import read_register_csv

# Made-up register lines; the header uses the extract's own column names.
CSV = (
    "ehr_kood;esmane_kasutus;suletud_netopind;omavalitsus_nimetus;energia_klass;aadress\n"
    '101;1975;85.5;"North";"C (101-150)";"Main St 1"\n'
    '102;;;;;"Quote ""here"""\n'
    '103; 1980 ;12,5;"North; East";A;x\n'
)


def test_register_csv_keeps_blank_text(spark, scratch):
    path = os.path.join(scratch, "register.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(CSV)
    rows = {r["building_id"]: r for r in read_register_csv(spark, path).collect()}
    assert rows["101"]["energy_label"] == "C (101-150)"
    assert rows["102"]["municipality"] == "" and rows["102"]["build_year"] == ""
    assert rows["103"]["municipality"] == "North; East" and rows["103"]["area_m2"] == "12,5"


def test_local_days_do_not_depend_on_session_zone(spark, small):
    utc = jobs.daily_price(spark, small).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = jobs.daily_price(spark, small).collect()
        cons = jobs.daily_consumption(spark, small).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(tuple, other)) == sorted(map(tuple, utc))
    assert cons == jobs.daily_consumption(spark, small).count()


def test_present_orders_saving_descending_nulls_first(spark):
    df = spark.createDataFrame([(1, "a", 5), (2, "b", None), (3, "c", 9)],
                               "municipality_code int, municipality string, saving_eur int")
    assert [r["municipality_code"] for r in present(df, "renovation_potential").collect()] == [2, 3, 1]


def test_read_dimension_with_schema(spark, scratch):
    from heatledger.sources.tables import read_dimension
    path = os.path.join(scratch, "renames.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("old_name,new_name\nOld Isle,Isle\n\"North, old\",North\n")
    rows = read_dimension(spark, path, "old_name string, new_name string").collect()
    assert [tuple(r) for r in rows] == [("Old Isle", "Isle"), ("North, old", "North")]
