"""CSV extracts whose fields hold line breaks, quotes and separators, split in the middle of records."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from heatledger import jobs
from heatledger.session import Warehouse
from heatledger.sources.register import csv_records, read_register_csv

# Made-up texts; any of them may stand in any field.
TEXTS = ["North", "", " a ", "one\ntwo", "\n\n", "\r\n x", 'say "hi"', '"', '""\n"', "a;b", "\tü\n;\n", "x" * 300, "last\r"]
HEADER = ["aadress", "energia_klass", "ehr_kood", "lisa", "omavalitsus_nimetus", "esmane_kasutus", "suletud_netopind"]


def quoted(text: str) -> str:
    return '"' + text.replace('"', '""') + '"' if set(text) & set('";\r\n') else text


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_texts_arrive_unchanged_from_any_split(spark, scratch, end):
    rows = [(TEXTS[k % 13], TEXTS[k * 5 % 13], str(k), TEXTS[k * 3 % 13], TEXTS[k * 7 % 13], "1975", "85.5") for k in range(300)]
    for part in range(2):
        with open(f"{scratch}/part-{part}.csv", "w", encoding="utf-8", newline="") as out:
            for row in [HEADER, *rows[part::2]]:
                out.write(";".join(map(quoted, row)) + end)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "997")
    try:
        found = read_register_csv(spark, scratch)
        assert found.rdd.getNumPartitions() > 1
        assert sorted(map(tuple, found.collect())) == sorted((r[2], r[5], r[6], r[4], r[1]) for r in rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lines_of_one_split_are_dealt_to_many_tasks(spark, scratch):
    with open(f"{scratch}/extract.csv", "w", encoding="utf-8") as out:
        out.write("ehr_kood;aadress\n" + "".join(f'{k};"a\nb"\n{k};c\n' for k in range(40_000)))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        found = csv_records(spark, scratch).filter("not is_header")
        single = found.filter("record not like '%\"%'").groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in single) == 40_000 and max(r["count"] for r in single) < 25_000
        assert found.filter("record like '%\"a\nb\"'").count() == 40_000
    finally:
        spark.conf.set(coalesce, before)


def test_extract_is_loaded_once_with_its_quarantine(spark, scratch):
    path = os.path.join(scratch, "extract.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write('ehr_kood;esmane_kasutus;suletud_netopind;omavalitsus_nimetus;energia_klass\n'
                  '1; 1975 ;85.555;"North\nside";\n2;~1960;12,5;North;A\n1; 1975 ;85.555;"North\nside";\n3;;;;')
    for _ in range(2):
        rows = jobs.register_csv_load(spark, path, f"{scratch}/warehouse").orderBy("building_id").collect()
        assert [(r.building_id, r.build_year, r.municipality, r.energy_label) for r in rows] == [
            ("1", 1975, "North\nside", ""), ("1", 1975, "North\nside", ""), ("3", None, "", "")]
        assert str(rows[0].area_m2) == "85.56" and rows[0].loaded_at
    refused = Warehouse(spark, f"{scratch}/warehouse").read("raw/register_rejected").collect()
    assert [(r.building_id, r.reason) for r in refused] == [("2", "bad_year_area")]
