"""Tests for page ingestion, the second source, manually maintained files and exports. All input, valid or malformed, is synthetic."""

import csv
import json

from hallscope import Tables, plans
from hallscope.sources.floor_plans import read_floor_plans
from hallscope.sources.model_specs import read_spec_file
from tests.helpers import (
    MODEL,
    parse_date,
    make_timestamp,
    make_page_html,
    make_spec_body,
    collect_sorted_tuples,
    write_tables,
)


def test_harvest_preserves_extra_columns_and_overwrites_on_rerun(spark, tmp_path):
    headers = ["メモ", "台番号", "機種名", "差枚"]
    for version, medals in enumerate(["-5", "+1,200"]):
        html = make_page_html(
            "2026/03/21 A&amp;B", [["x, &quot;y&quot;", 7, "alias", medals]], headers
        )
        data = write_tables(
            tmp_path / f"data{version}",
            saved_pages=[(1, "北県", "url", make_timestamp(1), html)],
            model_aliases=[("alias", MODEL)],
        )
        plans.harvest_pages(spark, data, out_dir=tmp_path)
    (output_file,) = (tmp_path / "drop" / "harvested").iterdir()
    assert output_file.name == "北県_A&B_2026-03-21.csv"
    assert output_file.read_bytes().decode().split("\r\n") == [
        "\ufeffmodel_name,unit_no,game,medals,BB,RB,メモ",
        'ポポランA,7,0,1200,0,0,"x, ""y"""',
        "",
    ]


def test_incremental_harvest_skips_pages_fetched_before_cutoff(
    spark, awkward_data, tmp_path
):
    harvested_df = plans.harvest_pages(
        spark, awkward_data, out_dir=tmp_path, fetched_since=make_timestamp(9)
    )
    assert (
        set(collect_sorted_tuples(harvested_df, "page_id")) == {(3,)}
        and len(list(tmp_path.glob("drop/*/*"))) == 1
    )


def test_manifest_lists_every_page_and_rejected_pages_are_quarantined_once(
    spark, awkward_data, tmp_path
):
    manifest_rows = collect_sorted_tuples(
        plans.harvest_manifest(spark, awkward_data),
        "page_id",
        "status",
        "n_rows",
        "kept_page_id",
    )
    assert [row[1:] for row in manifest_rows] == [
        ("superseded", 1, 3),
        ("superseded", 4, 3),
        ("kept", 4, 3),
        ("unreadable_number", 1, 3),
        ("superseded", 2, 3),
        ("kept", 1, 6),
        ("unreadable_number", 1, None),
        ("no_data_rows", 0, None),
        ("no_model_column", 1, None),
        ("kept", 2, 10),
        ("no_title", 2, None),
        ("fetch_failed", 0, None),
    ]
    for _ in range(2):
        plans.harvest_pages(spark, awkward_data, out_dir=tmp_path)
    rejected_pages = [
        row[:2] for row in manifest_rows if row[1] not in ("kept", "superseded")
    ]
    assert (
        collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/quarantine/pages"), "page_id", "reason"
        )
        == rejected_pages
    )


def test_second_source_export_writes_byte_order_mark(spark, awkward_data, tmp_path):
    for _ in range(2):
        export_df = plans.second_source_export(spark, awkward_data, out_dir=tmp_path)
    assert sorted(path.name for path in tmp_path.glob("second_source/*")) == [
        "000001",
        "000002",
    ]
    texts = [
        path.read_text(encoding="utf-8")
        for path in tmp_path.glob("second_source/000002/*.csv")
    ]
    assert all(
        text.startswith(
            "\ufeffcapture_id,row_no,hall_id,play_date,model_name,unit_no,game,"
        )
        for text in texts
    )
    assert (
        sum(len(list(csv.DictReader(text.splitlines()))) for text in texts)
        == export_df.filter("ok").count()
        == 18
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/unit_lists")
    assert collect_sorted_tuples(quarantined_df, "row_no", "row_text") == [
        (3, None),
        (4, ""),
        (5, "3 1 1 1"),
        (6, "x 1 1 1 1 1 1 1"),
    ]


def test_malformed_floor_plans_are_quarantined(spark, awkward_data, tmp_path):
    plans.area_rules(spark, awkward_data, out_dir=tmp_path)
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine/floor_plans"), "file_name", "reason"
    ) == [
        ("cut_area_map.json", "invalid_json"),
        ("one/day: only_area_map.json", "not_an_array"),
        ("ＧＡＭＭＡ_area_map.json", "invalid_json"),
    ]


def test_unit_has_no_floor_plan_when_fallback_is_also_missing(spark, tmp_path):
    data = write_tables(
        tmp_path, results=[(1, 1, 1, 3, parse_date("2026-03-01"), 0, 0, 0, 0)]
    )
    assert collect_sorted_tuples(plans.unit_areas(spark, data)) == [
        (1, 3, None, "その他", None)
    ]


def test_manually_maintained_json_files_override_tables(spark, tmp_path):
    (tmp_path / "一号店_area_map.json").write_text(
        '[{"area": "a", "start": 1, "end": 5}]'
    )
    (tmp_path / "figures.json").write_text(
        json.dumps({MODEL: json.loads(make_spec_body())}, indent=2)
    )
    results = [(1, 1, 1, 3, parse_date("2026-03-01"), 0, 0, 0, 0)]
    data = write_tables(
        tmp_path / "data", results=results, model_specs=[(MODEL, make_spec_body())]
    )
    tables = Tables(
        spark,
        data,
        area_maps=read_floor_plans(spark, str(tmp_path)),
        model_specs=read_spec_file(spark, f"{tmp_path}/figures.json"),
    )
    assert collect_sorted_tuples(plans.unit_areas(spark, tables), "area") == [("a",)]
    assert collect_sorted_tuples(
        plans.setting_table(spark, tables)
    ) == collect_sorted_tuples(plans.setting_table(spark, data))


def test_enriched_rows_round_trip_through_csv(spark, tmp_path):
    model_names = [" padded ", 'a,"b"', "two\nlines", "back\\", "#1", "", "null", "𠮷"]
    data = write_tables(
        tmp_path / "data",
        halls=[(1, "#1", 1)],
        models=list(enumerate(model_names)),
        results=[
            (n, 1, n, n, parse_date("2026-03-01"), 10**15, None, 3, -7)
            for n in range(len(model_names))
        ],
    )
    for _ in range(2):
        enriched_df = plans.enrich_unit_days(spark, data, out_dir=tmp_path)
    rescored_df = plans.rescore_saved_csv(spark, data, saved_dir=f"{tmp_path}/enriched")
    common_columns = [
        name for name in rescored_df.columns if name in enriched_df.columns
    ]
    assert collect_sorted_tuples(rescored_df, *common_columns) == collect_sorted_tuples(
        enriched_df, *common_columns
    )


def test_export_fully_replaces_previous_export(spark, tmp_path):
    for hall_id in (1, 2):
        results = [(1, hall_id, 1, 1, parse_date("2026-03-01"), 1, 1, 1, 1)]
        data = write_tables(
            tmp_path / str(hall_id), halls=[(hall_id, "hall", 1)], results=results
        )
        assert collect_sorted_tuples(
            plans.rescore_saved_csv(spark, data, out_dir=tmp_path), "hall_id"
        ) == [(hall_id,)]
