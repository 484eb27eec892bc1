"""A small synthetic test dataset consisting mostly of edge cases."""

import json
import random
from datetime import date, timedelta
from pathlib import Path

from tests.helpers import (
    HEADER,
    PAGE_HEADERS,
    make_csv_body,
    parse_date,
    make_timestamp,
    with_row_ids,
    make_page_html,
    make_spec_body,
    write_tables,
)

HALLS = [
    (1, "Alpha_7 100%", 1),
    (2, ' "Beta", & Co ', 1),
    (3, "Alpha_7 100%", 2),
    (4, "ＧＡＭＭＡ", 2),
    (5, "one/day: only", 1),
    (6, "no results", 1),
    (7, "lost prefecture", 9),
]
MODELS = [
    (1, "ポポランA"),
    (2, ' #ポポラン,"B" '),
    (3, "ポポラン𠮷"),
    (4, "other"),
    (5, "OTHER"),
    (7, "ポポラン no figures"),
]


def _build_results() -> list[tuple]:
    rng = random.Random(7)
    recent_dates = [
        parse_date("2026-02-08") + timedelta(days=n)
        for n in range(41)
        if n not in (12, 25, 26)
    ]
    early_dates = [
        parse_date(text)
        for text in (
            "2025-07-31",
            "2025-08-31",
            "2025-09-01",
            "2025-09-29",
            "2025-09-30",
            "2026-01-25",
        )
    ]
    units_and_dates_by_hall = {
        1: (
            [-11, 0, 1, 2, 3, 4, 5, 6, 11, 100, 2**40],
            early_dates + recent_dates + [parse_date("2026-03-25")],
        ),
        2: ([1, 2, 3, 4, 9], recent_dates[:30]),
        3: ([1, 2, 3], recent_dates[-9:]),
        4: ([5, 6], [parse_date("2025-12-09"), parse_date("2026-01-09")]),
        5: ([1], [parse_date("2026-03-05")]),
        7: ([1, 2], recent_dates[-8:]),
        99: ([1, 2], recent_dates[:4]),
    }
    edge_case_counters = [
        (None, None, None, None),
        (0, 0, 0, 0),
        (0, 0, 0, 50),
        (0, 0, 0, -50),
        (-1, -1, -1, 3),
        (65535, 30, 20, 0),
        (6000, None, 20, 100),
        (6000, 25, 0, None),
        (6000, 20, 20, -30000),
        (5000, 20, 20, 750),
        (4999, 20, 20, 750),
    ]

    def get_model_id(seat_index: int, play_date: date) -> int:
        """Return the seat's model ID. Every third seat changes model after 2026-03-08. Model 6 does not exist."""
        is_replaced = play_date > parse_date("2026-03-08") and seat_index % 3 == 2
        return [1, 1, 1, 1, 2, 3, 4, 7, 6, 2, 1][(seat_index + 4 * is_replaced) % 11]

    def generate_counters() -> tuple:
        if rng.random() < 0.2:
            return rng.choice(edge_case_counters)
        game = rng.randrange(3000, 9000)
        bb, rb = (round(game / odds + rng.gauss(0, 3)) for odds in (245, 265))
        return (
            game,
            bb,
            rb,
            int(round(bb * 240.5 + rb * 96 + game * (0.47 + 8 / 5.85 - 3), -2)),
        )

    rows = [
        (hall_id, get_model_id(seat_index, play_date), unit_no, play_date)
        for hall_id, (units, dates) in units_and_dates_by_hall.items()
        for play_date in dates
        for seat_index, unit_no in enumerate(units)
        if len(dates) < 3 or rng.random() > 0.05
    ]
    rng.shuffle(rows)
    return with_row_ids((*row, *generate_counters()) for row in rows)


def _build_area_maps() -> list[tuple]:
    rules = [
        {"area": "reversed", "start": 9, "end": 1},
        {"area": 'b, "two"', "start": 2, "end": 4},
        None,
        {"area": "a", "start": -20, "end": 3},
        {"area": "text bounds", "start": "5", "end": 6},
        {"area": "decimal bounds", "start": 5.0, "end": 6},
        {"area": 5, "start": 5, "end": 6},
        7,
        {"area": "a", "start": 100, "end": 2**63 - 1},
        {"area": "", "start": 11, "end": 11},
        {"area": "a", "start": -20, "end": 3},
    ]
    return [
        ("Alpha_7 100%_area_map.json", json.dumps(rules)),
        ("ＧＡＭＭＡ_area_map.json", '[{"area": "x", "start": 1, "end": 9}] and more'),
        ("one/day: only_area_map.json", '{"area": "x", "start": 1, "end": 9}'),
        ("cut_area_map.json", '[{"area": "x", "start": 1, "end": 9}, {"ar'),
        ("empty_area_map.json", "[]"),
        ("other_area_map.json", '[{"area": "fallback", "start": 2, "end": 3}]'),
    ]


def _build_model_specs() -> list[tuple]:
    invalid_spec = json.loads(make_spec_body())
    invalid_spec["2"]["RB_RATE"] = "unknown"
    invalid_spec["3"]["GRAPE_RATE"] = "1/1"
    invalid_spec["4"] = "1/200"
    invalid_spec["grape_contents"]["bb"] = "240"
    return [
        (MODELS[0][1], make_spec_body()),
        (MODELS[1][1], make_spec_body([1, 2, 5], constants=False)),
        (MODELS[2][1], json.dumps(invalid_spec)),
        ("other", make_spec_body([])),
        ("OTHER", "[1, 2]"),
        ("cut", '{"1": {'),
        ("unlisted", make_spec_body([6])),
    ]


def _build_drop_files() -> list[tuple]:
    alpha_prefix = "北県_Alpha_7 100%_"
    beta_prefix = '北県_ "Beta", & Co _'
    reordered_header = "RB,model_name,unit_no,note"
    files = [
        (
            alpha_prefix + "2026-03-21.csv",
            30,
            make_csv_body(
                "ポポランA,1,7000,100,30,25", "new,2,1,2,3,4", "ポポランA,7,9,9,9,9"
            ),
        ),
        (
            alpha_prefix + "2026-03-21.csv",
            2,
            make_csv_body('ポポランA,1,"6,000",+120円,20　,10', "ポポランA,1,5,5,5,5"),
        ),
        (
            alpha_prefix + "2026-03-21.csv",
            2,
            make_csv_body("ポポランA,1,6000,120,20,10", "new ポポラン,2,1,2,3,5"),
        ),
        (
            alpha_prefix + "2026-03-10.csv",
            5,
            make_csv_body(*(f"ポポランA,{unit},0,0,0,0" for unit in range(9))),
        ),
        (
            alpha_prefix + "2026-02-20.csv",
            50,
            make_csv_body(
                "", "3,ポポランA,1,x", "", "4,ポポランA,2", header=reordered_header
            ),
        ),
        (
            beta_prefix + "2026-03-22.csv",
            26,
            make_csv_body(
                '" #ポポラン,""B"" ",1,5,5,5,5', "late,2,5x,5,5,5", "later,3,5,5,5,5"
            ),
        ),
        (
            beta_prefix + "2026-03-23.csv",
            27,
            f'{HEADER}\nother,1,5,5,5,5,"{"a,""b" * 20000}"\n"cut, na',
        ),
        (
            beta_prefix + "2026-03-19.csv",
            28,
            make_csv_body("other,1,99999999999999999999,5,5,5"),
        ),
        (beta_prefix + "2026-03-18.csv", 28, make_csv_body(",1,5,5,5,5", " ")),
        (
            beta_prefix + "2026-03-17.csv",
            28,
            make_csv_body("1,5", header="unit_no,game"),
        ),
        (
            "北県_one/day: only_2024-02-29.csv",
            3,
            make_csv_body("other,-1,5000000000,5,5,5"),
        ),
        ("南県_Alpha_7 100%_2026-03-21.csv", 4, make_csv_body()),
        ("南県_ＧＡＭＭＡ_2026-03-21.csv", 4, ""),
        (
            "南県_ｇａｍｍａ%2F_2026-03-21.csv",
            4,
            make_csv_body("of unknown hall,1,5,5,5,5"),
        ),
        (alpha_prefix + "2026-02-30.csv", 40, make_csv_body("of bad name,1,5,5,5,5")),
        (alpha_prefix + "2026-03-22.CSV", 40, make_csv_body("ignored,1,5,5,5,5")),
        ("_x_2026-03-22.csv", 41, make_csv_body("of bad name,1,5,5,5,5")),
    ]
    return with_row_ids(
        (name, make_timestamp(hours), body) for name, hours, body in files
    )


def _build_saved_pages() -> list[tuple]:
    alpha_title = "2026/03/21 Alpha_7 100%"
    valid_rows = [
        ['<a href="#">ﾎﾟﾎﾟﾗﾝ</a>', 1, "7,000", "<span>+1,200</span>", 30, 25],
        [" ポポランA\n", 8, 1, -2, 3, 4],
    ]
    html_entity_rows = [[5, "a, &quot;b&quot;", "ポポラン&lt;&amp;amp;", 2]]
    pages = [
        (1, make_page_html(alpha_title, valid_rows[:1])),
        (9, make_page_html(alpha_title, valid_rows + valid_rows)),
        (
            9,
            make_page_html(
                alpha_title,
                [*valid_rows, ["", 9, 1, 1, 1, 1], ["ポポランA", 10, 1, 1, 1, 1]],
            ),
        ),
        (20, make_page_html(alpha_title, [["ポポランA", 1, "-", 1, 1, 1]])),
        (4, make_page_html(alpha_title, valid_rows)),
        (
            3,
            make_page_html(
                "2026/03/22 Alpha_7 100%",
                html_entity_rows,
                ["RB", "メモ", "機種名", "台番号"],
            ),
        ),
        (3, make_page_html("2026/03/23 Alpha_7 100%", [["ポポランA", 1, 2]])),
        (3, make_page_html("2026/03/20 Alpha_7 100%", [])),
        (
            3,
            make_page_html(
                "2026/03/19 Alpha_7 100%", [[1, 2, 3, 4, 5]], PAGE_HEADERS[1:]
            ),
        ),
        (3, make_page_html("2026/13/45 A &amp; B", valid_rows)),
        (3, make_page_html("please wait", valid_rows)),
        (3, None),
    ]
    urls = [
        "2026-3-21-alpha-7-%e3-data-data/#top",
        "2026-03-22-x-data/",
        "list/?hall=1",
    ]
    return with_row_ids(
        ("北県", f"https://halldata.example/{urls[n % 3]}", make_timestamp(hours), html)
        for n, (hours, html) in enumerate(pages)
    )


def _build_unit_lists() -> list[tuple]:
    edge_case_lines = [
        "1 5000 20 20 +750 1/250.0 1/250 --",
        "　2\t0\n0 0 0 -- -- 1/.5 ",
        None,
        "",
        "3 1 1 1",
        "x 1 1 1 1 1 1 1",
    ]
    duplicate_lines = [f"{unit % 9} {unit} 0 0 0 -- -- --" for unit in range(2, 10)] * 2
    duplicated_row = (
        1,
        1,
        parse_date("2026-03-10"),
        make_timestamp(1),
        None,
        edge_case_lines,
    )
    return [
        duplicated_row,
        duplicated_row,
        (2, 1, parse_date("2026-03-10"), make_timestamp(1), "ﾎﾟﾎﾟﾗﾝ", duplicate_lines),
        (3, 1, parse_date("2026-03-11"), make_timestamp(2), "x", None),
        (4, 42, parse_date("2026-03-11"), make_timestamp(2), "x", []),
    ]


def write_edge_case_tables(folder: Path) -> str:
    results = _build_results()
    labels = [(row[1], row[3], row[4], row[0] % 7) for row in results[:400]]
    return write_tables(
        folder,
        prefectures=[(1, "北県"), (2, "南県")],
        halls=HALLS,
        models=MODELS,
        results=results,
        area_maps=_build_area_maps(),
        model_specs=_build_model_specs(),
        model_aliases=[
            ("ﾎﾟﾎﾟﾗﾝ", "ポポランA"),
            ("other", "OTHER"),
            ("OTHER", "Other"),
            ("ポポラン𠮷", "ポポラン吉"),
        ],
        drop_files=_build_drop_files(),
        saved_pages=_build_saved_pages(),
        unit_lists=_build_unit_lists(),
        setting_labels=[
            *labels,
            *labels[:50],
            *((*row[:3], 6) for row in labels[50:90]),
            (None, 1, None, 5),
        ],
        hall_worklist=with_row_ids(
            [
                ("北県", "Alpha_7 100%", 1, 5, None),
                ("北県", "Alpha_7 100%", 3, 9, 2),
                ("北県", ' "Beta", & Co ', 0, 3, -1),
                ("南県", "ＧＡＭＭＡ", 9570, 2**63 - 1, 3),
                ("南県", "alpha", 1, 1, None),
                ("南県", "alpha", 1, 0, None),
                ("東県", "Alpha_7 100%", 1, 1, None),
                (None, "ALPHA_", 2**63 - 1, 1, None),
                (None, "ｇａｍｍａ", 1, 1, None),
                (None, "a%7", 1, 1, None),
                ("", "PREFECTURE", 4, 2, None),
                (None, "", 1, 1, None),
            ]
        ),
    )
