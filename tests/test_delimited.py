"""CSV files with different headers, and damaged record pages. All rows are made up."""

import json
import os
import random

from aforo.sources.delimited import read_damaged_pages, read_headed_csv, read_record_pages

TYPES = {"code": "string", "volume": "double", "day": "date"}


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_each_file_has_its_own_columns(spark, tmp_folder):
    write(tmp_folder, "a.csv", "code,volume\nE1,1.5\nE2,bad\n")
    write(tmp_folder, "b b+c.csv", "volume,code\n2.5,E3\n")
    write(tmp_folder, "c.csv", '﻿"volume",remark,code,volume,day\r\n3.5,"x, y",E4,9,2024-01-31\r\n')
    write(f"{tmp_folder}/deeper", "d.csv", "remark\nnothing known\n")
    write(tmp_folder, "empty.csv", "")
    for multi_line in (True, False):
        rows = read_headed_csv(spark, tmp_folder, TYPES, multi_line=multi_line).collect()
        got = sorted([(r["code"], r["volume"], str(r["day"])) for r in rows], key=str)
        assert got == [("E1", 1.5, "None"), ("E2", None, "None"), ("E3", 2.5, "None"), ("E4", 3.5, "2024-01-31"), (None, None, "None")]


def test_whole_records_of_damaged_pages_are_kept(spark, tmp_folder):
    chosen = random.Random(1)
    texts = ["a", 'quote " and \\', "} {", "é\n", "", None]
    records = [{"code": f"E{i}", "note": chosen.choice(texts), "volume": i / 2} for i in range(40)]
    page = json.dumps(records, ensure_ascii=False)
    write(tmp_folder, "good.json", page)
    write(tmp_folder, "empty.json", "")
    cuts = {f"cut{n}.json": n for n in chosen.sample(range(1, len(page)), 25)}
    for name, n in cuts.items():
        write(tmp_folder, name, page[:n])
    write(tmp_folder, "noise.json", page.replace("}, {", "} ### {", 1))

    starts = [len(json.dumps(records[: i + 1], ensure_ascii=False)) - 1 for i in range(len(records))]
    whole = {name: sum(end <= n for end in starts) for name, n in cuts.items()} | {"noise.json": 40}
    types = {"code": "string", "note": "string", "volume": "double"}
    got = sorted((r["code"], r["note"] or "", r["volume"]) for r in read_record_pages(spark, tmp_folder, types).collect())
    kept = records + [r for n in whole.values() for r in records[:n]]
    assert got == sorted((r["code"], r["note"] or "", r["volume"]) for r in kept)

    damaged = {os.path.basename(r["path"]): r for r in read_damaged_pages(spark, tmp_folder, types).collect()}
    assert {name: r["records"] for name, r in damaged.items()} == whole
    assert "###" in damaged["noise.json"]["left"] and "E0" not in damaged["noise.json"]["left"]


def test_every_line_may_be_a_page(spark, tmp_folder):
    # Made-up records; the second page is cut off inside its last one.
    pages = [json.dumps([{"code": f"{page}-{i}", "note": "a\nb [{"} for i in range(3)]) for page in "abc"]
    write(tmp_folder, "log.json", "\n".join([pages[0], pages[1][:-9], "", pages[2]]) + "\n")
    types = {"code": "string", "note": "string"}
    got = sorted(tuple(r) for r in read_record_pages(spark, tmp_folder, types, by_line=True).collect())
    assert got == [(f"{page}-{i}", "a\nb [{") for page in "abc" for i in range(3) if (page, i) != ("b", 2)]
    damaged = read_damaged_pages(spark, tmp_folder, types, by_line=True).collect()
    assert [(os.path.basename(r["path"]), r["records"]) for r in damaged] == [("log.json", 2)]
