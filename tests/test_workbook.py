"""The workbook reader on small .xlsx files written here: shared strings,
inline strings, booleans, numbers, sparse cells and a first sheet that is
not the first part in the archive."""

import os
import zipfile

from aforo.sources.workbook import read_first_sheet, read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def write_book(path, sheets):
    """sheets: list of (name, part file name, sheet xml body)."""
    book = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _, _) in enumerate(sheets))
    rels = "".join(
        f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="worksheets/{part}"/>' for i, (_, part, _) in enumerate(sheets)
    )
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{book}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        z.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{MAIN}"><si><t>Estación</t></si><si><t>Precipitación</t></si><si><r><t>Sopó</t></r><r><t> Sur</t></r></si></sst>',
        )
        for _, part, body in sheets:
            z.writestr(f"xl/worksheets/{part}", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')


FIRST = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>ok</t></is></c></row>'
    '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>12.5</v></c><c r="C2" t="b"><v>1</v></c></row>'
    '<row r="4"><c r="A4" t="inlineStr"><is><t>Tocancipá</t></is></c><c r="C4" t="b"><v>0</v></c></row>'
)
OTHER = '<row r="1"><c r="A1" t="inlineStr"><is><t>notes</t></is></c></row>'


def test_read_first_sheet(tmp_folder):
    path = os.path.join(tmp_folder, "book.xlsx")
    write_book(path, [("Datos", "sheet2.xml", FIRST), ("Notas", "sheet1.xml", OTHER)])
    with open(path, "rb") as f:
        sheet, names, rows = read_first_sheet(f.read())
    assert sheet == "Datos" and names == ["Datos", "Notas"]
    assert rows == [["Estación", "Precipitación", "ok"], ["Sopó Sur", "12.5", "TRUE"], ["Tocancipá", None, "FALSE"]]


def test_read_workbooks_folder(spark, tmp_folder):
    write_book(os.path.join(tmp_folder, "a.xlsx"), [("Datos", "sheet1.xml", FIRST)])
    write_book(os.path.join(tmp_folder, "b.xlsx"), [("Hoja", "sheet1.xml", OTHER)])
    open(os.path.join(tmp_folder, "skip.txt"), "w").write("not a workbook")
    out = read_workbooks(spark, tmp_folder).collect()
    by_file = {}
    for r in out:
        by_file.setdefault(os.path.basename(r["path"]), []).append((r["sheet"], r["row"], r["values"]))
    assert sorted(by_file) == ["a.xlsx"]
    assert sorted(by_file["a.xlsx"], key=lambda t: t[1]) == [
        ("Datos", 1, {"Estación": "Sopó Sur", "Precipitación": "12.5", "ok": "TRUE"}),
        ("Datos", 2, {"Estación": "Tocancipá", "Precipitación": None, "ok": "FALSE"}),
    ]


STYLES = (
    f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy;@"/>'
    '<numFmt numFmtId="165" formatCode="0.0 &quot;days&quot;"/><numFmt numFmtId="166" formatCode="[Red]#,##0"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="166"/></cellXfs></styleSheet>'
)
DATED = (
    '<row r="1"><c r="A1" t="inlineStr"><is><t>fecha</t></is></c><c r="B1" t="inlineStr"><is><t>lluvia</t></is></c>'
    '<c r="C1" t="inlineStr"><is><t> lluvia </t></is></c></row>'
    '<row r="2"><c r="A2" s="1"><v>45322</v></c><c r="B2" s="3"><v>45322</v></c><c r="C2" s="4"><v>7</v></c><c r="E2" s="2"><v>45322.25</v></c></row>'
    '<row r="3"><c r="A3" s="1"><v>59</v></c><c r="B3"><v>1</v></c><c r="C3" s="1"><v>0.5</v></c><c r="E3" s="1"><v>1e99</v></c></row>'
)


def test_dates_repeated_headers_and_cells_beyond_the_header(spark, tmp_folder):
    path = os.path.join(tmp_folder, "dated.xlsx")
    write_book(path, [("Datos", "sheet1.xml", DATED)])
    with zipfile.ZipFile(path, "a") as z:
        z.writestr("xl/styles.xml", STYLES)
    first, second = (r["values"] for r in read_workbooks(spark, tmp_folder).orderBy("row").collect())
    assert first == {"fecha": "2024-01-31", "lluvia": "45322", "lluvia.1": "7", "column_4": None, "column_5": "2024-01-31 06:00:00"}
    assert second == {"fecha": "1900-02-28", "lluvia": "1", "lluvia.1": "12:00:00", "column_4": None, "column_5": "1e99"}
