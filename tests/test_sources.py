"""Readers: ';' files with a declared schema, workbooks decoded on executors, file routing."""

from __future__ import annotations

import zipfile
from datetime import datetime
from ledgerline.sources.routing import list_folder, route_files
from ledgerline.sources.workbooks import read_blacklist_workbooks, read_terminal_workbooks
from ledgerline.sources.xlsx import decode_sheet

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
R_NS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _workbook(path, sheet_name, rows_xml, shared=()):
    """A hand-written workbook: one sheet, a date style (index 1), optional shared strings."""
    sst = "".join(f"<si>{s}</si>" for s in shared)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {NS} {R_NS}><sheets><sheet name="other" sheetId="1" r:id="rId9"/>'
                                       f'<sheet name="{sheet_name}" sheetId="2" r:id="rId1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="rId1" Target="worksheets/data.xml" Type="worksheet"/>'
                    '<Relationship Id="rId9" Target="worksheets/other.xml" Type="worksheet"/></Relationships>')
        zf.writestr("xl/styles.xml", f'<styleSheet {NS}><numFmts count="1"><numFmt numFmtId="164" '
                                     f'formatCode="dd/mm/yyyy"/></numFmts><cellXfs count="3"><xf numFmtId="0"/>'
                                     f'<xf numFmtId="14"/><xf numFmtId="164"/></cellXfs></styleSheet>')
        zf.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
        zf.writestr("xl/worksheets/other.xml", f'<worksheet {NS}><sheetData><row r="1"><c r="A1" t="inlineStr">'
                                               f'<is><t>wrong sheet</t></is></c></row></sheetData></worksheet>')
        zf.writestr("xl/worksheets/data.xml", f"<worksheet {NS}><sheetData>{rows_xml}</sheetData></worksheet>")


def _inline(ref, text):
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def test_decode_sheet_cells(tmp_path):
    path = tmp_path / "terminals_01032024_00.xlsx"
    rows = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" s="1"><v>45352</v></c></row>'
            '<row r="3"><c r="B3" t="s"><v>1</v></c><c r="D3"><v>12.5</v></c><c r="E3" s="2"><v>45293</v></c></row>')
    _workbook(path, "terminals", rows, shared=("<t>A0001</t>", "<r><t>Мос</t></r><r><t>ква</t></r>"))
    got = list(decode_sheet(path.read_bytes(), "terminals"))
    assert got == [(1, ["A0001", None, "45352"], ["text", None, "date"]),
                   (3, [None, "Москва", None, "12.5", "45293"], [None, "text", None, "number", "date"])]


def test_terminal_workbooks(spark, tmp_path):
    # Made-up terminals for the test.
    header = '<row r="1">' + "".join(_inline(f"{c}1", h) for c, h in zip("ABCD", ["id", "type", "city", "addr"])) + "</row>"
    body = ('<row r="2">' + _inline("A2", "A001") + _inline("B2", "ATM") + _inline("C2", "Казань")
            + _inline("D2", " ул. Ленина,  1 ") + "</row>"
            '<row r="3">' + _inline("A3", "P002") + _inline("B3", "POS") + _inline("D3", "   ") + "</row>")
    for day in ("01032024", "02032024"):
        _workbook(tmp_path / f"terminals_{day}_00.xlsx", "terminals", header + body)
    (tmp_path / "notes.txt").write_text("not a workbook")
    got = sorted(tuple(r) for r in read_terminal_workbooks(spark, str(tmp_path)).collect())
    assert got == sorted([
        ("A001", "ATM", "Казань", " ул. Ленина,  1 ", "terminals_01032024_00.xlsx"),
        ("P002", "POS", None, None, "terminals_01032024_00.xlsx"),
        ("A001", "ATM", "Казань", " ул. Ленина,  1 ", "terminals_02032024_00.xlsx"),
        ("P002", "POS", None, None, "terminals_02032024_00.xlsx"),
    ])


def test_blacklist_workbook_dates(spark, tmp_path):
    # Made-up passports for the test.
    rows = ('<row r="1">' + _inline("A1", "date") + _inline("B1", "passport") + "</row>"
            '<row r="2"><c r="A2" s="1"><v>45293</v></c>' + _inline("B2", "1000 000001") + "</row>"
            '<row r="3"><c r="A3"><v>45352</v></c>' + _inline("B3", "1000 000002") + "</row>"
            '<row r="4">' + _inline("A4", "2024-01-05 00:00:00") + _inline("B4", "1000 000003") + "</row>"
            '<row r="5">' + _inline("A5", "07.03.2023") + "</row>"
            '<row r="6">' + _inline("A6", "n/a") + _inline("B6", "1000 000005") + "</row>")
    _workbook(tmp_path / "passport_blacklist_01032024_00.xlsx", "blacklist", rows)
    got = sorted((r.passport or "", r.entry_dt) for r in read_blacklist_workbooks(spark, str(tmp_path)).collect())
    assert got == sorted([("1000 000001", datetime(2024, 1, 2)), ("1000 000002", datetime(2024, 3, 1)),
                          ("1000 000003", datetime(2024, 1, 5)), ("", datetime(2023, 3, 7)),
                          ("1000 000005", None)])


def test_routing_by_prefix(spark, tmp_path):
    for name in ("transactions_01032024_00.txt", "terminals_01032024_00.xlsx",
                 "passport_blacklist_01032024_00.xlsx", "Transactions_x.txt", "readme.md"):
        (tmp_path / name).write_text("x")
    got = sorted(tuple(r) for r in route_files(list_folder(spark, str(tmp_path))).collect())
    assert got == [("passport_blacklist_01032024_00.xlsx", "passports"),
                   ("terminals_01032024_00.xlsx", "terminals"),
                   ("transactions_01032024_00.txt", "transactions")]


def test_drop_folder_reads_every_present_feed(spark, tmp_path):
    from ledgerline.sources.drop_folder import read_drop_folder
    # Made-up files for the test: two transaction files and one terminal workbook, no passport list.
    for day in ("01032024", "02032024"):
        (tmp_path / f"transactions_{day}_00.txt").write_text(
            "transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal\n"
            f"{day};2024-03-01 10:00:00;1,00;4000 0000 0000 0001;PAYMENT;SUCCESS;T1\n", encoding="utf-8")
    header = '<row r="1">' + "".join(_inline(f"{c}1", h) for c, h in zip("ABCD", ["id", "t", "c", "a"])) + "</row>"
    _workbook(tmp_path / "terminals_01032024_00.xlsx", "terminals",
              header + '<row r="2">' + _inline("A2", "A001") + "</row>")
    feeds = read_drop_folder(spark, str(tmp_path))
    assert feeds.passports is None
    assert sorted(r.file_name for r in feeds.transactions.collect()) == [
        "transactions_01032024_00.txt", "transactions_02032024_00.txt"]
    assert [r.terminal_id for r in feeds.terminals.collect()] == ["A001"]
