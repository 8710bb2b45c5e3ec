"""Workbook decoding on workbooks written by the test itself."""

import datetime as dt
import io
import zipfile

from giftlens.jobs.workbooks import features_from_workbooks
from giftlens.plans.features import feature_columns
from giftlens.sources.schemas import LEDGER_WORKBOOKS_SCHEMA
from giftlens.sources.workbooks import decode_workbooks, read_first_sheet, split_decoded

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _xlsx(rows_xml: str, shared: list[str], extra_sheet: bool = False) -> bytes:
    sheets = '<sheet name="ledger" sheetId="1" r:id="rId1"/>'
    rels = ('<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
            'worksheet" Target="worksheets/sheet1.xml"/>')
    if extra_sheet:
        sheets += '<sheet name="notes" sheetId="2" r:id="rId3"/>'
        rels += ('<Relationship Id="rId3" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
                 'relationships/worksheet" Target="worksheets/sheet2.xml"/>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f"<workbook {NS} {RNS}><sheets>{sheets}</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f"{rels}</Relationships>")
        sst = "".join(f'<si><t xml:space="preserve">{s}</t></si>' for s in shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {NS}><sheetData>{rows_xml}</sheetData></worksheet>")
        if extra_sheet:
            z.writestr("xl/worksheets/sheet2.xml",
                       f'<worksheet {NS}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>x</t></is></c>'
                       "</row></sheetData></worksheet>")
    return buf.getvalue()


HEADER = ["donor_id", "receipt_id", "date_raw", "amount", "campaign", "payment"]


def _header_row(order):
    cells = "".join(f'<c r="{col}1" t="s"><v>{HEADER.index(h)}</v></c>' for col, h in order)
    return f'<row r="1">{cells}</row>'


def test_shared_inline_and_absent_cells():
    shared = HEADER + ["109/01/02", "一般 "]
    rows = (
        _header_row([("A", "donor_id"), ("B", "receipt_id"), ("C", "date_raw"), ("D", "amount"),
                     ("E", "campaign"), ("F", "payment")])
        + '<row r="2"><c r="A2"><v>100001</v></c><c r="B2" t="inlineStr"><is><t>R-1</t></is></c>'
        '<c r="C2" t="s"><v>6</v></c><c r="D2"><v>250.5</v></c><c r="E2" t="s"><v>7</v></c></row>'
        '<row r="4"><c r="C4" t="inlineStr"><is><r><t>110/</t></r><r><t>3/7</t></r></is></c></row>'
        '<row r="5"></row>'
    )
    got = read_first_sheet(_xlsx(rows, shared, extra_sheet=True))
    assert [r for r, _ in got] == [2, 4]  # row 5 has no cell
    first = got[0][1]
    assert first["donor_id"] == ("number", "100001") and first["campaign"] == ("text", "一般 ")
    assert "payment" not in first
    assert got[1][1] == {"date_raw": ("text", "110/3/7")}


def test_columns_matched_by_header_and_bad_files_listed(spark):
    shared = HEADER + ["110/01/01"]
    rows = (
        _header_row([("A", "amount"), ("B", "date_raw"), ("C", "donor_id")])
        + '<row r="2"><c r="A2"><v>99</v></c><c r="B2" t="s"><v>6</v></c><c r="C2"><v>7</v></c></row>'
    )
    good = _xlsx(rows, shared)
    # Deliberately corrupted upload, made up for the test.
    broken = b"PK\x03\x04 not really a workbook"
    when = dt.datetime(2021, 1, 1)
    df = spark.createDataFrame([(1, "a.xlsx", when, good), (2, "b.xlsx", when, broken)], LEDGER_WORKBOOKS_SCHEMA)
    rows_df, bad = split_decoded(decode_workbooks(df, partitions=2))
    got = rows_df.collect()
    assert len(got) == 1
    r = got[0]
    assert (r.file_id, r.sheet_row, r.donor_id, r.amount, r.date_raw, r.receipt_id) == (1, 2, 7, 99.0, "110/01/01", None)
    assert [b.file_id for b in bad.collect()] == [2]


def test_empty_cells_make_a_row_and_reading_aids_are_no_text():
    aid = '<is><t>東京</t><rPh sb="0" eb="2"><t>トウキョウ</t></rPh><phoneticPr fontId="1"/></is>'
    rows = (
        _header_row([("A", "donor_id"), ("B", "campaign")])
        + '<row r="2"><c r="A2"/><c r="B2"/></row>'
        + f'<row r="3"><c r="B3" t="inlineStr">{aid}</c></row>'
    )
    assert read_first_sheet(_xlsx(rows, HEADER)) == [(2, {}), (3, {"campaign": ("text", "東京")})]


# Gifts made up for the test: several donors, days with two gifts, one too small and one without a donor.
GIFTS = [
    (1, "109/01/05", 100, "109-Food", "Card-x"), (2, "109/01/05", 50, "109-Food", "Bank"), (1, "109/01/05", 300, "109-Care", "Bank"),
    (1, "109/02/07", 120, "109-Care", "Card-y"), (3, "109/02/09", 5, "109-Food", "Bank"), (2, "109/03/01", 70, "109-Care", "Card-x"),
    (None, "109/03/02", 70, "109-Care", "Card-x"), (1, "109/03/09", 80, "109-Food", "Bank"), (2, "109/04/01", 60, "109-Food", "Card-x"),
]


def _workbook(gifts):
    shared = HEADER + [x for _, date, _, campaign, payment in gifts for x in (date, campaign, payment)]
    rows = _header_row([("A", "donor_id"), ("B", "date_raw"), ("C", "amount"), ("D", "campaign"), ("E", "payment")])
    for i, (donor, _, amount, _, _) in enumerate(gifts):
        text = "".join(f'<c r="{c}{i + 2}" t="s"><v>{len(HEADER) + 3 * i + j}</v></c>' for j, c in enumerate("BDE"))
        rows += f'<row r="{i + 2}">' + (f'<c r="A{i + 2}"><v>{donor}</v></c>' if donor else "") + f'<c r="C{i + 2}"><v>{amount}</v></c>{text}</row>'
    return _xlsx(rows, shared)


def test_features_do_not_depend_on_how_lines_are_spread_over_workbooks(spark, scratch):
    day = lambda n: dt.datetime(2021, 1, n)
    one = [(7, "all.xlsx", day(1), _workbook(GIFTS))]
    # The first part is uploaded twice, and one upload is no workbook at all.
    three = [(1, "a.xlsx", day(3), _workbook(GIFTS[:4])), (2, "b.xlsx", day(2), _workbook(GIFTS[4:6])), (4, "c.xlsx", day(5), _workbook(GIFTS[6:])),
             (3, "a.xlsx", day(9), _workbook(GIFTS[:4])), (5, "d.xlsx", day(9), b"not a workbook")]
    same = [c for c in feature_columns() if c != "row_id"]
    tables = [features_from_workbooks(spark.createDataFrame(w, LEDGER_WORKBOOKS_SCHEMA), f"{scratch}/{len(w)}") for w in (one, three)]
    first, second = [sorted(t.select(*same).collect(), key=lambda r: r[:2]) for t in tables]
    assert first == second and [(r.donor_id, r.freq) for r in first] == [(1, 3)] * 3 + [(2, 3)] * 3
    assert first[0].amount == 200 and first[0].campaign == "109-Food" and first[1].last_donation_interval == 33
    lines = {(r.donor_id, r.donation_date.month): (r.file_id, r.sheet_row) for r in tables[1].collect()}
    assert lines[(1, 1)] == (1, 2) and lines[(2, 3)] == (2, 3) and lines[(2, 4)] == (4, 4)
    listed = lambda name: [tuple(r) for r in spark.read.parquet(f"{scratch}/5/{name}/v*").collect()]
    assert listed("skipped") == [(3, "a.xlsx", 1)] and [r[0] for r in listed("unreadable")] == [5]
