"""Tests for cost file ingestion, style code normalization, resumable imports and cost reports."""

import io
import json
import zipfile

import pytest

from tests.shop import (
    HOUR,
    all_values,
    make_cost_row,
    drop_file,
    make_feed_row,
    landed,
    make_line_item,
    make_list_rows,
    order,
    read_export_text,
    values,
    make_variant,
)
from tillbook.plans.costs import imports, reports
from tillbook.plans.costs.imports import (
    cost_import,
    cost_import_resume,
    cost_sheet_normalization,
)
from tillbook.plans.defaults import RUN_AT
from tillbook.plans.ingest.files import cost_files_ingest
from tillbook.sources.tables import Tables

SKUS = ("2784-007-34B", "2784-007-34D", "2784-007-34DD", "2784-007")
VARIANTS = [make_variant(number, sku=sku) for number, sku in enumerate(SKUS)]


def make_workbook(rows_xml: str) -> bytes:
    """Build an XLSX workbook whose first sheet is stored second, with shared-string headers."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    header_cells = "".join(f'<c t="s"><v>{index}</v></c>' for index in range(4))
    parts = {
        "workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>'
        '<sheet sheetId="2" r:id="b"/><sheet sheetId="1" r:id="a"/></sheets></workbook>',
        "_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="sheet1.xml"/>'
        '<Relationship Id="b" Target="/xl/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{rels_ns}/sharedStrings" Target="texts.xml"/></Relationships>',
        "texts.xml": f"<sst {main_xmlns}><si><t>COST</t></si><si><r><t>STY</t></r><r><t>LE</t></r></si>"
        "<si><t>CLRCDE</t><rPh><t>hint</t></rPh></si><si><t>DIM</t></si></sst>",
        "sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "sheet2.xml": f"<worksheet {main_xmlns}>"
        f"<sheetData><row>{header_cells}</row>{rows_xml}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def test_style_normalization_applies_each_rule_once_in_order(shop):
    styles = dict.fromkeys(("W2784", "2784W", "2784WC", "2784WCW", " 2784-2\t"), "2784")
    styles |= {"2784-1F": "2784-5", "2784-2FW": "2784-5", "2784-1-2F": "2784-1-5"}
    styles |= {"WW27": "W27", "2784-3": "2784-3", "w27": "w27"}
    shop.store(
        cost_sheet=[make_cost_row(style, "7", None, "1.00005") for style in styles]
    )
    rows = values(shop.report(cost_sheet_normalization), "seq", "style_color", "cost")
    assert [row[1:] for row in rows] == [
        (f"{style}-007", "1.0001") for style in styles.values()
    ]


def test_cost_ingest_reads_cells_as_strings_and_quarantines_invalid_files(shop):
    workbook = make_workbook(
        '<row><c r="A2"><v>4.10</v></c><c r="C2"><v>7</v></c></row><row/>'
        '<row><c r="B4" t="inlineStr"><is><t> W1 </t></is></c></row>'
        '<row><c r="AB5"><v>1</v></c></row>'
    )
    csv_text = (
        'DIM,COST,STYLE,CLRCDE,SIZE\r\n,,,,\r\nD,"4,10","é\n""x""",007,M\r\nB\r\n'
    )
    # The last three files are intentionally corrupt.
    files = {
        "a.XLSX": workbook,
        "b.csv": csv_text.encode(),
        "c.csv": b"STYLE,CLRCDE,COST,DIM\n",
        "d.csv": b"STYLE,CLRCDE,COST,dim\n1,2,3,4\n",
        "csv": b"",
        "f.xlsx": workbook[:-30],
        "g.csv": b"STYLE,CLRCDE,COST,DIM\n\xc3",
        "h.csv": None,
    }
    shop.store(
        landed_files=[
            landed("cost_file", file_name=name, content=files[name]) for name in files
        ]
    )
    result_df = shop.run(cost_files_ingest)
    null_fields = (None,) * 4
    assert values(result_df, *result_df.columns) == [
        (1, 1, "ok", None, "7", None, "4.10"),
        (1, 2, "ok", " W1 ", None, None, None),
        (1, 3, "ok", *null_fields),
        (2, 1, "ok", 'é\n"x"', "007", "D", "4,10"),
        (2, 2, "ok", None, None, "B", None),
        (4, 0, "missing_column", *null_fields),
        (5, 0, "unsupported_format", *null_fields),
        *((file_id, 0, "unreadable", *null_fields) for file_id in (6, 7, 8)),
    ]
    assert shop.table(cost_files_ingest, "quarantine").count() == 5
    sheet_df = Tables(shop.spark, str(shop.path(cost_files_ingest, "")))["cost_sheet"]
    assert [size for _, size in values(sheet_df, "seq", "size")] == [
        None,
        None,
        None,
        "M",
        None,
    ]


def test_import_queues_updates_exports_unmatched_rows_and_is_idempotent(shop):
    shop.store(catalog_variants=VARIANTS)
    csv_text = "STYLE,CLRCDE,DIM,COST\nW2784,7,,1\n2784W,7,D,2.5\n2784,7,B,TBD\nW9-1F,1,Z, 4.10\n"
    input_dir = drop_file(shop.root / "drop/spring.csv", csv_text)
    costs = values(
        shop.run(cost_import, cost_files=input_dir), "inventory_item_id", "cost"
    )
    assert costs == [("i0", "1.0000"), ("i1", "2.5000"), ("i2", "2.5000")]
    assert json.loads(values(shop.requests(), "payload")[1]) == {
        "id": "i1",
        "input": {"cost": 2.5},
    }
    assert values(shop.table(cost_import, "quarantine"), "cost", "reason") == [
        ("TBD", "bad_cost")
    ]
    assert read_export_text(
        shop.path(cost_import, "not_found.csv/file_name=spring.csv")
    ) == ("CUSTNO,CUSTNM,STYLE,CLRCDE,SIZE,DIM,COST,GSELL,NSELL\n,,9-5,001,,Z,4.10,,\n")
    assert shop.run(cost_import, cost_files=input_dir, run_at=RUN_AT + HOUR).isEmpty()
    assert shop.requests().count() == 3


def test_import_fails_on_missing_column(shop):
    input_dir = drop_file(shop.root / "drop/short.csv", "STYLE,CLRCDE,COST\n1,2,3\n")
    with pytest.raises(ValueError, match="short.csv is refused: missing_column"):
        shop.run(cost_import, cost_files=input_dir)


def cost_file(filler_rows: int, last_row: bytes = b"") -> bytes:
    """Build a CSV with an unescaped quote, a quoted newline, empty rows and 20-byte filler rows."""
    header = "\N{BYTE ORDER MARK}COST,CUSTNM,DIM,STYLE,CLRCDE\r\n".encode()
    edge_case_rows = b'1,5" wide\r\n,,\r\n\r\n2,"a\n""b"""\n'
    return header + edge_case_rows + b"3.25,,D,2784-1F,007\n" * filler_rows + last_row


@pytest.mark.parametrize("filler_rows", [3, 2**20])
def test_csv_validation_is_independent_of_file_size(shop, filler_rows):
    drop_file(shop.root / "drop/z.CSV", cost_file(filler_rows), RUN_AT - 2 * HOUR)
    drop_file(
        shop.root / "drop/a.xlsx",
        make_workbook("<row><c><v>99</v></c></row>"),
        RUN_AT - HOUR,
    )
    # The last row is intentionally invalid UTF-8.
    input_dir = drop_file(
        shop.root / "drop/bad.csv", cost_file(filler_rows, b"4,,,\xe9")
    )
    shop.run(cost_files_ingest, folder=input_dir)
    quarantined = values(
        shop.table(cost_files_ingest, "quarantine"), "file_name", "status"
    )
    assert quarantined == [("bad.csv", "unreadable")]
    sheet_df = shop.table(cost_files_ingest, "cost_sheet.parquet")
    assert values(sheet_df.filter("style IS NULL"), "seq", "cost", "custnm") == [
        (1, "1", '5" wide'),
        (2, "2", 'a\n"b"'),
        (filler_rows + 3, "99", None),
    ]


def test_second_resume_queues_no_new_requests(shop):
    shop.store(
        catalog_variants=VARIANTS,
        cost_sheet=[make_cost_row("2784", "7", dim, "3") for dim in "BDDZ"],
        control_lines=make_list_rows(
            "cost_progress", " costs.csv,2784-007,B", "other.csv,2784-007,D"
        ),
    )
    first_run_rows = values(
        shop.run(cost_import_resume), "dim", "status", "items_updated"
    )
    assert first_run_rows == [
        ("B", "skipped", 0),
        ("D", "done", 2),
        ("Z", "not_found", 0),
    ]
    rerun_df = shop.run(cost_import_resume, run_at=RUN_AT + HOUR)
    assert values(rerun_df, "status") == ["not_found", "skipped", "skipped"]
    assert values(shop.requests(), "subject_id") == ["i1", "i2"]


def test_unmatched_rows_are_exported_with_normalized_keys_and_raw_cost(shop):
    rows = [
        ("W9-1F", "1", None, " 4.105"),
        ("9", "A-B", " D", "1"),
        ("9", "1", "", "TBD"),
    ]
    shop.store(
        catalog_variants=VARIANTS,
        cost_sheet=[make_cost_row(*row) for row in [*rows, ("2784", "7", "B", "1")]],
    )
    assert values(shop.run(imports.cost_not_found), "sheet_seq", "size") == [
        (1, ""),
        (2, ""),
    ]
    export_text = read_export_text(
        shop.path(imports.cost_not_found, "not_found.csv/file_name=costs.csv")
    )
    assert export_text.splitlines()[1:] == [",,9-5,001,,,4.105,,", ",,9-A,B,,D,1,,"]


def test_dim_d_conflicts_with_dd_only_within_same_file(shop):
    rows = [
        ("DD", "5"),
        ("D", "4.1"),
        ("D", "4.10"),
        ("B", "1"),
        ("B", "2", "other.csv"),
    ]
    shop.store(
        catalog_variants=VARIANTS,
        cost_sheet=[make_cost_row("2784", "7", *row) for row in rows],
    )
    assert all_values(shop.report(imports.cost_conflicts)) == [
        ("costs.csv", "i2", 3, 2, "4.1000", "5.0000", "4.1000")
    ]


def test_inventory_valuation_uses_erp_quantities(shop):
    shop.store(
        catalog_variants=[
            make_variant(1, "001", sku="27-007-M"),
            make_variant(2, "002", sku="27-007-L", product_id="p1"),
            make_variant(3, "003", sku="27-007-M"),
        ],
        stock_feed=[make_feed_row("001", "10"), make_feed_row("003", "-4")],
        cost_sheet=[make_cost_row("27", "7", "M", "2.505")],
    )
    assert all_values(shop.report(reports.inventory_valuation)) == [
        ("p1", 2, 13, 3, "25.0500"),
        ("p3", 1, 0, 0, "0.0000"),
    ]


def test_gross_margin_ranks_ties_equally_and_is_null_outside_cost_currency(shop):
    lines = [
        make_line_item("1", 2, discounts=[6]),
        make_line_item("2"),
        make_line_item("3"),
        make_line_item("4"),
        make_line_item("3", 0),
    ]
    shop.store(
        shop_orders=[
            order(1),
            order(1, lines=lines),
            order(2, currency="EUR", lines=lines[1:2]),
        ],
        catalog_variants=[make_variant(n, sku=f"{n}-007-M") for n in (1, 2, 3, 4)],
        cost_sheet=[
            make_cost_row(style, "7", "M", cost) for style, cost in ("14", "24", "39")
        ],
    )
    assert all_values(shop.report(reports.gross_margin_by_style)) == [
        ("EUR", "2-007", 1, "10.00", "4.0000", None, None),
        ("USD", "1-007", 2, "14.00", "8.0000", "6.0000", 1),
        ("USD", "2-007", 1, "10.00", "4.0000", "6.0000", 1),
        ("USD", "3-007", 1, "10.00", "9.0000", "1.0000", 3),
    ]


def test_uncosted_variants_report_missing_cost_reason(shop):
    skus = [" ", "27-007", "27-007-L", "28-007-M", "27-007-M"]
    shop.store(
        catalog_variants=[
            make_variant(number, sku=sku) for number, sku in enumerate(skus)
        ],
        cost_sheet=[
            make_cost_row("27", "7", "M", "2"),
            make_cost_row("28", "7", "M", "TBD"),
        ],
    )
    assert values(shop.report(reports.uncosted_variants), "variant_id", "reason") == [
        ("v0", "no_sku"),
        ("v1", "malformed_sku"),
        ("v2", "size_not_listed"),
        ("v3", "style_not_listed"),
    ]
