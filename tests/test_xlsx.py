"""Round-trip tests for every cell representation XLSX allows, using synthetic workbooks."""

import random
import re
from datetime import datetime, timedelta
from itertools import product
from string import ascii_uppercase
from xml.sax.saxutils import escape
from zipfile import ZipFile

from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from gradetrail.sources import xlsx
from tests.support import get_executed_plan, settings

COLUMNS = [
    "".join(letters)
    for size in (1, 2)
    for letters in product(ascii_uppercase, repeat=size)
]
FRAGMENTS = [
    *"ab &<>\"'\n\r\t\x01\x02é😀$\\",
    "_x0041_",
    "&amp;",
    "<row>",
    "</c>",
    "<!--",
    "-->",
]
EPOCH = datetime(1904, 1, 1)


class RandomCellWriter(random.Random):
    """Generates random cells, serializing each in one of the XML forms spreadsheet programs use."""

    def __init__(self, seed):
        super().__init__(seed)
        self.texts = [
            "".join(self.choices(FRAGMENTS, k=self.randrange(5))) for _ in range(200)
        ]

    def run(self, text):
        encoded = re.sub(
            r"[\x01\x02\r]|_(?=x)", lambda match: f"_x{ord(match[0]):04X}_", text
        )
        char_refs = "".join(
            self.choice(["&#{};", "&#x{:X};"]).format(ord(c)) for c in encoded
        )
        content = self.choice(
            [escape(encoded), escape(encoded), char_refs, f"<![CDATA[{encoded}]]>"]
        )
        return f'<t xml:space="preserve">{content}</t>' if text else "<t/>"

    def item(self, text):
        style = '<rPr><b/><color rgb="FF0000"/></rPr>'
        runs = "".join(
            f"<r>{style}{self.run(part)}</r>" for part in (text[:1], text[1:])
        )
        return self.choice([self.run(text), runs + '<rPh sb="0"><t>guide</t></rPh>'])

    def cell(self, address):
        number = self.randrange(len(self.texts))
        text = self.texts[number]
        timestamp = str(EPOCH + timedelta(days=number, hours=18))
        attributes, content, value = self.choice(
            [
                *[(['t="s"', 's="1"'], f"<v>{number}</v>", text)] * 4,
                (["t='inlineStr'"], f"<is>{self.item(text)}</is>", text),
                (['s = "1"'], f"\n <v>{number}.75</v>\n", timestamp),
                (['s="1"'], "<v>-1</v>", "-1"),
                (
                    ['t="n"', 'cm="1"'],
                    f'<f t="shared" si="0"/><v>{number}</v>',
                    str(number),
                ),
                (['t="str"'], "<f>A1&amp;B1</f><v>a&lt;b</v>", "a<b"),
                (
                    ['t="str"'],
                    self.choice(["<v>", '<v xml:space="preserve">']) + "é>b</v>",
                    "é>b",
                ),
                ([], "<v>7</v><extLst><ext><calc/></ext></extLst>", "7"),
                (['t="b"'], "<v>0</v>", "FALSE"),
                (['t="e"'], "<v>#N/A</v>", None),
                (['s="0"'], self.choice(["", "<v/>"]), None),
            ]
        )
        attributes = attributes + [f'r="{address}"'] * bool(address)
        start_tag = " ".join(["<c", *self.sample(attributes, len(attributes))])
        return f"{start_tag}>{content}</c>" if content else f"{start_tag}/>", value

    def rows(self, count):
        row_no = 0
        for _ in range(count):
            row_no += (step := self.choice([1, 1, 1, 3]))
            row_attrs = (
                f' spans="1:9" r="{row_no}"' if step > 1 or self.random() < 0.3 else ""
            )
            cells_xml = ""
            cells = []
            gaps = self.choice([[0], [0, 0, 1, 30]])
            for _ in range(self.randrange(8)):
                cells += [None] * (gap := self.choice(gaps))
                has_address = gap or self.random() < 0.5
                xml, value = self.cell(
                    f"{COLUMNS[len(cells)]}{row_no}" if has_address else ""
                )
                cells_xml += xml + self.choice(["", "", "<!-- <row> -->"])
                cells.append(value)
            yield (
                f"<row{row_attrs}>{cells_xml}</row>"
                if cells_xml
                else f"<row{row_attrs}/>"
            ), row_no, cells

    def write(self, path, count, prefix="", encoding="utf-8"):
        """Write a single-sheet workbook and return its expected cell values keyed by row number."""
        rows_xml, row_numbers, cells = zip(*self.rows(count), strict=True)
        anchor = '<controls><xdr:row xmlns:xdr="urn:drawing">3</xdr:row></controls><rowBreaks/>'
        shared_strings = "".join(f"<si>{self.item(text)}</si>" for text in self.texts)
        parts = {
            "workbook": '<workbook xmlns:r="urn:links"><workbookPr date1904="1"/>'
            '<sheets><sheet name="Data" r:id="id"/></sheets></workbook>',
            "styles": '<styleSheet><cellXfs><xf/><xf numFmtId="22"/></cellXfs></styleSheet>',
            "sharedStrings": f"<sst>{shared_strings}</sst>",
            "tab": f"<worksheet><cols/><sheetData>{''.join(rows_xml)}</sheetData>{anchor}</worksheet>",
        }
        tag_pattern = r"(<!\[CDATA\[.*?\]\]>|<!--.*?-->)|(</?)(?=\w+[\s/>])"
        with ZipFile(path, "w") as archive:
            rels_xml = '<Relationships><Relationship Id="id" Target="tab.xml"/></Relationships>'
            archive.writestr("xl/_rels/workbook.xml.rels", rels_xml)
            for name, xml in parts.items():
                xml = re.sub(
                    tag_pattern,
                    lambda match: match[1] or match[2] + prefix,
                    xml,
                    flags=re.DOTALL,
                )
                xml = re.sub(
                    r"(?=[\s>])", ' xmlns="urn:sheet" xmlns:x="urn:sheet"', xml, count=1
                )
                document = f'<?xml version="1.0" encoding="{encoding}"?>\r\n{xml}'
                archive.writestr(f"xl/{name}.xml", document.encode(encoding))
        return dict(zip(row_numbers, cells, strict=True))


def read(spark, folder):
    rows_by_file = {}
    for record in xlsx.read_workbooks(spark, str(folder), ["Data"]).collect():
        assert record.error is None
        if record.row_no is not None:
            rows = rows_by_file.setdefault(record.file_name, {})
            assert rows.setdefault(record.row_no, record) is record
    return {
        name: {row_no: row.cells for row_no, row in rows.items()}
        for name, rows in rows_by_file.items()
    }


def test_cells_round_trip_regardless_of_block_boundaries(spark, tmp_path):
    dialects = {
        "plain.xlsx": (),
        "prefixed.xlsx": ("x:",),
        "_wide 100%.xlsx": ("", "utf-16"),
    }
    expected = {
        name: RandomCellWriter(name).write(tmp_path / name, 400, *dialect)
        for name, dialect in dialects.items()
    }
    assert read(spark, tmp_path) == expected
    with settings(spark, {xlsx.BLOCK_CHARS_SETTING: "1500"}):
        assert read(spark, tmp_path) == expected


def test_parses_single_workbook_in_parallel_without_python_udfs(
    spark, tmp_path, monkeypatch
):
    RandomCellWriter(0).write(tmp_path / "large.xlsx", 2000)
    captured_dfs, materialize = [], xlsx.materialize

    def materialize_spy(df, **options):
        captured_dfs.append(df)
        return materialize(df, **options)

    monkeypatch.setattr(xlsx, "materialize", materialize_spy)
    with settings(spark, {xlsx.BLOCK_CHARS_SETTING: "5000"}):
        xlsx.read_workbooks(spark, str(tmp_path), ["Data"])

    partition_sizes = [
        count
        for _, count in captured_dfs[1].groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) > 1900 and max(partition_sizes) < 2000 / 4
    assert not re.search("Python|Arrow", get_executed_plan(captured_dfs[1]))


def test_large_workbooks_are_balanced_across_partitions(spark, tmp_path):
    for index in range(400):
        (tmp_path / f"{index}.xlsx").write_bytes(bytes(20_000 if index < 40 else 100))

    contents_df = xlsx._read_workbook_bytes(spark, str(tmp_path))

    partition_totals = (
        contents_df.groupBy(spark_partition_id())
        .agg(F.sum(length("content")))
        .collect()
    )
    partition_bytes = [size for _, size in partition_totals]
    assert (
        sum(partition_bytes) == 836_000
        and max(partition_bytes) < sum(partition_bytes) / 3
    )


def test_tasks_read_mounted_workbooks_without_file_scan(spark, tmp_path, monkeypatch):
    expected = {"a 100%.xlsx": RandomCellWriter(0).write(tmp_path / "a 100%.xlsx", 20)}
    (tmp_path / "empty.xlsx").touch()
    (tmp_path / "folder.xlsx").mkdir()
    scanned_files, materialize = [], xlsx.materialize

    def materialize_spy(df, **options):
        scanned_files.extend(df.inputFiles())
        return materialize(df, **options)

    monkeypatch.setattr(xlsx, "materialize", materialize_spy)
    assert read(spark, tmp_path) == expected
    assert not scanned_files
