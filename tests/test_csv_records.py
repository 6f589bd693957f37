"""Check that parallel reads of a large CSV file match a single-task read."""

import csv
import random
from collections import Counter
from datetime import date

import pytest

from gradetrail.errors import DataCheckError
from gradetrail.sources import csv_records
from gradetrail.sources.csv_files import read_dated_csv
from tests.support import settings, tuples

HEADER = ["URN", "LinkURN", "Link\nType", "LinkEstablishedDate"]
HEADER_LINE = "URN,LinkURN,LinkType,LinkEstablishedDate\n"
SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "1500",
    "spark.sql.files.openCostInBytes": "0",
}


def read(spark, folder):
    return read_dated_csv(spark, str(folder), "establishment_links", date(2021, 1, 4))


@pytest.fixture
def cut(tmp_path):
    return tmp_path / "establishment_links20210104.csv"


def test_partitioned_read_preserves_rows_and_line_numbers(spark, tmp_path, cut):
    rng = random.Random(0)
    # Synthetic values containing quotes, commas and line breaks. One value spans several blocks.
    fragments = [*'""",,\n\n\n \\#é😀a', '1,2,"x",\n']
    values = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(900)]
    values[400] = "a line\n\n" * 700
    cut.mkdir()
    dialects = [
        ("\n", csv.QUOTE_MINIMAL),
        ("\r\n", csv.QUOTE_MINIMAL),
        ("\n", csv.QUOTE_ALL),
    ]
    for part, (line_ending, quoting) in enumerate(dialects):
        with (cut / f"part-{part}.csv").open("w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator=line_ending, quoting=quoting)
            writer.writerow(name.replace("\n", line_ending) for name in HEADER)
            for urn in range(300 * part, 300 * part + 300):
                writer.writerow(
                    [urn, "", values[urn].replace("\n", line_ending), values[-urn][:1]]
                )
                file.write(line_ending * (urn % 50 == 0))
    expected = Counter(
        (n + 1, n, None, value, values[-n][:1]) for n, value in enumerate(values)
    )

    assert tuples(read(spark, tmp_path)) == expected
    with settings(spark, SMALL_PARTITION_CONF):
        assert tuples(read(spark, tmp_path)) == expected
        blocks_df = (
            csv_records._read_lines_with_states(spark, str(cut))
            .select("part", "block")
            .distinct()
        )
        assert blocks_df.count() > 12


def test_malformed_quotes_parse_consistently_across_partition_sizes(
    spark, tmp_path, cut
):
    rng = random.Random(1)
    # Synthetic mix of incorrectly quoted and well-formed values.
    malformed = [
        'a 5" disk',
        'the "Oaks"',
        'a""',
        '"The" Oaks',
        '"two\nlines"more',
        ' "late',
    ]
    valid = ["", "plain", '"a,b"', '"\n"', '"a\n,""b\n\n"', '"\n1,2,""x"",\n"', '""""']
    lines = [
        f"{urn},,{','.join(rng.choices(malformed + valid, k=2))}\n"
        for urn in range(900)
    ]
    cut.write_text(HEADER_LINE + "".join(lines))

    single_task_rows = tuples(read(spark, tmp_path))
    assert sorted(row[:2] for row in single_task_rows) == [
        (urn + 1, urn) for urn in range(900)
    ]
    assert 'a 5" disk' in {row[3] for row in single_task_rows}
    with settings(spark, SMALL_PARTITION_CONF):
        assert tuples(read(spark, tmp_path)) == single_task_rows


@pytest.mark.parametrize("following", [0, 400])
def test_unterminated_quote_raises_error(spark, tmp_path, cut, following):
    line = "1,2,Successor,\n"
    cut.write_text(HEADER_LINE + line * 200 + '1,2,"never closed,\n' + line * following)
    with settings(spark, SMALL_PARTITION_CONF), pytest.raises(
        DataCheckError, match="'record_no': 201"
    ):
        read(spark, tmp_path)
