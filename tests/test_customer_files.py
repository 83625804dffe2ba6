"""Tests for customer CSV ingestion. All files and customers, including malformed ones, are synthetic."""

import csv
import io
import random

import pytest

from ebbwatch import schema
from ebbwatch.operators.customers import (
    overlong_records,
    split_csv_files,
    cast_and_validate_cells,
    cast_cells,
    well_formed_records,
)
from ebbwatch.operators.features import build_training_set
from ebbwatch.plans.customer_risk import merge_customers
from ebbwatch.sources.csv_files import read_customer_csv, unpack_files
from ebbwatch.sources.warehouse import Dataset
from tests import made_up, plain
from tests.support import assert_same_rows, create_df, records

CONTENTS = [
    "",
    "\n\r\n",
    "\ufeff",
    "Age,City",
    "City,Age\nA,1\n\n\r\nB,2",
    "\ufeffAge,Notes,City\r\n1,x,A\r\n2\r\n3,x,C,stray\r\n4,x,D,\r\n",
    '\n"City","Churn Reason",Age\n"A, Upper","said ""no""\r\n\r\ntwice","5"\n"desk\\",back\\slash,6\n',
    'City,Zip Code,Offer\n 5" disk ,007,"None"\n"",,NA\n \n,,\n"""",x\ry,none\n',
    "Age\n" + "\n".join(map(str, range(1001))),
    "city,AGE, Age\nA,1,2\n",
    'City\n""\n"' + "long, " * 50_000 + '"\n',
]


def reference_parse_csv(file_id, content):
    """Parse a file with Python's CSV reader, returning its well-formed records and the count with too many cells."""
    csv.field_size_limit(10**7)
    lone_cr_masked = (
        content.removeprefix("\ufeff")
        .replace("\r\n", "\0")
        .replace("\r", "\1")
        .replace("\0", "\r\n")
    )
    header, *lines = [
        line for line in csv.reader(io.StringIO(lone_cr_masked, newline="")) if line
    ] or [[]]
    rows = []
    for line in lines:
        if len(line) <= len(header):
            row = dict(zip(header, (cell.replace("\1", "\r") for cell in line)))
            rows.append(
                {"file_id": file_id}
                | {
                    field.name: row.get(field.display_name)
                    for field in schema.CUSTOMER_FIELDS
                }
            )
    return rows, len(lines) - len(rows)


def reference_cast_cells(cells):
    return [
        row
        | {
            field.name: plain.parse_cell(row[field.name], field)
            for field in schema.CUSTOMER_FIELDS
        }
        for row in cells
    ]


def assert_matches_python_csv(spark, contents):
    files = (
        {"file_id": file_id, "content": text} for file_id, text in enumerate(contents)
    )
    split_df = split_csv_files(
        create_df(spark, files, schema.CUSTOMER_FILE_SCHEMA).drop("file_name")
    )
    expected = [reference_parse_csv(*file) for file in enumerate(contents)]
    assert_same_rows(
        records(well_formed_records(split_df)),
        [row for rows, _ in expected for row in rows],
    )
    assert overlong_records(split_df).count() == sum(
        overlong_count for _, overlong_count in expected
    )


def test_edge_case_files_match_python_csv(spark):
    assert_matches_python_csv(spark, CONTENTS)


def test_random_files_match_python_csv(spark):
    rng = random.Random(2)
    contents = []
    for _ in range(200):
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(("\n", "\r\n")))
        writer.writerow(
            rng.sample(["City", "Offer", "Age", "Notes", "Churn Reason"], 3)
        )
        for _ in range(rng.randrange(6)):
            lengths = rng.choices(range(5), k=rng.randrange(5))
            writer.writerow(
                "".join(rng.choices('a ,"\\\né', k=length)) for length in lengths
            )
        contents.append(buffer.getvalue())
    assert_matches_python_csv(spark, contents)


@pytest.fixture(scope="module")
def exported_cells(spark, data_dir):
    files = records(Dataset(spark, data_dir).read("snapshot_files"))
    return [
        row
        for file in files
        for row in reference_parse_csv(file["file_id"], file["content"])[0]
    ]


def test_casts_cells_and_reports_unparseable_columns(spark):
    edge_values = {
        "record_no": -1,
        "latitude": "1e999",
        "longitude": " -1.5e-3 ",
        "age": "0x10",
        "total_charges": "5.",
    }
    cells = [
        *made_up.edge_case_cells(),
        dict.fromkeys(schema.CUSTOMER_CELL_SCHEMA.names) | edge_values,
    ]
    typed_df = cast_and_validate_cells(
        create_df(spark, cells, schema.CUSTOMER_CELL_SCHEMA)
    )
    assert_same_rows(
        records(typed_df.drop("unreadable_columns")), reference_cast_cells(cells)
    )
    assert (
        typed_df.filter("record_no = -1").first().unreadable_columns == "latitude,age"
    )


@pytest.mark.parametrize("line_breaks", [True, False])
def test_training_set_is_independent_of_csv_column_order(spark, tmp_path, line_breaks):
    cells = made_up.edge_case_cells()
    fields = schema.CUSTOMER_FIELDS[-3:1:-1]
    with open(
        tmp_path / "customers.csv", "w", newline="", encoding="utf-8-sig"
    ) as file:
        writer = csv.writer(file)
        writer.writerow(field.display_name for field in fields)
        writer.writerows([row[field.name] for field in fields] for row in cells)
    csv_df = read_customer_csv(spark, str(tmp_path / "customers.csv"), line_breaks)
    table_df = create_df(spark, cells, schema.CUSTOMER_CELL_SCHEMA).drop("record_no")
    assert cast_cells(csv_df).dtypes == cast_cells(table_df).dtypes
    assert_same_rows(
        records(build_training_set(csv_df)[0]), records(build_training_set(table_df)[0])
    )


def test_read_customer_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Age,City\n1,A\n")
    (tmp_path / "b.csv").write_text("City,Age\nB,2\n")
    with pytest.raises(Exception, match="header"):
        read_customer_csv(spark, str(tmp_path)).collect()


def test_unpack_files_writes_to_single_directory(spark, tmp_path):
    files = [
        {"file_id": file_id, "content": f"City\n{file_id} é"}
        for file_id in (*range(-1, 40), 7, None)
    ]
    unpacked_df = unpack_files(
        create_df(spark, files, schema.CUSTOMER_FILE_SCHEMA),
        str(tmp_path / "all exports"),
    )
    assert_same_rows(records(unpacked_df.drop("file_name")), files)
    assert [path.suffix for path in (tmp_path / "all exports").rglob("*")] == [
        ".csv"
    ] * len(files)


def test_merge_keeps_entire_latest_record_per_customer(spark, warehouse):
    cells = [
        {"record_no": 900, "customer_id": "a", "city": "first", "age": "1"},
        {"record_no": 1, "customer_id": "NA"},
    ]
    update_lines = "".join(f"a,place {i}\n" for i in range(600))
    files = [
        (2, f"Customer ID,City\n{update_lines}a,x,stray\nA,other\n"),
        (-1, "City,Customer ID\n" + "earlier,a\n" * 700),
    ]
    exports_df = create_df(
        spark,
        [{"file_id": file_id, "content": text} for file_id, text in files],
        schema.CUSTOMER_FILE_SCHEMA,
    )
    customers = warehouse.table("customers")
    quarantine = warehouse.table("quarantine")
    merge_customers(
        create_df(spark, cells, schema.CUSTOMER_CELL_SCHEMA),
        exports_df,
        customers,
        quarantine,
    )
    merged_rows = (
        customers.read().select("customer_id", "record_count", "city", "age").collect()
    )
    assert set(merged_rows) == {("a", 1301, "place 599", None), ("A", 1, "other", None)}
    quarantined_rows = (
        quarantine.read().select("file_id", "record_no", "reason").collect()
    )
    assert set(quarantined_rows) == {(None, 1, "no_id"), (2, 600, "too_many_cells")}
