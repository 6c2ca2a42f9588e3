"""Database publishing: table definitions, parallel key reads and the skip of present keys.
(The JDBC round trip itself needs a database and is not run by the tests.)"""

from tabulon.plans.ingest import ITEM_COLUMNS, PROJECT_COLUMNS, SECTION_COLUMNS
from tabulon.sources import database


def test_tables_match_targets_and_order():
    specs = database.table_specs()
    assert [s.name for s in specs] == ["projects", "sections", "items"]
    assert [[c for c, _ in s.columns] for s in specs] == [PROJECT_COLUMNS, SECTION_COLUMNS, ITEM_COLUMNS]
    ddl = database.create_statement(specs[2], specs)
    assert "PRIMARY KEY (item_id)" in ddl
    assert "FOREIGN KEY (project_id) REFERENCES projects (project_id)" in ddl
    assert "FOREIGN KEY (section_id) REFERENCES sections (section_id)" in ddl
    assert "item_number VARCHAR(50)" in ddl and "quantity DECIMAL(18,4)" in ddl
    assert "FOREIGN KEY" not in database.create_statement(specs[0], specs)


def test_key_reads_cover_every_hex_key_once():
    specs = {s.name: s for s in database.table_specs()}
    assert database.key_predicates(specs["projects"]) is None
    preds = database.key_predicates(specs["items"])
    assert len(preds) == 16 and preds[0] == "item_id LIKE '0%'" and preds[-1] == "item_id LIKE 'f%'"


def test_absent_rows_skip_present_keys(spark):
    spec = database.table_specs()[1]
    schema = ", ".join(f"{c} string" if c != "sheet_index" else f"{c} int" for c, _ in spec.columns)
    row = lambda k: (k, "p", "s", None, None, None, None, None, "f", 0)
    target = spark.createDataFrame([row("a1"), row("b2"), row("b2"), row("c3")], schema)
    present = spark.createDataFrame([("b2",), ("zz",)], "section_id string")
    got = sorted(r.section_id for r in database.absent_from(target, present, spec).collect())
    assert got == ["a1", "c3"]
