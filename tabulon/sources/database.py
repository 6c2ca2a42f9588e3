"""Publishing the projects, sections and items targets to a SQL database through JDBC.

Tables are created with their primary and foreign keys when absent, then filled parents first
(projects, sections, items). A row whose key the database already holds is skipped, so a second
run writes nothing and each table ends equal to its target.

Scale: the keys already present are read in parallel (one JDBC query per leading hex digit of the
32-character section and item keys; projects are one per workbook), anti-joined with the target on
the executors, and the remaining rows are inserted by at most ``connections`` tasks at once, in
batches of ``BATCH_ROWS``. Spark commits each task's inserts as one transaction, so a task lost
part-way rolls back and its retry inserts the partition again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Rows sent per JDBC batch insert.
BATCH_ROWS = 500
HEX_DIGITS = "0123456789abcdef"


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    columns: list[tuple[str, str]]
    references: list[tuple[str, str]]
    hex_key: bool


def table_specs(text_type: str = "TEXT") -> list[TableSpec]:
    """Database tables in write order (parents first). Lengths and decimals follow the target
    rules; unbounded text columns use ``text_type`` (e.g. ``NVARCHAR(MAX)`` on SQL Server)."""
    t = text_type
    projects = TableSpec("projects", "project_id", [
        ("project_id", "VARCHAR(100) NOT NULL"), ("total_cost", "DECIMAL(18,2)"), ("project_description", t),
        ("project_date", t), ("project_category", t), ("source_filename", t), ("project_oriented_country", t),
        ("project_name", t), ("file_path", t), ("created_date", "TIMESTAMP"), ("last_modified", "TIMESTAMP"),
    ], [], hex_key=False)
    sections = TableSpec("sections", "section_id", [
        ("section_id", "VARCHAR(32) NOT NULL"), ("project_id", "VARCHAR(100)"), ("section_name", t),
        ("cost", "DECIMAL(18,2)"), ("discipline", t), ("source_file", t), ("created_date", "TIMESTAMP"),
        ("last_modified", "TIMESTAMP"), ("file_path", t), ("sheet_index", "INTEGER"),
    ], [("project_id", "projects")], hex_key=True)
    items = TableSpec("items", "item_id", [
        ("item_id", "VARCHAR(32) NOT NULL"), ("project_id", "VARCHAR(100)"), ("section_id", "VARCHAR(32)"),
        ("sheet_name", "VARCHAR(100)"), ("source_row", "INTEGER"), ("item_number", "VARCHAR(50)"),
        ("description", t), ("quantity", "DECIMAL(18,4)"), ("unit", "VARCHAR(50)"),
        ("unit_rate", "DECIMAL(18,2)"), ("total_cost", "DECIMAL(18,2)"), ("processed_at", "TIMESTAMP"),
        ("file_path", t), ("sheet_index", "INTEGER"), ("row_idx", "INTEGER"),
    ], [("project_id", "projects"), ("section_id", "sections")], hex_key=True)
    return [projects, sections, items]


def create_statement(spec: TableSpec, specs: list[TableSpec]) -> str:
    """CREATE TABLE with the primary key and a foreign key to each referenced parent's key."""
    keys = {s.name: s.key for s in specs}
    parts = [f"{c} {ty}" for c, ty in spec.columns]
    parts.append(f"CONSTRAINT pk_{spec.name} PRIMARY KEY ({spec.key})")
    for col, parent in spec.references:
        parts.append(f"CONSTRAINT fk_{spec.name}_{col} FOREIGN KEY ({col}) REFERENCES {parent} ({keys[parent]})")
    return f"CREATE TABLE {spec.name} (" + ", ".join(parts) + ")"


def key_predicates(spec: TableSpec) -> list[str] | None:
    """WHERE clauses splitting the key read into parallel JDBC queries (None: one query)."""
    if not spec.hex_key:
        return None
    return [f"{spec.key} LIKE '{d}%'" for d in HEX_DIGITS]


def _properties(properties: dict[str, str]) -> dict[str, str]:
    return {k: str(v) for k, v in properties.items()}


def _ensure_tables(spark: SparkSession, url: str, properties: dict[str, str], specs: list[TableSpec]) -> None:
    """Create missing tables, parents first, over one driver-side connection (DDL only)."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        meta = conn.getMetaData()
        for spec in specs:
            present = False
            for name in {spec.name, spec.name.upper()}:
                rs = meta.getTables(None, None, name, None)
                present = present or rs.next()
                rs.close()
            if not present:
                stmt = conn.createStatement()
                stmt.executeUpdate(create_statement(spec, specs))
                stmt.close()
        if not conn.getAutoCommit():
            conn.commit()
    finally:
        conn.close()


def absent_from(target: DataFrame, present_keys: DataFrame, spec: TableSpec) -> DataFrame:
    """Target rows (first per key) whose key the database does not hold yet."""
    columns = [c for c, _ in spec.columns]
    return target.select(*columns).dropDuplicates([spec.key]).join(present_keys, spec.key, "left_anti")


def publish(spark: SparkSession, targets: dict[str, DataFrame], url: str, properties: dict[str, str],
            text_type: str = "TEXT", connections: int = 32) -> DataFrame:
    """Publish ``targets`` ({'projects', 'sections', 'items'} DataFrames) to the database at
    ``url``; one row per table: table_name, n_written, n_skipped."""
    props = _properties(properties)
    specs = table_specs(text_type)
    _ensure_tables(spark, url, props, specs)
    summary = []
    for spec in specs:
        target = targets[spec.name]
        present = spark.read.jdbc(url, spec.name, predicates=key_predicates(spec), properties=props) \
            .select(spec.key)
        pending = absent_from(target, present, spec)
        n_target = target.select(spec.key).distinct().count()
        n_written = pending.count()
        pending.write.jdbc(url, spec.name, mode="append",
                           properties={**props, "batchsize": str(BATCH_ROWS), "numPartitions": str(connections)})
        summary.append((spec.name, n_written, n_target - n_written))
    return spark.createDataFrame(summary, "table_name string, n_written bigint, n_skipped bigint")
