"""Small input tables built by the tests."""

from __future__ import annotations

import datetime as dt
import json

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

LANDED = "file_path string, modified_at timestamp, landed_at timestamp, length bigint, content_hash string"
SHEETS = "file_path string, sheet_index int, sheet_name string, n_rows int, n_cols int, error string"
CELLS = "file_path string, sheet_index int, sheet_name string, row_idx int, col_idx int, value string"
REPLIES = ("file_path string, sheet_index int, content string, finish_reason string, prompt_tokens int, "
           "completion_tokens int, total_tokens int, model string, created bigint, error string")
STORED = ("project_id string, total_cost decimal(18,2), project_description string, project_date string, "
          "project_category string, source_filename string, project_oriented_country string, project_name string, "
          "file_path string, created_date timestamp, last_modified timestamp")


def grid_cells(path, sheet_index, sheet_name, grid):
    """Cell rows of a grid given as a list of rows (None for blank)."""
    return [(path, sheet_index, sheet_name, r, c, v)
            for r, row in enumerate(grid) for c, v in enumerate(row) if v is not None]


def layout_reply(path, sheet_index, header_row, mapping, section_name=None, fenced=False, created=1):
    body = {"boq_table_found": True,
            "table_analysis": {"header_row": header_row, "column_mapping": mapping, "confidence": "high"},
            "section_info": {"section_id": "x", "section_name": section_name, "project_id": "", "cost": None,
                             "discipline": None}}
    text = json.dumps(body)
    if fenced:
        text = "```json\n" + text + "\n```"
    return (path, sheet_index, text, "stop", 10, 5, 15, "m", created, None)


def tables(spark, cells, sheets, replies, landed, stored=()):
    return {
        "sheet_cells": spark.createDataFrame(cells, CELLS),
        "workbook_sheets": spark.createDataFrame(sheets, SHEETS),
        "layout_replies": spark.createDataFrame(replies, REPLIES),
        "landed_files": spark.createDataFrame(landed, LANDED),
        "stored_projects": spark.createDataFrame(list(stored), STORED),
    }
