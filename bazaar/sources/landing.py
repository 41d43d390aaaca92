"""Raw landing CSV lines into typed customers and sellers tables.

Each row of the input is one physical line of a landing file, with its file
name and line number. A line is cleaned (one leading byte-order mark and one
trailing carriage return removed), then classified: empty, header (first
field 'customer_id' or 'seller_id'), bad (field count wrong for the file's
kind) or data. Fields are split by a regular expression for double-quoted,
comma-separated cells in which a doubled quote stands for one quote, so the
whole parse stays inside Spark's expression engine and scales with the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.once import parse_once

# Field count and output columns of each file kind, in file order.
KINDS: dict[str, list[str]] = {
    "customers": [
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ],
    "sellers": ["seller_id", "seller_zip_code", "seller_city", "seller_state"],
}
HEADER_FIRST_FIELDS = ("customer_id", "seller_id")
ZIP_COLUMNS = ("customer_zip_code_prefix", "seller_zip_code")

# One CSV cell with its leading separator: a quoted cell ("" escapes a quote) or a bare one.
# Possessive quantifiers keep long cells from exhausting the stack.
_CELL = r',(?:"[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def clean_line(line: Column) -> Column:
    """The line without one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\\x{FEFF}", ""), "\r$", "")


def split_cells(line: Column) -> Column:
    """Array of unquoted cell texts of a CSV line; an empty cell becomes null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), 0)

    def unquote(c: Column) -> Column:
        body = F.regexp_replace(c, "^,", "")
        text = F.when(
            body.startswith('"') & body.endswith('"') & (F.length(body) >= 2),
            F.regexp_replace(body.substr(F.lit(2), F.length(body) - 2), '""', '"'),
        ).otherwise(body)
        return F.when(text != "", text)

    return F.transform(raw, unquote)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``kind``, ``cells`` and ``line_class`` in header, empty, bad or data."""
    clean = clean_line(F.col("line"))
    kind = F.regexp_extract(F.col("file_name"), r"landing/([^/]+)/", 1)
    expected = F.when(kind == "customers", len(KINDS["customers"])).when(kind == "sellers", len(KINDS["sellers"]))
    out = parse_once(
        lines.select("file_name", "line_number", kind.alias("kind"), clean.alias("_l")),
        ["file_name", "line_number", "kind", "_l"],
        cells=F.when(F.col("_l") != "", split_cells(F.col("_l"))),
    )
    first = F.col("cells")[0]
    return out.withColumn(
        "line_class",
        F.when(F.col("_l") == "", "empty")
        .when(first.isin(*HEADER_FIRST_FIELDS), "header")
        .when(expected.isNull() | (F.size("cells") != expected), "bad")
        .otherwise("data"),
    ).drop("_l")


def _typed(cells: DataFrame, kind: str) -> DataFrame:
    cols = [F.col("file_name"), F.col("line_number")]
    for i, name in enumerate(KINDS[kind]):
        cell = F.col("cells")[i]
        if name in ZIP_COLUMNS:
            cell = F.when(cell.rlike("^[0-9]+$"), cell.try_cast("int"))
        cols.append(cell.alias(name))
    return cells.filter((F.col("kind") == kind) & (F.col("line_class") == "data")).select(*cols)


def landing_csv_to_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """Typed customers and sellers rows, plus the quarantined bad lines."""
    classified = classify_lines(lines)
    return {
        "customers": _typed(classified, "customers"),
        "sellers": _typed(classified, "sellers"),
        "quarantine": classified.filter(F.col("line_class") == "bad").select("file_name", "line_number", "kind"),
    }


def csv_line_audit(lines: DataFrame) -> DataFrame:
    """Per file: all lines and how many are headers, empty, bad and data."""
    c = F.col("line_class")
    return classify_lines(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(c == "header").cast("bigint").alias("n_header"),
        F.count_if(c == "empty").cast("bigint").alias("n_empty"),
        F.count_if(c == "bad").cast("bigint").alias("n_bad"),
        F.count_if(c == "data").cast("bigint").alias("n_data"),
    )


_SQL_CELLS = """
WITH l AS (
  SELECT file_name, line_number, regexp_extract(file_name, 'landing/([^/]+)/', 1) AS kind,
         regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', '') AS t
  FROM csv_lines),
c AS (
  SELECT *, CASE WHEN t <> '' THEN list_transform(regexp_extract_all(t, '(?:^|,)(?:"(?:[^"]|"")*"|[^,"]*)', 0),
      lambda x: nullif(CASE WHEN regexp_replace(x, '^,', '') LIKE '"%"' AND length(regexp_replace(x, '^,', '')) >= 2
                       THEN replace(regexp_replace(x, '^,', '')[2:-2], '""', '"')
                       ELSE regexp_replace(x, '^,', '') END, '')) END AS cells
  FROM l),
k AS (
  SELECT *, CASE WHEN t = '' THEN 'empty'
                 WHEN cells[1] IN ('customer_id', 'seller_id') THEN 'header'
                 WHEN kind NOT IN ('customers', 'sellers')
                   OR len(cells) <> CASE kind WHEN 'customers' THEN 5 ELSE 4 END THEN 'bad'
                 ELSE 'data' END AS cls
  FROM c)
"""

CSV_LINE_AUDIT_SQL = _SQL_CELLS + """
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE cls = 'header') AS n_header,
       count(*) FILTER (WHERE cls = 'empty') AS n_empty, count(*) FILTER (WHERE cls = 'bad') AS n_bad,
       count(*) FILTER (WHERE cls = 'data') AS n_data
FROM k GROUP BY 1
"""

LANDING_CUSTOMERS_SQL = _SQL_CELLS + """
SELECT file_name, line_number, cells[1] AS customer_id, cells[2] AS customer_unique_id,
       CASE WHEN regexp_full_match(cells[3], '[0-9]+') THEN TRY_CAST(cells[3] AS INTEGER) END AS customer_zip_code_prefix,
       cells[4] AS customer_city, cells[5] AS customer_state
FROM k WHERE kind = 'customers' AND cls = 'data'
"""
