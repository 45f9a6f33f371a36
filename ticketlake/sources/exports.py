"""Raw export tables.

Exports arrive as Parquet tables (one per export, `src_line` giving each line's
position in its export), as headed CSV files or, for the knowledge base, as a
JSON array. All are read with a declared schema so that an empty export still
has its columns and no value is re-typed by inference.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    "departments_raw": T.StructType(
        [
            T.StructField("src_line", T.LongType()),
            T.StructField("dept_id", _S),
            T.StructField("dept_name", _S),
            T.StructField("location", _S),
        ]
    ),
    "users_raw": T.StructType(
        [
            T.StructField("src_line", T.LongType()),
            T.StructField("user_id", _S),
            T.StructField("full_name", _S),
            T.StructField("email", _S),
            T.StructField("dept_id", _S),
        ]
    ),
    "assets_raw": T.StructType(
        [
            T.StructField("src_line", T.LongType()),
            T.StructField("asset_id", _S),
            T.StructField("asset_tag", _S),
            T.StructField("model", _S),
            T.StructField("asset_type", _S),
            T.StructField("purchase_date", _S),
            T.StructField("warranty_end", _S),
            T.StructField("assigned_user_id", _S),
            T.StructField("compliance_status", _S),
        ]
    ),
    "tickets_raw": T.StructType(
        [
            T.StructField("src_line", T.LongType()),
            T.StructField("ticket_id", _S),
            T.StructField("opened_at", _S),
            T.StructField("closed_at", _S),
            T.StructField("status", _S),
            T.StructField("priority", _S),
            T.StructField("raw_category", _S),
            T.StructField("short_description", _S),
            T.StructField("resolution_notes", _S),
            T.StructField("reporter_user_id", _S),
            T.StructField("asset_tag", _S),
            T.StructField("resolution_hours", _S),
            T.StructField("updated_at", T.TimestampNTZType()),
        ]
    ),
    "ticket_activity_raw": T.StructType(
        [
            T.StructField("src_line", T.LongType()),
            T.StructField("ticket_id", _S),
            T.StructField("happened_at", T.TimestampNTZType()),
            T.StructField("actor_role", _S),
            T.StructField("actor_id", _S),
            T.StructField("action", _S),
            T.StructField("value", _S),
        ]
    ),
    "user_exports_raw": T.StructType(
        [
            T.StructField("src_line", T.LongType()),
            T.StructField("exported_on", T.DateType()),
            T.StructField("user_id", _S),
            T.StructField("dept_id", _S),
        ]
    ),
    "device_prices": T.StructType([T.StructField("model", _S), T.StructField("price", T.LongType())]),
    "kb_articles_raw": T.StructType(
        [
            T.StructField("src_line", T.LongType()),
            T.StructField("kb_id", _S),
            T.StructField("title", _S),
            T.StructField("category", _S),
            T.StructField("keywords", T.ArrayType(_S)),
            T.StructField("body", _S),
        ]
    ),
    "keyword_map": T.StructType(
        [
            T.StructField("keyword", _S),
            T.StructField("category", _S),
            T.StructField("precedence", T.IntegerType()),
        ]
    ),
}

# The eleven text columns of a ticket export line, in export order.
TICKET_TEXT_COLUMNS = [
    "ticket_id",
    "opened_at",
    "closed_at",
    "status",
    "priority",
    "raw_category",
    "short_description",
    "resolution_notes",
    "reporter_user_id",
    "asset_tag",
    "resolution_hours",
]


def read_raw_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read `<raw_dir>/<name>.parquet` with the export's declared schema."""
    path = os.path.join(raw_dir, f"{name}.parquet")
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(path)


def ticket_export_lines(tickets_raw: DataFrame) -> DataFrame:
    """Ticket export lines with every text value kept byte for byte and null read as ''."""
    cols = [F.col("src_line")]
    cols += [F.coalesce(F.col(c), F.lit("")).alias(c) for c in TICKET_TEXT_COLUMNS]
    if "updated_at" in tickets_raw.columns:
        cols += [F.col("updated_at")]
    else:
        cols += [F.lit(None).cast("timestamp_ntz").alias("updated_at")]
    return tickets_raw.select(*cols)


def _line_order() -> F.Column:
    """Position of a line in its source files: file, byte offset of the split, row in split.

    Taken at the scan, before any shuffle, so that 'first' keeps its file meaning
    however the files are split across tasks.
    """
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )


def read_csv_export(
    spark: SparkSession,
    path: str,
    columns: list[str],
    *,
    multiline: bool = True,
) -> DataFrame:
    """Read a headed CSV export as text, binding columns by header name.

    Blanks stay '' (not null), doubled quotes are unescaped and quoted newlines
    stay inside their field. `multiline` makes each file a single split; turn it
    off for large exports known to have no embedded newlines. `src_line` is a
    struct that orders lines by file position.
    """
    df = (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )
    columns = [c for c in columns if c != "updated_at"]
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"CSV export {path} lacks columns {missing}")
    return df.select(
        _line_order().alias("src_line"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns],
    )


KB_JSON_SCHEMA = T.StructType(
    [
        T.StructField("kb_id", _S),
        T.StructField("title", _S),
        T.StructField("category", _S),
        T.StructField("keywords", T.ArrayType(_S)),
        T.StructField("body", _S),
    ]
)


def read_kb_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a knowledge-base export: one JSON array of article objects; malformed JSON fails."""
    df = (
        spark.read.schema(KB_JSON_SCHEMA)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .json(path)
    )
    return df.select(_line_order().alias("src_line"), *KB_JSON_SCHEMA.fieldNames())


@dataclass(frozen=True)
class RawExports:
    """The six raw inputs of a warehouse build."""

    departments: DataFrame
    users: DataFrame
    assets: DataFrame
    tickets: DataFrame
    kb_articles: DataFrame
    keyword_map: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, raw_dir: str) -> "RawExports":
        return cls(
            departments=read_raw_table(spark, raw_dir, "departments_raw"),
            users=read_raw_table(spark, raw_dir, "users_raw"),
            assets=read_raw_table(spark, raw_dir, "assets_raw"),
            tickets=read_raw_table(spark, raw_dir, "tickets_raw"),
            kb_articles=read_raw_table(spark, raw_dir, "kb_articles_raw"),
            keyword_map=read_raw_table(spark, raw_dir, "keyword_map"),
        )

    @classmethod
    def from_export_files(
        cls,
        spark: SparkSession,
        export_dir: str,
        keyword_map: DataFrame | None = None,
        *,
        multiline: bool = True,
    ) -> "RawExports":
        """Read departments.csv, users.csv, assets.csv, tickets.csv and kb_articles.json.

        The dictionary comes from `keyword_map` (keyword, category, precedence),
        else from keyword_map.csv in the folder.
        """
        def csv(name: str) -> DataFrame:
            cols = [f.name for f in RAW_SCHEMAS[f"{name}_raw"].fields if f.name != "src_line"]
            return read_csv_export(
                spark, os.path.join(export_dir, f"{name}.csv"), cols, multiline=multiline
            )

        if keyword_map is None:
            keyword_map = read_csv_export(
                spark, os.path.join(export_dir, "keyword_map.csv"), ["keyword", "category", "precedence"]
            ).withColumn("precedence", F.col("precedence").cast("int"))
        return cls(
            departments=csv("departments"),
            users=csv("users"),
            assets=csv("assets"),
            tickets=csv("tickets"),
            kb_articles=read_kb_json(spark, os.path.join(export_dir, "kb_articles.json")),
            keyword_map=keyword_map,
        )

    def with_tickets(self, tickets: DataFrame) -> "RawExports":
        return RawExports(
            self.departments,
            self.users,
            self.assets,
            tickets,
            self.kb_articles,
            self.keyword_map,
        )
