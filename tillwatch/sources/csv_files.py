"""Read a folder of CSV exports as numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.operators.joins import lookup_join
from tillwatch.session import materialize
from tillwatch.sources.files import Location


def read_lines(spark: SparkSession, folder: str, pattern: str = "*.csv*") -> DataFrame:
    """Read the lines of the matching files, with the columns of `schema.CSV_LINES`.

    File names are relative to `folder`. Large files are read in blocks by multiple tasks: each
    task numbers its own lines, and cumulative line counts then give each block's offset.
    """
    prefix_regex = f"^[^:]+:(//[^/]*)?(/[^/]+){{{Location(spark, folder).depth()}}}/"
    relative_path_sql = f"regexp_replace(_metadata.file_path, '{prefix_regex}', '')"
    lines = materialize(
        spark.read.text(
            folder, pathGlobFilter=pattern, recursiveFileLookup=True
        ).selectExpr(
            f"url_decode(replace({relative_path_sql}, '+', '%2B')) AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS position",
            "value AS line_text",
        )
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_id = F.concat_ws(":", "block", "file_name").alias("block_id")
    block_offsets = (
        lines.groupBy("file_name", "block")
        .agg(F.count("*").alias("n_lines"), F.max("position").alias("last"))
        .select(block_id, (cumulative_lines - F.col("last")).alias("shift"))
    )
    return lookup_join(
        lines.select("*", block_id), block_offsets, "block_id", "position"
    ).selectExpr("file_name", "position + shift AS line_no", "line_text")
