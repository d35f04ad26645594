"""Tab-separated text output, written atomically to a new folder.

Lines are unquoted, fields joined by tabs, nulls written as empty fields.
The job writes into a hidden staging folder beside the target and renames it
into place when every task has committed, so a stopped run leaves no partial
report at the target and can simply be rerun.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def render_tag_counts(col: Column | str) -> Column:
    """``tag::n,tag::n,`` (each entry closed by a comma) from array<struct<tag, tag_count>>."""
    arr = F.col(col) if isinstance(col, str) else col
    return F.array_join(F.transform(arr, lambda x: F.concat(
        x["tag"], F.lit("::"), x["tag_count"].cast("string"), F.lit(","))), "")


def render_place_counts(col: Column | str) -> Column:
    """``place=n,place=n,`` from array<struct<place, user_count>>."""
    arr = F.col(col) if isinstance(col, str) else col
    return F.array_join(F.transform(arr, lambda x: F.concat(
        x["place"], F.lit("="), x["user_count"].cast("string"), F.lit(","))), "")


def tsv_lines(df: DataFrame, columns: list[Column] | None = None) -> DataFrame:
    """One ``value`` column: the given columns (default all) cast to text, nulls
    as empty fields, joined by tabs.  Row order is kept."""
    cols = columns if columns is not None else [F.col(c) for c in df.columns]
    return df.select(F.concat_ws("\t", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])
                     .alias("value"))


def write_tsv(df: DataFrame, path: str, columns: list[Column] | None = None,
              single_file: bool = False) -> str:
    """Write ``df`` as tab-separated text to the new folder ``path``.

    Fails if ``path`` exists.  Rows keep the DataFrame's order (a sorted
    DataFrame is written as part files in order).  ``single_file`` gathers a
    small result (such as a top-k report) into one part file.
    """
    spark = df.sparkSession
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(hadoop_conf)
    if fs.exists(target):
        raise FileExistsError(f"output folder already exists: {path}")
    parent = target.getParent()
    staging = jvm.org.apache.hadoop.fs.Path(
        parent, f".{target.getName()}.staging-{uuid.uuid4().hex}")
    lines = tsv_lines(df, columns)
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("errorifexists").text(staging.toString())
    if fs.exists(target) or not fs.rename(staging, target):
        raise FileExistsError(f"could not move the finished output into place: {path}")
    return path
