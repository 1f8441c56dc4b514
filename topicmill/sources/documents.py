"""Readers for files that hold one document each. File listings stay in the JVM, alongside Spark's own."""

import logging
from collections.abc import Sequence
from functools import reduce

from py4j.java_gateway import JavaObject, get_java_class
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.text import decode_utf8
from topicmill.session import empty_dataframe, new_work_folder
from topicmill.sources.filesystem import Location, escape_glob

DOCUMENT_SCHEMA = "file_path string, file_text string"
# Matches the paths that Spark's file readers ignore.
HIDDEN_PATH_PATTERN = r"/[_.][^/]*\z|\._COPYING_\z"

log = logging.getLogger(__name__)


def read_documents(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the full text of each given file and of each file directly inside a given folder, including hidden files.

    Subfolders are not read. A file that is not valid UTF-8 has null text. A missing path is logged and skipped.
    """
    file_paths = spark._jvm.java.util.LinkedHashSet()
    for path in paths:
        location = Location(spark, path)
        if location.exists():
            file_paths.addAll(location.files())
        else:
            log.warning("Skipping %s: no such file or folder", path)
    guava = spark._jvm.com.google.common
    is_hidden = guava.base.Predicates.containsPattern(HIDDEN_PATH_PATTERN)
    hidden_paths = list(
        spark._jvm.java.util.ArrayList(
            guava.collect.Collections2.filter(file_paths, is_hidden)
        )
    )
    guava.collect.Iterables.removeIf(file_paths, is_hidden)

    document_dfs = [empty_dataframe(spark, DOCUMENT_SCHEMA)]
    if len(file_paths):
        document_dfs.append(_read_visible_files(spark, file_paths))
    if hidden_paths:
        document_dfs.append(_read_hidden_files(spark, hidden_paths))
    return reduce(DataFrame.union, document_dfs)


def read_matching_documents(
    spark: SparkSession, folder: str, name_pattern: str
) -> DataFrame:
    """Recursively read the full text of each file under `folder` whose name matches a glob such as `request-*`."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=name_pattern
    )
    return _decode_file_contents(reader.load(escape_glob(folder)))


def _read_visible_files(spark: SparkSession, file_paths: JavaObject) -> DataFrame:
    path_array = spark._jvm.com.google.common.collect.Iterables.toArray(
        file_paths, get_java_class(spark._jvm.String)
    )
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, __globPaths__=False
    )
    return _decode_file_contents(DataFrame(reader._jreader.load(path_array), spark))


def _read_hidden_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read hidden files, which Spark ignores, by staging numbered copies in the shared folder."""
    staging_folder = new_work_folder(spark, "hidden-files")
    for index, path in enumerate(paths):
        Location(spark, path).copy_to(f"{staging_folder}/{index}")
    index = F.substring_index("file_path", "/", -1).cast("int")
    return read_matching_documents(spark, staging_folder, "*").withColumn(
        "file_path", F.get(F.lit(list(paths)), index)
    )


def _decode_file_contents(files_df: DataFrame) -> DataFrame:
    spark = files_df.sparkSession
    documents_df = files_df.select(
        F.col("path").alias("file_path"),
        decode_utf8(F.col("content")).alias("file_text"),
    )
    # Spark lists empty files but returns no rows for them, so add them back from its file listing.
    uris = spark._jvm.scala.Predef.genericWrapArray(files_df._jdf.inputFiles()).toSeq()
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    listing_df = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    path_expr = (
        "url_decode(replace(regexp_replace(value, ':///', ':/'), '+', '%2B')) AS path"
    )
    empty_files_df = listing_df.selectExpr(path_expr).join(
        files_df.select("path"), "path", "left_anti"
    )
    return documents_df.union(empty_files_df.selectExpr("path", "''"))
