"""List a directory's files as a DataFrame, including those that Spark's readers skip.

The paths stay in the JVM, which already holds them in Spark's file index.
"""

import re
from itertools import count, takewhile

from py4j.java_collections import JavaArray
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.columns import union_all
from tillwise.sources import files


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``name`` of every input file of ``df``, including empty files that yield no rows."""
    return _names_to_dataframe(df.sparkSession, df._jdf.inputFiles())


def list_hidden_entries(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the ``name`` of every file or directory that starts with ``_`` or ``.``."""

    def glob_paths(pattern: str) -> JavaArray:
        file_system, path = files.resolve_path(spark, files.join(directory, pattern))
        return spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            file_system.globStatus(path)
        )

    nested_depths = takewhile(
        lambda depth: len(glob_paths("*/" * depth + "*")), count(1)
    )
    return union_all(
        _names_to_dataframe(spark, glob_paths("*/" * depth + "[_.]*"))
        for depth in (0, *nested_depths)
    )


def relative_to(spark: SparkSession, path_col: Column, base_dir: str) -> Column:
    """Return the path relative to ``base_dir``, or to its leading literal segments if it is a glob."""
    literal_prefix = re.split(r"[^/]*[*?\[{]", files.qualify_path(spark, base_dir))[0]
    num_segments = len(re.findall("[^/]+", literal_prefix))
    return F.regexp_replace(path_col, rf"\A(?:[^/]+/+){{0,{num_segments}}}", "")


def _names_to_dataframe(spark: SparkSession, names: JavaArray) -> DataFrame:
    jvm = spark._jvm
    # Py4J requires an array's element type to match the method signature exactly.
    object_array = spark.sparkContext._gateway.new_array(
        jvm.java.lang.Object, len(names)
    )
    jvm.System.arraycopy(names, 0, object_array, 0, len(names))
    string_array = jvm.org.apache.commons.lang3.ArrayUtils.toStringArray(object_array)
    scala_seq = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(string_array)
    dataset = spark._jsparkSession.createDataset(
        scala_seq, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("name")
