"""Check that a write overwrites only previous Spark output."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.sources import files, listing

# Matches a URI scheme and its slashes, whose number varies (file:/ vs. file:///).
_SCHEME_PATTERN = "^[^/]*/+"


def require_safe_overwrite(df: DataFrame, path: str) -> None:
    """Raise if ``path`` contains anything other than Spark output, or any input file of ``df``.

    Spark's overwrite mode would clear the directory first, regardless of its contents.
    """
    spark = df.sparkSession
    file_system, target_path = files.resolve_path(spark, path)
    if not file_system.exists(target_path):
        return
    output_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(
        "{part-*,.*.crc,_SUCCESS,_temporary}"
    )
    if len(file_system.listStatus(target_path, output_filter)) < len(
        file_system.listStatus(target_path)
    ):
        raise FileExistsError(f"{path} holds something other than an earlier result")
    target_prefix = files.join(
        re.sub(_SCHEME_PATTERN, "", target_path.toUri().toString()), ""
    )
    is_under_target = F.regexp_replace("name", _SCHEME_PATTERN, "").startswith(
        target_prefix
    )
    if not listing.list_input_files(df).filter(is_under_target).isEmpty():
        raise ValueError(f"Writing to {path} would overwrite its own input")
