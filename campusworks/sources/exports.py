"""File exports for external consumers that do not read manifests.

An export is always located at ``<output_dir>/<name>``, which contains only the latest run's files. Files are
written to a staging folder and renamed into place once all are complete. Superseded files are archived
under ``<output_dir>/_earlier``, since the library never deletes the output of an earlier run.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from campusworks.sources.filesystem import Folder
from campusworks.sources.formats import read_files, write_files
from campusworks.sources.scratch import new_scratch_path


def export_files(
    spark: SparkSession,
    output_dir: str | None,
    tables: Mapping[str, DataFrame],
    file_format: str,
) -> dict[str, DataFrame]:
    """Export each table under its name, by default to scratch space, and return DataFrames over the exported files."""
    folder = Folder(spark, output_dir or new_scratch_path(spark, "export"))
    run_id = uuid.uuid4().hex[:12]
    for name, df in tables.items():
        write_files(df, f"{folder.location}/_drafts/{name}-{run_id}", file_format)
    for name in tables:
        if name in folder:
            folder.rename(name, f"_earlier/{name}-{run_id}")
        folder.rename(f"_drafts/{name}-{run_id}", name)
    return {
        name: read_files(spark, [f"{folder.location}/{name}"], df.schema, file_format)
        for name, df in tables.items()
    }
