"""Real folders and files, listed and read by tasks.

Spark's own file source skips empty files and reads a file whole.  Here every
file is listed, only named files are read, and a large file can be shared by
many tasks.  Any file system that Arrow knows will do, so long as all
executors see it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_system(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    if ":/" not in location:
        return fs.LocalFileSystem(), location
    scheme, _, rest = location.partition(":")
    return fs.FileSystem.from_uri(f"file://{rest}" if scheme == "file" and not rest.startswith("//") else location)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """(path, mtime, size) of every file at any depth, empty ones too; paths are relative to ``folder``.

    Spark's driver lists the first level only; tasks list what is below.
    """
    system, root = file_system(folder)
    names = [(i.base_name,) for i in system.get_file_info(fs.FileSelector(root))]

    def below(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = file_system(folder)
        for batch in batches:
            for name in batch["name"]:
                top = system.get_file_info(f"{root}/{name}")
                inside = system.get_file_info(fs.FileSelector(top.path, recursive=True)) if top.type == fs.FileType.Directory else [top]
                files = [i for i in inside if i.type == fs.FileType.File]
                yield pd.DataFrame({
                    "path": [i.path[len(root.rstrip("/")) + 1 :] for i in files], "mtime": [i.mtime_ns // 10**9 for i in files],
                    "size": [i.size for i in files],
                })

    return spark.createDataFrame(names, "name string").repartition("name").mapInPandas(below, "path string, mtime bigint, size bigint")


def file_contents(folder: str, column: str = "content") -> Callable[[DataFrame], DataFrame]:
    """A step that adds the bytes of the files in ``folder`` that a table's ``path`` names, and reads no others."""

    def read(files: DataFrame) -> DataFrame:
        def contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            system, root = file_system(folder)
            for batch in batches:
                for i, path in enumerate(batch["path"]):
                    with system.open_input_file(f"{root}/{path}") as file:
                        yield batch.iloc[i : i + 1].assign(**{column: [file.read()]})

        layout = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in files.schema)
        return files.repartition(F.xxhash64("path")).mapInPandas(contents, f"{layout}, {column} binary")

    return read
