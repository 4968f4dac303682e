"""Intermediate tables in the shared checkpoint folder of the session."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame

from sparkwright.session import checkpoint_root


def new_folder(spark, name: str) -> str:
    """A path for a new folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps start from the files: lost executors cost no recomputation, and
    the optimiser knows the table's size when it chooses a join.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(uri: str):
    """The file system of a folder and the folder's path in it, for use within tasks.

    The folder is made if it is missing (stores without folders ignore that).
    """
    from pyarrow import fs

    store, path = (fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)) if re.match("file:|/", uri) else fs.FileSystem.from_uri(uri)
    store.create_dir(path, recursive=True)
    return store, path
